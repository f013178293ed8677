"""Helpers for comparing a job's result with its reference SQL query."""

import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Scheduler overhead dominates small jobs, so several are run concurrently.
MAX_CONCURRENCY = 6
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .splitlines()[1:]
)


def format_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def get_shuffle_partitionings(df: DataFrame, column: str) -> list[str]:
    """Return the partitioning of each shuffle in the query plan whose input includes ``column``."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan.getvalue())
    return [
        partitioning
        for input_cols, partitioning in shuffles
        if re.search(rf"\b{column}#", input_cols)
    ]


def run_sql(query: str, folder: Path | str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB over the Parquet tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return sort_nulls_first(
        tuple(row) for row in df.select(*columns or df.columns).collect()
    )


def sort_nulls_first(tuples) -> list[tuple]:
    """Sort with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, query: str, folder: Path | str) -> None:
    columns, expected = run_sql(query, folder)
    assert df.columns == columns
    non_double_indices = [
        i for i, (_, dtype) in enumerate(df.dtypes) if dtype != "double"
    ]

    def sort_key(row: tuple) -> list:
        return [(row[i] is not None, row[i]) for i in non_double_indices]

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected, key=sort_key)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
