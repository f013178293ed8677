"""Input table readers for Parquet files, CSV exports and JDBC databases."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from tendertrace.sources.schemas import Table, quote_identifier

# CSV dialect of a database export: a header row, quotes escaped by doubling, null as an empty field
# and the empty string as "". Leading and trailing whitespace and embedded newlines are preserved.
CSV_DIALECT = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

Header = dict[str, str] | None


class Reader(Protocol):
    def columns(self, spark: SparkSession, table: Table) -> Header:
        """Return the table's actual column names and types, or None if it does not exist."""

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table with its source column names."""


@dataclass(frozen=True)
class ParquetFolder:
    """Reader for a folder with one ``<table>.parquet`` file or directory per table."""

    folder: str

    def _path(self, table: Table) -> str:
        return f"{self.folder.rstrip('/')}/{table.name}.parquet"

    def columns(self, spark: SparkSession, table: Table) -> Header:
        return _read_header(lambda: spark.read.parquet(self._path(table)))

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        return spark.read.schema(table.source_schema).parquet(self._path(table))


@dataclass(frozen=True)
class CsvExport:
    """Reader for a folder with one ``<table>.csv`` file or directory per table.

    Multiline CSV is not splittable, so each file is read by a single task. Export large tables as multiple files.
    """

    folder: str

    def _path(self, table: Table) -> str:
        return f"{self.folder.rstrip('/')}/{table.name}.csv"

    def columns(self, spark: SparkSession, table: Table) -> Header:
        return _read_header(
            lambda: spark.read.options(**CSV_DIALECT).csv(self._path(table))
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table, accepting columns in any order and failing fast on malformed values."""
        header = self.columns(spark, table)
        table.require(header)
        schema = ", ".join(
            f"{quote_identifier(column)} {table.source_types.get(column.lower(), 'string')}"
            for column in header
        )
        # Spark reads any value equal to nullValue as null, so use a random sentinel to preserve empty strings.
        reader = spark.read.options(
            **CSV_DIALECT,
            nullValue=uuid.uuid4().hex,
            mode="FAILFAST",
            enforceSchema=False,
        )
        return reader.schema(schema).csv(self._path(table))


@dataclass(frozen=True)
class Database:
    """Reader for a JDBC database. ``options``, such as ``user``, are passed to Spark's JDBC source.

    Each table is range-partitioned by key into ``connections`` parallel reads. Keys start with a tax ID,
    so the boundaries are evenly spaced digit prefixes. With ``signed_between``, contracts are partitioned
    by signing date instead. In both cases the first and last ranges are unbounded, so no rows are missed.
    A table is read over a single connection if its key is numeric, as in the small methods table, or a
    large object (LOB) that the database cannot compare.
    """

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    signed_between: tuple[date, date] | None = None
    connections: int = 16

    def _options(self, table: Table) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": table.name,
            "fetchsize": "10000",
        } | self.options

    def columns(self, spark: SparkSession, table: Table) -> Header:
        return _read_header(
            spark.read.format("jdbc").options(**self._options(table)).load
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.read.format("jdbc").options(**self._options(table))
        unpartitioned_df = reader.load()
        table.require(dict(unpartitioned_df.dtypes))

        date_column = next(
            (column.source for column in table.fields if column.name == "signed_on"),
            None,
        )
        if date_column and self.signed_between:
            start_date, end_date = (day.isoformat() for day in self.signed_between)
            return reader.load(
                partitionColumn=date_column,
                lowerBound=start_date,
                upperBound=end_date,
                numPartitions=self.connections,
            )

        string_columns = {
            column.lower(): column
            for column, dtype in unpartitioned_df.dtypes
            if dtype == "string"
        }
        key = string_columns.get(next(iter(table.source_types)))
        if key is None or self.connections < 2:
            return unpartitioned_df
        key = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(key)
        if not self._can_compare(spark, table, key):
            return unpartitioned_df
        return reader.jdbc(
            self.url,
            table.name,
            predicates=_build_partition_predicates(key, self.connections),
        )

    def _can_compare(self, spark: SparkSession, table: Table, key: str) -> bool:
        """Check whether the database can compare the key by resolving a probe query's schema, which reads no rows."""
        query = f"(SELECT {key} FROM {table.name} WHERE {key} < '0') compared"
        try:
            spark.read.format("jdbc").options(**self._options(table)).load(
                dbtable=query
            )
        except (PySparkException, Py4JJavaError):
            return False
        return True


def _build_partition_predicates(key: str, num_partitions: int) -> list[str]:
    """Build disjoint range predicates covering all values. The database evaluates them, so any collation works."""
    width = len(str(num_partitions)) + 1
    boundaries = [
        f"'{i * 10**width // num_partitions:0{width}}'"
        for i in range(1, num_partitions)
    ]
    inner_predicates = (
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]


def _read_header(open_table: Callable[[], DataFrame]) -> Header:
    try:
        return dict(open_table().dtypes)
    except (AnalysisException, Py4JJavaError) as error:
        # File systems and databases share no exception type for a missing table, so match on the error message.
        if re.search(
            r"(?i)(path|table|view|relation)\b.*(does not|doesn't) exist|invalid object name",
            str(error),
        ):
            return None
        raise
