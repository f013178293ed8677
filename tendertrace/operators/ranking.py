"""Skew-resistant row selection and ranking that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table, materialize_for_joins
from tendertrace.operators.joins import lookup

Order = Sequence[Column | str]


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ascending ``order`` expressions, using map-side aggregation."""
    value_cols = ", ".join(column for column in rows.columns if column not in keys)
    first_row = F.expr(
        f"min_by(struct({value_cols}), struct({', '.join(order)})) AS _first"
    )
    return rows.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def deduplicate_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the distinct rows, range-partitioned and sorted by the ``order`` columns.

    Sorting makes duplicates adjacent, so each task holds its rows once and builds no hash tables.
    """
    dedup_window = Window.partitionBy(
        *order, *(column for column in rows.columns if column not in order)
    ).orderBy(*order)
    numbered = rows.repartitionByRange(*order).withColumn(
        "_copy", F.row_number().over(dedup_window)
    )
    return numbered.filter("_copy = 1").drop("_copy")


def get_top_rows(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.orderBy(*order).limit(limit).withColumn("position", position)


def get_top_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group. Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    top_rows = rows.withColumn("position", position).filter(f"position <= {limit}")
    return top_rows.withColumn("position", F.expr("CAST(position AS bigint)"))


def with_ordinals(rows: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a compact surrogate key that increases with ``order`` (with gaps) and materialize the result."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return pin_as_table(
        sorted_rows.withColumn(output_col, F.monotonically_increasing_id())
    )


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    details: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``position``. ``order`` must leave no ties.

    A window would sort a whole group in one task. Instead, rows are sorted into evenly
    sized range partitions, so a large group can span several. A row's position is its
    row number within the partition plus the group's row count in earlier partitions.

    ``details`` must have one row per group. Its columns are joined without reshuffling ``rows``.
    """
    partitioned = pin_as_table(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
    running_window = Window.partitionBy(*group).orderBy("_slice")
    offsets = pin_as_table(
        partitioned.groupBy(*group, "_slice")
        .agg(F.expr("count(*) AS n_rows"), F.expr("max(_place) AS last_place"))
        .select(
            *group,
            "_slice",
            (F.sum("n_rows").over(running_window) - F.col("last_place")).alias(
                "_shift"
            ),
        )
    )
    if details is not None:
        offsets = lookup(offsets, details, group)
    numbered = lookup(partitioned, offsets, [*group, "_slice"]).withColumn(
        "position", F.expr("_place + _shift")
    )
    return numbered.drop("_slice", "_place", "_shift")


def rank_descending(
    rows: DataFrame, group: Sequence[str], measure: str, id_col: str
) -> DataFrame:
    """Add ``position``, the SQL ``RANK`` within each group by descending ``measure``, which must be non-null.

    Rows are ranked within range partitions as in `number_rows`. A large tie may span several partitions.
    It is then the last value of all but the final one, so it can be detected from the partition summaries.
    """
    partitioned = rows.repartitionByRange(*group, F.desc(measure), id_col).withColumn(
        "_slice", F.spark_partition_id()
    )
    rank_window = Window.partitionBy(*group, "_slice").orderBy(F.desc(measure))
    ranked = pin_as_table(partitioned.withColumn("_rank", F.rank().over(rank_window)))

    running_window = Window.partitionBy(*group).orderBy("_slice")
    summaries = (
        ranked.groupBy(*group, "_slice")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"min({measure}) AS last"),
            F.expr("max(_rank) AS last_rank"),
        )
        .withColumn("_before", F.sum("n_rows").over(running_window) - F.col("n_rows"))
        .withColumn(
            "last_position",
            F.min(F.expr("_before + last_rank")).over(
                Window.partitionBy(*group, "last")
            ),
        )
        .select(
            *group,
            "_slice",
            "_before",
            F.lag(F.struct("last", "last_position"))
            .over(running_window)
            .alias("_carried"),
        )
    )
    position = f"if({measure} = _carried.last, _carried.last_position, _before + _rank) AS position"
    # Only a partition's first group can start in an earlier one, so at most one summary per partition is joined.
    with_offsets = lookup(
        ranked,
        materialize_for_joins(summaries.filter("_before > 0")),
        [*group, "_slice"],
    )
    return with_offsets.fillna(0, "_before").selectExpr(*rows.columns, position)
