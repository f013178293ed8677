"""Read an append-only table as a stream in arrival order.

A table's files may be out of order, so new rows are copied to a landing folder in consecutive
ranges (deliveries), and the stream consumes each one before the next is landed. A row is new
if its id has not been landed. If a slow writer commits a row after higher ids, the next run
ingests it as a new arrival.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tendertrace.operators.joins import anti_join
from tendertrace.storage.files import Folder

DEFAULT_DELIVERIES = 2
# A backlog is split into more deliveries than requested if they would exceed this row count.
ROWS_PER_DELIVERY = 100_000_000

Consumer = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class IncrementalSource:
    """An append-only table's ``rows``, a numeric expression increasing in ``arrival`` order, and its key columns."""

    rows: DataFrame
    arrival: str
    identity: Sequence[str]


def stream_new_rows(
    source: IncrementalSource,
    consumers: Mapping[str, Consumer],
    workspace: str,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream new rows through each consumer in ``deliveries`` micro-batches and return all rows landed so far.

    ``workspace`` persists the landed rows, and a checkpoint under each consumer's name, between calls.
    """
    spark = source.rows.sparkSession
    folder = Folder(spark, workspace)

    def read_landed(reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.schema(source.rows.schema).parquet(
            folder.path("landing"), recursiveFileLookup=True
        )

    def run_consumers() -> None:
        for name, consumer in consumers.items():
            writer = consumer(read_landed(spark.readStream)).option(
                "checkpointLocation", folder.path(name)
            )
            writer.trigger(availableNow=True).start().awaitTermination()

    resuming = folder.exists("landing")
    if resuming:
        run_consumers()
    new_rows = (
        anti_join(source.rows, read_landed(spark.read), source.identity)
        if resuming
        else source.rows
    )
    staging_dir = f"drafts/{uuid.uuid4().hex}"
    _assign_deliveries(new_rows, source.arrival, deliveries).write.partitionBy(
        "delivery"
    ).parquet(folder.path(staging_dir))
    partitions = sorted(
        folder.subfolders(staging_dir),
        key=lambda partition: int(partition.removeprefix("delivery=")),
    )
    if not partitions and not resuming:
        # One empty batch lets the consumers create their tables.
        partitions = ["empty"]
        new_rows.limit(0).write.parquet(folder.path(f"{staging_dir}/empty"))
    for partition in partitions:
        folder.publish(f"{staging_dir}/{partition}", f"landing/{uuid.uuid4().hex}")
        run_consumers()
    return read_landed(spark.read)


def _assign_deliveries(
    df: DataFrame, arrival_expr: str, min_deliveries: int
) -> DataFrame:
    """Add a ``delivery`` column that buckets rows into consecutive arrival ranges of roughly equal size."""
    n_deliveries = max(min_deliveries, math.ceil(df.count() / ROWS_PER_DELIVERY))
    percentiles = [i / n_deliveries for i in range(1, n_deliveries)]
    bounds = (
        df.agg(F.percentile_approx(F.expr(arrival_expr), percentiles)).first()[0]
        if percentiles
        else None
    )
    lower_bounds = F.filter(
        F.lit(bounds or []).cast("array<bigint>"),
        lambda bound: bound < F.expr(arrival_expr),
    )
    return df.withColumn("delivery", F.size(lower_bounds))
