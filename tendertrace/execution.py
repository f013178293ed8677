"""Helpers for fault-tolerant checkpointing and concurrent execution of independent Spark actions."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MATERIALIZE_INTERVAL = 4
# Row limit for broadcasting a narrow DataFrame to avoid shuffling the other side of a join.
MAX_BROADCAST_ROWS = 500_000

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible from every executor.

    ``spark.checkpoint.dir`` is required on a cluster. In local mode, the default is
    a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tendertrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application id so old runs are easy to expire."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint so it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def pin_as_table(rows: DataFrame) -> DataFrame:
    """Like `pin`, but materialize as Parquet so Spark plans downstream joins with accurate size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if it is small. Without a hint, Spark shuffles both sides before it can tell."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def materialize_for_joins(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame as Parquet and apply `broadcast_if_small`."""
    return broadcast_if_small(*materialize_with_metric(pin_as_table, rows))


def checkpoint_iteration(
    rows: DataFrame, iteration: int, metric: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Truncate the lineage of an iteration's state and compute the aggregate ``metric`` in the same pass.

    A checkpoint inherits its plan's size estimate, and joins multiply these estimates until query
    planning becomes slow. Writing Parquet every `MATERIALIZE_INTERVAL` iterations resets the estimate.
    """
    return materialize_with_metric(
        pin_as_table if (iteration + 1) % MATERIALIZE_INTERVAL == 0 else pin,
        rows,
        metric,
    )


def materialize_with_metric(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metric: str = "count(*)",
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` with the given function and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.expr(f"{metric} AS measure"))),
        observation.get["measure"],
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
