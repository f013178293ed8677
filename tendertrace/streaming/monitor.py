"""Run a monitor over a stream with exactly-once semantics.

A contract may arrive years late and must still be joined to its history, so no watermark can
bound a monitor's state, and a high-volume agency must not be processed by a single task. A
monitor therefore keeps its state in tables and joins each micro-batch to them like any batch
job. State, output and batch id are committed as one version of the store, so a batch that
Spark replays after a failure is detected and skipped.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tendertrace.storage.store import Change, Store


class Monitor(Protocol):
    """Maintains the output table ``name`` and any state tables it needs."""

    name: str

    def process(self, batch: DataFrame, change: Change) -> None:
        """Process a micro-batch and write its results. Batches must be in arrival order."""


def attach(monitor: Monitor, store: Store, stream: DataFrame) -> DataStreamWriter:
    """Return a writer that passes each micro-batch of ``stream`` to ``monitor``.

    The caller sets the trigger and starts the query. Batch ids are scoped to a
    checkpoint, so use the same ``checkpointLocation`` for the lifetime of the store.
    """
    last_batch_key = f"{monitor.name}.last_batch"

    def process_once(batch: DataFrame, batch_id: int) -> None:
        with store.change() as change:
            if batch_id > change.notes.get(last_batch_key, -1):
                monitor.process(batch, change)
                change.notes[last_batch_key] = batch_id

    return stream.writeStream.foreachBatch(process_once)
