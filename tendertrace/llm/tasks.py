"""Run vectorised Arrow UDFs over a text column, in batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tendertrace.execution import new_scratch_path
from tendertrace.storage.files import Folder

# A task's intermediate arrays take tens of times as much memory as its input batch.
BATCH_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def sanitize_text(text_col: str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def prepare_session(spark: SparkSession) -> None:
    """Make this library importable on the executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    _distribute_library(spark)


def apply_arrow_udf(
    spark: SparkSession,
    input_col: Column,
    schema: str,
    batch_fn: BatchFunction,
    min_bytes: int = 0,
) -> Column:
    """Apply ``batch_fn`` to batches of ``input_col`` and return a struct column with the given ``schema``.

    Within a task, batches are concatenated until they reach ``min_bytes``.
    """
    prepare_session(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            while (
                batch.nbytes < min_bytes
                and (next_batch := next(batches, None)) is not None
            ):
                batch = pa.concat_arrays([batch, next_batch])
            columns = [
                column if isinstance(column, pa.Array) else pa.array(column)
                for column in batch_fn(batch)
            ]
            typed_columns = [
                column.cast(field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(typed_columns, fields=fields)

    # The UDF is deterministic, but marking it otherwise stops the optimiser duplicating it in each filter that uses it.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(input_col)


def with_struct_fields(df: DataFrame, struct: Column, columns: str = "*") -> DataFrame:
    """Select ``columns`` and the fields of ``struct``, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.select(columns, struct.alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_computed_columns(
    df: DataFrame, text_col: str, schema: str, batch_fn: BatchFunction
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from batches of ``text_col``, without a shuffle."""
    return with_struct_fields(
        df, apply_arrow_udf(df.sparkSession, sanitize_text(text_col), schema, batch_fn)
    )


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to current and future executors via shared storage, and return its `SparkFiles` name."""
    path = _write_shared_file(spark, content, suffix)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def _write_shared_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    folder = Folder(spark, new_scratch_path(spark, "file"))
    name = uuid.uuid4().hex + suffix
    folder.write_bytes(name, content)
    return folder.path(name)


@cache
def _distribute_library(spark: SparkSession) -> None:
    package = __name__.partition(".")[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(resources.files(package), package):
            zip_file.writestr(name, source)
    spark.sparkContext.addPyFile(_write_shared_file(spark, archive.getvalue(), ".zip"))


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
