"""A directory of versioned Parquet tables with atomic multi-table commits.

    <root>/<table>/<write>/      plain Parquet, immutable once written
    <root>/_versions/<n>.json    manifest of the writes, or parts of writes, in each table at version n

A change writes new directories and then commits the next version. Until then readers
see the previous one, so a job that fails midway exposes no partial results. Nothing is ever
deleted; replaced data is only dropped from the manifest. A single writer is assumed.

A table may be *sharded*: its writes are hash-partitioned on key columns, so that
a few keys can be read or updated without a full table scan.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from os import PathLike
from typing import Any
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendertrace.execution import run_concurrently, new_scratch_path
from tendertrace.operators.joins import anti_join, among, shuffle_partitions
from tendertrace.storage.files import Folder

Target = str | PathLike | None

SHARD = "shard"


class Snapshot:
    """The tables at one version, and its ``notes``: small metadata such as the last processed batch."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self.manifest = manifest
        self._folder = folder

    @property
    def notes(self) -> dict[str, Any]:
        return self.manifest["notes"]

    @property
    def tables(self) -> list[str]:
        return sorted(self.manifest["tables"])

    def __contains__(self, table: str) -> bool:
        return table in self.manifest["tables"]

    def paths(self, table: str) -> list[str]:
        """Return the table's Parquet directories and files, so that other tools can read it."""
        return [self._folder.path(path) for path in self._writes(table)]

    def read(self, table: str, or_like: DataFrame | None = None) -> DataFrame:
        """Read the table. If it is missing and ``or_like`` is given, return an empty DataFrame with that schema."""
        if table not in self and or_like is not None:
            return or_like.limit(0)
        return self._scan(table, self._writes(table))

    def read_near(self, table: str, rows: DataFrame) -> DataFrame:
        """Read only the shards that the keys of ``rows`` hash to.

        If the table is missing, return an empty DataFrame with the schema of ``rows``.
        """
        return (
            self._scan(table, self._writes_near(table, rows))
            if table in self
            else rows.limit(0)
        )

    def _writes_near(self, table: str, rows: DataFrame) -> list[str]:
        shards = (
            rows.select(_compute_shard(**self.manifest["tables"][table]["sharding"]))
            .distinct()
            .collect()
        )
        shard_dirs = {f"{SHARD}={shard_id}" for (shard_id,) in shards}
        return [
            path
            for path in self._writes(table)
            if shard_dirs.intersection(path.split("/"))
        ]

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._schema(table)).parquet(
            *map(self._folder.path, paths)
        )

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(
            self.manifest["tables"][table]["schema"]
        ).toNullable()

    def _writes(self, table: str) -> list[str]:
        if table not in self:
            raise LookupError(f"There is no table {table!r} in {self._folder.root}.")
        return self.manifest["tables"][table]["writes"]


class Change(Snapshot):
    """An open transaction that builds the next version. Reads see its own uncommitted writes."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        super().__init__(spark, folder, deepcopy(manifest))
        self._published = manifest

    @property
    def modified(self) -> bool:
        return self.manifest != self._published

    def replace(
        self, table: str, rows: DataFrame, shard_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        With ``shard_by``, the shard count equals the number of shuffle partitions.
        """
        entry = self.manifest["tables"][table] = {"schema": rows.schema.jsonValue()}
        if shard_by:
            entry["sharding"] = {
                "keys": list(shard_by),
                "count": shuffle_partitions(rows),
            }
        entry["writes"] = self._write(table, rows)
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, table, rows) for table, rows in tables.items()),
        )

    def append(
        self, table: str, rows: DataFrame, shard_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to the table and return the written rows. ``shard_by`` applies only if the table is new."""
        if table not in self:
            return self.replace(table, rows, shard_by)
        paths = self._write(table, rows.to(self._schema(table)))
        written = self._scan(table, paths)
        if not written.isEmpty():
            self._writes(table).extend(paths)
        return written

    def insert_absent(
        self, table: str, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append the rows whose key is not yet in the table. Existing rows are never updated."""
        return self.append(
            table, anti_join(rows, self.read(table), keys) if table in self else rows
        )

    def revise(
        self,
        table: str,
        key_sets: Sequence[DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        derived_exprs: Sequence[str] = (),
    ) -> bool:
        """Apply ``transform`` copy-on-write. It must only update or delete rows with a key in one of ``key_sets``.

        Only files containing a matching row are rewritten; returns True if that was every file.
        Keys must not be null. The keys and the transform may use the columns in ``derived_exprs``,
        which are aliased row-level expressions and are not stored.
        """
        # A checksum is cheaper to shuffle than a file name, and a collision only rewrites one extra file.
        rows = self.read(table).selectExpr(
            "*", *derived_exprs, "crc32(_metadata.file_name) AS _file"
        )
        checksums = {
            checksum
            for (checksum,) in _filter_by_key_sets(rows, key_sets)
            .select("_file")
            .distinct()
            .collect()
        }
        if not checksums:
            return False
        files = self._files(table)
        affected_files = {
            file
            for file in files
            if crc32(file.rpartition("/")[2].encode()) in checksums
        }
        paths = self._writes(table)
        for folder in sorted(
            {file.rpartition("/")[0] for file in affected_files}.intersection(paths)
        ):
            first, *rest = (file for file in files if file.startswith(f"{folder}/"))
            # Spark creates the first part file of a write even if that partition is empty.
            is_placeholder = (
                first not in affected_files and self._scan(table, [first]).isEmpty()
            )
            paths.remove(folder)
            paths.extend(rest if is_placeholder else [first, *rest])
        is_full_rewrite = affected_files.issuperset(paths)
        self._rewrite(
            table,
            sorted(affected_files),
            lambda df: transform(df.selectExpr("*", *derived_exprs)),
        )
        return is_full_rewrite

    def _files(self, table: str) -> list[str]:
        """Return the sorted paths of the table's data files, relative to the store root."""
        relative_path_pattern = re.compile(rf"/({table}/\w+/({SHARD}=\d+/)?[^/]+)\Z")
        return sorted(
            relative_path_pattern.search(path)[1]
            for path in self.read(table).inputFiles()
        )

    def revise_near(
        self, table: str, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the shards that `read_near` selects by applying ``transform`` to them."""
        self._rewrite(table, self._writes_near(table, rows), transform)

    def _rewrite(
        self,
        table: str,
        old_paths: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        paths = self._writes(table)
        replaced_paths = set(old_paths)
        paths[:] = [path for path in paths if path not in replaced_paths]
        self.append(table, transform(self._scan(table, old_paths)))

    def compact(self, table: str) -> None:
        """Rewrite the table into evenly sized files."""
        self._rewrite(
            table, list(self._writes(table)), lambda rows: rows.hint("rebalance")
        )

    def clear(self) -> None:
        """Reset this version to an empty manifest."""
        self.manifest = _create_empty_manifest()

    def attachment(self, name: str) -> str:
        """Allocate a new directory path for a non-table artifact, such as a model, and record it in `notes`."""
        self.notes[name] = self._folder.path(f"{name}/{uuid.uuid4().hex}")
        return self.notes[name]

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        write_dir = f"{table}/{uuid.uuid4().hex}"
        sharding = self.manifest["tables"][table].get("sharding")
        if not sharding:
            rows.write.parquet(self._folder.path(write_dir))
            return [write_dir]
        # Rebalancing keeps the file count per shard low while still splitting a skewed shard across tasks.
        sharded = rows.withColumn(SHARD, _compute_shard(**sharding)).hint(
            "rebalance", SHARD
        )
        sharded.write.partitionBy(SHARD).parquet(self._folder.path(write_dir))
        return [f"{write_dir}/{name}" for name in self._folder.subfolders(write_dir)]


class Store:
    """Versioned tables under ``root``, which defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: Target = None):
        self.spark = spark
        self.folder = Folder(
            spark, str(root) if root else new_scratch_path(spark, "store")
        )
        self._version = 0

    @property
    def version(self) -> int:
        """The latest version number, or 0 before the first commit."""
        stride = 1
        while stride:
            exists = self.folder.exists(_get_version_path(self._version + stride))
            self._version, stride = (
                (self._version + stride, 2 * stride)
                if exists
                else (self._version, stride // 2)
            )
        return self._version

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self.folder.read_text(_get_version_path(version)))
            if version
            else _create_empty_manifest()
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.folder, self._manifest(self.version))

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction and commit it on exit, unless the block raises or changes nothing."""
        version = self.version
        change = Change(self.spark, self.folder, self._manifest(version))
        yield change
        if change.modified:
            staging_path = f"_drafts/{uuid.uuid4().hex}.json"
            self.folder.write_text(
                staging_path, json.dumps(change.manifest, indent=1, sort_keys=True)
            )
            self.folder.publish(staging_path, _get_version_path(version + 1))

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, commit, and return the written rows."""
        with self.change() as change:
            return change.replace(table, rows)

    def insert_absent(
        self, table: str, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Insert the rows whose key is not yet in the table, commit, and return the full table."""
        with self.change() as change:
            change.insert_absent(table, rows, keys)
            return change.read(table)

    def workspace(self, name: str) -> str:
        """Return a directory path that is stable across runs until the store is cleared."""
        with self.change() as change:
            return change.notes.get(name) or change.attachment(name)

    def compact(self) -> None:
        """Compact every table that is fragmented across multiple paths, such as by repeated appends."""
        with self.change() as change:
            for table in change.tables:
                if len(change.paths(table)) > 1:
                    change.compact(table)


def _filter_by_key_sets(rows: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Return the rows with a key in any of the ``key_sets``, using a single scan."""
    if len(key_sets) == 1:
        return among(rows, key_sets[0], key_sets[0].columns)
    flags = [f"_in_set_{index}" for index in range(len(key_sets))]
    for keys, flag in zip(key_sets, flags):
        rows = rows.join(keys.withColumn(flag, F.lit(True)), keys.columns, "left")
    return rows.filter(F.coalesce(*flags)).drop(*flags)


def _compute_shard(keys: Sequence[str], count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(count))


def _create_empty_manifest() -> dict:
    return {"tables": {}, "notes": {}}


def _get_version_path(version: int) -> str:
    return f"_versions/{version:08d}.json"
