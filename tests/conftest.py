import os
import sys
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tendertrace.operators import paths
from tendertrace.session import build_session
from tendertrace.storage.store import Change
from tests import awkward, seed
from tests.building import write_tables

# On small data, runtime is dominated by compiling code, starting processes and opening files.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    f" -Djdk.lang.Process.launchMechanism={'VFORK' if sys.platform == 'linux' else 'POSIX_SPAWN'}"
)
SMALL_DATA_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("local[*]", SMALL_DATA_SETTINGS | settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the path to the sample dataset: about 9,000 contracts and their related tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def seed_tables(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("seed"), **seed.TABLES)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, to mimic planning on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def writes(monkeypatch) -> dict[str, list[DataFrame]]:
    """Capture the DataFrames written to any store during the test, keyed by table name."""
    original_write = Change._write
    captured = defaultdict(list)
    monkeypatch.setattr(
        Change,
        "_write",
        lambda change, table, df: captured[table].append(df)
        or original_write(change, table, df),
    )
    return captured
