from pathlib import Path
from types import SimpleNamespace

import pytest

from tendertrace.execution import pin, get_checkpoint_dir
from tendertrace.storage.store import Store
from tests.comparing import rows


def test_multi_table_transaction_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.change() as txn:
        txn.append("numbers", spark.range(2, 4))
        txn.replace("others", spark.range(1))
        assert txn.read("numbers").count() == 4
        raise KeyboardInterrupt
    snapshot = Store(spark, tmp_path).snapshot()
    assert snapshot.tables == ["numbers"]
    assert rows(snapshot.read("numbers")) == [(0,), (1,)]


def test_insert_absent_preserves_existing_rows_and_skips_empty_commits(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.insert_absent(
        "names", spark.range(2).selectExpr("id", "'old' AS name"), ["id"]
    )
    for _ in range(2):
        result_df = store.insert_absent(
            "names", spark.range(3).selectExpr("'new' AS name", "id"), ["id"]
        )
        assert rows(result_df) == [(0, "old"), (1, "old"), (2, "new")]
        assert store.version == 2


def test_reader_snapshot_is_isolated_from_replace_and_compaction(spark, tmp_path):
    store = Store(spark, tmp_path)
    for size in (1, 2):
        snapshot_df = store.insert_absent("numbers", spark.range(size), ["id"])
    store.compact()
    assert len(store.snapshot().paths("numbers")) == 1
    assert rows(store.read("numbers")) == [(0,), (1,)]
    store.replace("numbers", spark.range(0))
    assert rows(snapshot_df) == [(0,), (1,)]


def test_revise_rewrites_only_affected_paths(spark, tmp_path):
    store = Store(spark, tmp_path)
    for size in (2, 4, 6):
        store.insert_absent("numbers", spark.range(size), ["id"])
    first_path, second_path, third_path = store.snapshot().paths("numbers")
    with store.change() as txn:
        txn.revise("numbers", [spark.range(3, 4)], lambda df: df.filter("id <> 3"))
    assert rows(store.read("numbers")) == [(0,), (1,), (2,), (4,), (5,)]
    assert {first_path, second_path, third_path} & set(
        store.snapshot().paths("numbers")
    ) == {first_path, third_path}


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(spark, tmp_path).change() as stale_txn:
        stale_txn.notes["writer"] = "slow"
        with Store(spark, tmp_path).change() as winning_txn:
            winning_txn.notes["writer"] = "quick"
    assert Store(spark, tmp_path).snapshot().notes == {"writer": "quick"}


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="no table 'contracts'"):
        Store(spark, tmp_path).read("contracts")


def test_checkpoints_and_default_targets_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpointed_df = pin(spark.range(3))
    assert any(checkpoint_dir.glob("*/rdd-*"))
    assert checkpointed_df.count() == 3
    assert Path(Store(spark).folder.root).is_relative_to(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_sharded_table_reads_and_rewrites_only_matching_shards(spark, tmp_path):
    store = Store(spark, tmp_path)
    keys_df = spark.range(7, 8)
    with store.change() as txn:
        txn.replace("numbers", spark.range(100), shard_by=["id"])
        original_paths = set(txn.paths("numbers"))
        shard_rows = rows(txn.read_near("numbers", keys_df))
        txn.revise_near("numbers", keys_df, lambda df: df.filter("id <> 7"))
        assert txn.read_near("numbers", spark.range(0)).isEmpty()
    assert (7,) in shard_rows and len(shard_rows) < 50
    assert len(original_paths - set(store.snapshot().paths("numbers"))) == 1
    store.compact()
    assert rows(store.snapshot().read_near("numbers", keys_df)) == [
        row for row in shard_rows if row != (7,)
    ]
    assert store.read("numbers").count() == 99
