"""Test that streaming results match batch results regardless of micro-batch boundaries, stops and restarts."""

from datetime import datetime
from itertools import combinations
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tendertrace.execution import run_concurrently
from tendertrace.plans import sql, streams
from tendertrace.plans.catalog import JOBS
from tendertrace.plans.loading import rebuild_graph
from tendertrace.plans.maintenance import delete_cascade, insert_contracts
from tendertrace.storage.files import Folder
from tendertrace.storage.store import Snapshot, Store
from tendertrace.streaming.findings import FindingChanges, FindingsReconciliationError
from tests import awkward, seed
from tests.building import make_feed_rows, contract, write_tables
from tests.comparing import assert_matches_sql, rows
from tests.seed import ALFA, INSTITUTE, THIRD_SPLIT_CONTRACT
from tests.worked_examples import A, B, C, make_timestamp, day, warehouse

# stream_finding_changes orders events by time rather than by ID, so it has a separate resume test.
STREAMING_JOBS = [
    name
    for name in JOBS
    if name.startswith("stream_") and name != "stream_finding_changes"
]


def make_contract_event(contract_id: str, signed_on: str, received_on: str) -> dict:
    return contract(
        contract_id,
        INSTITUTE,
        ALFA,
        1,
        signed_on,
        received_at=datetime.fromisoformat(received_on),
    )


def test_streams_resume_when_new_input_arrives(spark, tmp_path):
    full_tables = awkward.tables(seed=3)
    initial_tables = full_tables | {
        "feed": [row for row in full_tables["feed"] if row["feed_id"] < 50],
        "responses": [
            row for row in full_tables["responses"] if row["response_id"] < 25
        ],
    }

    def assert_job_resumes(name: str) -> None:
        source = tmp_path / name / "in"
        target = tmp_path / name / "out"
        JOBS[name](
            spark, write_tables(source, **initial_tables), target=target, deliveries=1
        )
        result_df = JOBS[name](
            spark, write_tables(source, **full_tables), target=target, deliveries=3
        )
        assert not result_df.isEmpty(), name
        assert_matches_sql(result_df, sql.get_statement(name), source)

    run_concurrently(
        spark, *(lambda name=name: assert_job_resumes(name) for name in STREAMING_JOBS)
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_applied_exactly_once(
    spark, awkward_tables, tmp_path, monkeypatch, published
):
    original_publish = Folder.publish

    def fail_on_second_batch(folder: Folder, draft: str, name: str) -> None:
        should_fail = name.endswith(".json") and '.last_batch": 1' in folder.read_text(
            draft
        )
        if published or not should_fail:
            original_publish(folder, draft, name)
        if should_fail:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(Folder, "publish", fail_on_second_batch)
        streams.stream_agency_spend(
            spark, awkward_tables, target=tmp_path, deliveries=3
        )

    for _ in range(2):
        totals_df = streams.stream_agency_spend(spark, awkward_tables, target=tmp_path)
        assert_matches_sql(
            totals_df, sql.get_statement("stream_agency_spend"), awkward_tables
        )


def test_invalid_rows_are_quarantined_and_rebuild_resets_stream(spark, tmp_path):
    feed = make_feed_rows(
        THIRD_SPLIT_CONTRACT | {"method_id": 9},
        THIRD_SPLIT_CONTRACT,
        THIRD_SPLIT_CONTRACT,
        THIRD_SPLIT_CONTRACT | {"contract_id": None},
    )
    source = write_tables(tmp_path / "in", **seed.TABLES, feed=feed)
    assert rows(
        streams.stream_graph_insert(spark, source, target=tmp_path / "out"), "feed_id"
    ) == [(2,)]
    store = Store(spark, tmp_path / "out")
    assert rows(store.read("feed_quarantine"), "feed_id", "fault") == [
        (1, "unknown_method"),
        (4, "no_id"),
    ]
    assert store.read("edges").count() == 33

    rebuild_graph(spark, source, target=tmp_path / "out")
    assert rows(
        streams.stream_graph_insert(
            spark, source, target=tmp_path / "out", deliveries=1
        ),
        "feed_id",
    ) == [(2,)]


def test_expired_contracts_are_evicted_and_late_contracts_are_backfilled(
    spark, tmp_path
):
    feed = make_feed_rows(
        make_contract_event("first", "2026-01-01", "2026-01-01"),
        make_contract_event("mistyped year", "2062-01-02", "2026-01-02"),
        make_contract_event("moves the clock", "2026-05-01", "2026-05-01"),
        make_contract_event("just in time", "2026-01-31", "2026-05-01"),
        make_contract_event("a day late", "2026-01-30", "2026-05-01"),
        make_contract_event("much later", "2026-12-01", "2026-12-01"),
    )
    source = write_tables(tmp_path / "in", feed=feed)
    alerts_df = streams.stream_recent_split_alerts(
        spark, source, target=tmp_path / "out", deliveries=2
    )
    assert rows(alerts_df, "contract_id_1", "contract_id_2") == [
        ("first", "just in time")
    ]
    store = Store(spark, tmp_path / "out")
    assert rows(store.read("backfill"), "contract_id") == [
        ("a day late",),
        ("mistyped year",),
    ]
    assert rows(store.read("held_contracts"), "contract_id") == [("much later",)]


def test_row_with_out_of_order_receipt_time_is_still_paired(spark, tmp_path):
    feed = make_feed_rows(
        make_contract_event("first", "2026-01-01", "2026-01-01"),
        make_contract_event("much later", "2026-12-01", "2026-12-01"),
        make_contract_event("held up in a queue", "2026-01-02", "2026-01-02"),
    )
    alerts_df = streams.stream_recent_split_alerts(
        spark, write_tables(tmp_path, feed=feed), deliveries=2
    )
    assert rows(alerts_df, "contract_id_1", "contract_id_2") == [
        ("first", "held up in a queue")
    ]


def test_live_alerts_evict_state_after_watermark_passes(spark, tmp_path):
    feed = make_feed_rows(
        make_contract_event("early", "2026-01-01", "2026-01-01"),
        make_contract_event("early", "2026-01-01", "2026-04-01"),
        make_contract_event("as late as a partner can be", "2026-01-31", "2026-05-01"),
        make_contract_event("years later", "2029-01-01", "2029-01-01"),
    )
    alerts_df = streams.stream_live_split_alerts(
        spark, write_tables(tmp_path / "in", feed=feed), target=tmp_path / "out"
    )
    assert rows(alerts_df, "contract_id_1", "contract_id_2") == [
        ("as late as a partner can be", "early")
    ]
    workspace = Store(spark, tmp_path / "out").workspace("live_split_alerts_stream")
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{workspace}/checkpoint")
    )
    # The only remaining contract has a state row for each of the two time buckets its window overlaps.
    assert rows(state_df, "value.contract_id_1") == [("years later",)] * 2


def test_live_alerts_do_not_drop_rows_behind_watermark(spark, tmp_path):
    feed = make_feed_rows(
        make_contract_event("first", "2026-01-01", "2026-01-01"),
        make_contract_event("much later", "2026-12-01", "2026-12-01"),
        make_contract_event("held up in a queue", "2026-01-02", "2026-01-02"),
    )
    source = write_tables(tmp_path, feed=feed)

    def collect_alerts(deliveries: int) -> list[tuple]:
        return rows(
            streams.stream_live_split_alerts(spark, source, deliveries=deliveries),
            "contract_id_1",
            "contract_id_2",
        )

    assert (
        run_concurrently(spark, *(lambda n=n: collect_alerts(n) for n in (1, 2, 3)))
        == [[("first", "held up in a queue")]] * 3
    )


def test_late_committed_row_with_lower_id_is_ingested(spark, tmp_path):
    first, second, third = make_feed_rows(
        *(
            make_contract_event(contract_id, "2026-01-01", "2026-01-01")
            for contract_id in "abc"
        )
    )
    for feed in ([first, third], [first, third, second]):
        totals_df = streams.stream_agency_spend(
            spark, write_tables(tmp_path / "in", feed=feed), target=tmp_path / "out"
        )
        assert rows(totals_df, "n_contracts") == [(len(feed),)]


def test_single_row_batch_prunes_shards_and_does_not_rebuild_history(
    spark, tmp_path, monkeypatch
):
    source, target = tmp_path / "in", tmp_path / "out"
    streams.stream_split_alerts(
        spark, write_tables(source, **seed.TABLES), target=target
    )
    snapshot_before = Store(spark, target).snapshot()
    original_read_near = Snapshot.read_near
    files_read = {}

    def spy_read_near(snapshot: Snapshot, table: str, keys):
        shards_df = original_read_near(snapshot, table, keys)
        files_read[table] = shards_df.inputFiles()
        return shards_df

    monkeypatch.setattr(Snapshot, "read_near", spy_read_near)
    alerts_df = streams.stream_split_alerts(
        spark,
        write_tables(source, **seed.TABLES, feed=make_feed_rows(THIRD_SPLIT_CONTRACT)),
        target=target,
    )
    assert rows(alerts_df, "contract_id_1") == [("C01",), ("C02",)]
    for table in ("split_alerts_contracts", "split_alerts_contract_ids"):
        assert len(files_read[table]) <= 1 < len(snapshot_before.paths(table))
        assert set(snapshot_before.paths(table)) < set(
            Store(spark, target).snapshot().paths(table)
        )


def test_alerts_reflect_inserts_and_deletes_in_stored_graph(spark, tmp_path):
    source = tmp_path / "in"
    graph_path = tmp_path / "graph"
    feed = make_feed_rows(
        THIRD_SPLIT_CONTRACT,
        THIRD_SPLIT_CONTRACT | {"contract_id": "C12"},
        THIRD_SPLIT_CONTRACT | {"contract_id": "C13"},
    )
    insert_contracts(
        spark, write_tables(source, **seed.TABLES, feed=feed[:1]), target=graph_path
    )

    def collect_paired_ids(contract_id: str, n_rows: int) -> list[str]:
        write_tables(source, feed=feed[:n_rows])
        alerts_df = streams.stream_split_alerts(
            spark, source, graph_at=graph_path, target=tmp_path / "out", deliveries=1
        )
        return [
            id_1
            for id_1, id_2 in rows(alerts_df, "contract_id_1", "contract_id_2")
            if id_2 == contract_id
        ]

    assert collect_paired_ids("C12", 2) == ["C01", "C02", "C11"]
    delete_cascade(
        spark,
        write_tables(
            source, delete_requests=[{"label": "contract", "node_key": "C01"}]
        ),
        target=graph_path,
    )
    assert collect_paired_ids("C13", 3) == ["C02", "C11", "C12"]


def test_graph_insert_stream_detects_delete_between_runs(spark, tmp_path):
    source, target = tmp_path / "in", tmp_path / "out"
    feed = make_feed_rows(
        THIRD_SPLIT_CONTRACT, THIRD_SPLIT_CONTRACT, THIRD_SPLIT_CONTRACT
    )
    tables = seed.TABLES | {
        "delete_requests": [{"label": "contract", "node_key": "C11"}]
    }

    def run_insert_stream(n_rows: int) -> list[tuple]:
        write_tables(source, **tables, feed=feed[:n_rows])
        return rows(
            streams.stream_graph_insert(spark, source, target=target), "feed_id"
        )

    assert run_insert_stream(2) == [(1,)]
    delete_cascade(spark, source, target=target)
    assert run_insert_stream(3) == [(3,)]


def replay_events(tables: dict) -> tuple[list[tuple], dict]:
    """Apply events one at a time and return the finding changes and the final contracts."""
    dimension_tables = {
        "agency": "agency_units",
        "supplier": "suppliers",
        "method": "methods",
    }
    known_nodes = {
        (label, str(row[f"{label}_id"]))
        for label, table in dimension_tables.items()
        for row in tables[table]
    }
    contracts_by_id = {row["contract_id"]: row for row in tables["facts"]}

    def compute_findings() -> set[tuple]:
        return {
            (left_id, right_id)
            for (left_id, left), (right_id, right) in combinations(
                sorted(contracts_by_id.items()), 2
            )
            if all(
                left[f"{x}_id"] == right[f"{x}_id"]
                and (x, left[f"{x}_id"]) in known_nodes
                for x in ("agency", "supplier")
            )
            and max(left["total_value"], right["total_value"]) < 10_000
            and abs(
                datetime.fromisoformat(left["signed_on"])
                - datetime.fromisoformat(right["signed_on"])
            ).days
            <= 30
        }

    events = [
        (row["received_at"], False, row["feed_id"], row) for row in tables["feed"]
    ]
    events += [
        (row["requested_at"], True, row["delete_id"], row)
        for row in tables["delete_requests"]
    ]
    changes = []
    for _, is_delete, event_id, row in sorted(events):
        previous_findings = compute_findings()
        if is_delete:
            known_nodes.discard((row["label"], row["node_key"]))
            contracts_by_id.pop(
                row["node_key"] if row["label"] == "contract" else None, None
            )
        elif all(
            (label, str(row[f"{label}_id"])) in known_nodes
            for label in dimension_tables
        ):
            contracts_by_id.setdefault(row["contract_id"], row)
        changes += [
            ("raised", event_id, *pair)
            for pair in compute_findings() - previous_findings
        ]
        changes += [
            ("withdrawn", event_id, *pair)
            for pair in previous_findings - compute_findings()
        ]
    return sorted(changes), contracts_by_id


@pytest.mark.parametrize("stops", [[60], [25, 60]], ids=["one batch", "resumed"])
def test_finding_changes_match_sequential_event_replay(spark, tmp_path, stops):
    rng = Random(len(stops))

    def make_random_contract(number: int, **overrides) -> dict:
        parties = (rng.choice("XY"), rng.choice([A, B, C]))
        value = rng.choice([1, 1, 1, 10_000])
        return contract(
            f"c{number}",
            *parties,
            value,
            str(day(rng.randrange(50))),
            method_id=rng.choice([1, 2]),
            **overrides,
        )

    delete_targets = [
        ("contract", f"c{rng.randrange(30)}", rng.randrange(60)) for _ in range(50)
    ]
    delete_targets += [
        ("supplier", C, 20),
        ("supplier", C, 50),
        ("method", "02", 5),
        ("method", "1", 40),
        ("agency", "Y", 50),
    ]
    facts = [make_random_contract(number) for number in range(15)]
    feed = make_feed_rows(
        *(
            make_random_contract(
                rng.randrange(30), received_at=make_timestamp(rng.randrange(60))
            )
            for _ in range(90)
        )
    )
    delete_requests = [
        {
            "delete_id": n,
            "requested_at": make_timestamp(minute),
            "label": label,
            "node_key": key,
        }
        for n, (label, key, minute) in enumerate(delete_targets)
    ]

    for cutoff_minute in stops:
        tables = warehouse(
            *facts,
            feed=[row for row in feed if row["received_at"].minute < cutoff_minute],
            delete_requests=[
                row
                for row in delete_requests
                if row["requested_at"].minute < cutoff_minute
            ],
        )
        source = write_tables(tmp_path / "in", **tables)
        result_df = streams.stream_finding_changes(
            spark, source, target=tmp_path / "out", deliveries=len(stops)
        )
    expected_changes, expected_contracts = replay_events(tables)
    assert (
        rows(result_df, "change", "event_id", "contract_id_1", "contract_id_2")
        == expected_changes
    )
    store = Store(spark, tmp_path / "out")
    assert rows(store.read("contracts"), "contract_id", "feed_id") == sorted(
        (key, row.get("feed_id")) for key, row in expected_contracts.items()
    )
    expected_edge_counts = [
        (row["agency_id"] != "Y") + (row["supplier_id"] != C) + (row["method_id"] != 1)
        for row in expected_contracts.values()
    ]
    assert store.read("edges").count() == sum(expected_edge_counts)


def test_reconciliation_fails_for_findings_without_recorded_changes(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", **seed.TABLES, feed=make_feed_rows(THIRD_SPLIT_CONTRACT)
    )
    rebuild_graph(spark, source, target=tmp_path / "out")
    store = Store(spark, tmp_path / "out")
    snapshot_before = store.snapshot()
    insert_contracts(spark, source, target=tmp_path / "out")
    with pytest.raises(FindingsReconciliationError, match="off by 2"):
        FindingChanges().reconcile(snapshot_before, store.snapshot())
