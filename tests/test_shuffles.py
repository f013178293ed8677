"""Tests that jobs over the full warehouse avoid unnecessary shuffles."""

from collections import Counter

from tendertrace.operators import joins, ranking, ties
from tendertrace.plans import audit, loading, maintenance, preparation
from tendertrace.storage.store import Store
from tendertrace.streaming import findings
from tests import seed
from tests.building import contract, write_tables
from tests.comparing import rows, get_shuffle_partitionings


def test_audit_numbers_contracts_and_joins_agencies_in_one_shuffle(
    without_broadcasts, seed_tables, writes
):
    audit.full_audit_run(without_broadcasts, seed_tables)
    [agency_contracts] = writes["agency_contracts"]
    assert len(get_shuffle_partitionings(agency_contracts, "subject")) == 1


def test_read_warehouse_joins_agencies_and_suppliers_once(
    without_broadcasts, seed_tables
):
    # Deduplication and the agency join share one shuffle; the supplier join needs the other.
    assert (
        len(
            get_shuffle_partitionings(
                preparation.read_warehouse(without_broadcasts, seed_tables), "subject"
            )
        )
        == 2
    )


def test_join_deduplicates_hot_key_and_spreads_it_across_partitions(
    without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "STRIPE_ROWS", 10)
    without_broadcasts.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    matched_rows = [("busy", None), *(("busy", n) for n in range(200)), ("quiet", 1)]
    records = without_broadcasts.createDataFrame(
        [*matched_rows, ("unknown", 1), (None, 1)] * 2, "id string, amount long"
    )
    names = without_broadcasts.createDataFrame(
        [("busy", "BUSY"), ("quiet", "QUIET")], "id string, name string"
    )
    joined = joins.deduplicate_and_join(records, names, "id")
    assert len(get_shuffle_partitionings(joined, "amount")) == 1
    assert rows(joined) == [(key, amount, key.upper()) for key, amount in matched_rows]
    partition_sizes = Counter(rows(joined.selectExpr("spark_partition_id() AS task")))
    assert max(partition_sizes.values()) < len(matched_rows) / 2


def test_lookup_load_shuffles_only_columns_needed_for_supplier_names_and_totals(
    without_broadcasts, seed_tables, writes
):
    totals = loading.load_graph_lookups(without_broadcasts, seed_tables)
    [suppliers] = writes["suppliers"]
    assert get_shuffle_partitionings(suppliers, "subject") == []
    assert get_shuffle_partitionings(suppliers, "agency_id") == []
    assert len(get_shuffle_partitionings(totals, "agency_id")) == 1


def test_only_addresses_with_a_neighbour_become_hubs(spark):
    addresses = spark.createDataFrame(
        [
            (supplier_id, "A", "B", "C", "D", street_number)
            for supplier_id, street_number in zip("abcde", (1, 3, 6, 20, 20))
        ],
        "supplier_id string, street string, district string, town string, state string, door long",
    )
    assert rows(
        ties._build_near_address_memberships(addresses), "supplier_id", "inside"
    ) == [("a", False), ("a", True), ("b", False), ("b", True)]


def test_deduplicate_by_range_uses_one_shuffle_and_one_sort(spark, capsys):
    records = [("a", 1), ("a", 2), ("a", 1), (None, None), (None, None), ("b", None)]
    deduplicated = ranking.deduplicate_by_range(
        spark.createDataFrame(records, "name string, amount long"), ["name"]
    )
    deduplicated.sortWithinPartitions("name").explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort "), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )
    assert rows(deduplicated) == [(None, None), ("a", 1), ("a", 2), ("b", None)]


def test_findings_reconciliation_aggregates_only_eligible_contracts(
    spark, tmp_path, monkeypatch
):
    original_summary = findings.dealing_summary
    summary_inputs = []
    monkeypatch.setattr(
        findings,
        "dealing_summary",
        lambda df, *args: summary_inputs.append(df) or original_summary(df, *args),
    )
    contract_terms = {
        "small": (1, "2026-01-01"),
        "large": (10_000, "2026-01-01"),
        "undated": (1, None),
    }
    facts = [
        contract(contract_id, seed.INSTITUTE, seed.ALFA, *terms)
        for contract_id, terms in contract_terms.items()
    ]
    source = write_tables(tmp_path / "in", **seed.TABLES | {"facts": facts})
    loading.rebuild_graph(spark, source, target=tmp_path / "graph")
    snapshot = Store(spark, tmp_path / "graph").snapshot()
    findings.FindingChanges().reconcile(snapshot, snapshot)
    assert [rows(contracts, "contract_id") for contracts in summary_inputs] == [
        [("small",)]
    ] * 2


def test_ranked_rows_stay_columnar_to_allow_column_pruning(spark, capsys):
    sales = spark.createDataFrame(
        [("a", "x", 5), ("a", "y", 5), ("a", "z", 1)],
        "agency string, name string, paid long",
    )
    numbered = ranking.number_rows(sales, ["agency"], ["name"])
    ranked = ranking.rank_descending(sales, ["agency"], "paid", "name")
    for result, positions in ((numbered, [1, 2, 3]), (ranked, [1, 1, 3])):
        result.explain()
        assert "ExistingRDD" not in capsys.readouterr().out
        assert rows(result, "name", "position") == list(zip("xyz", positions))


def test_recheck_never_partitions_contracts_by_agency_alone(
    without_broadcasts, seed_tables
):
    shuffles = get_shuffle_partitionings(
        maintenance.insert_recheck_undo(without_broadcasts, seed_tables), "signed_on"
    )
    assert shuffles and all("supplier_id" in shuffle for shuffle in shuffles)
