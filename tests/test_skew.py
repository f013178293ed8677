"""Tests that operators return exact results on skewed data and distribute hot keys across tasks."""

import pytest
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.model import GraphRecords
from tendertrace.operators import bidding, pairing, ranking, split_counts, ties
from tendertrace.operators.components import find_clusters, connected_components
from tendertrace.operators.joins import lookup
from tendertrace.operators.ownership import find_ultimate_owners
from tendertrace.operators.splitting import get_small_contracts
from tendertrace.operators.subjects import split_same_subject
from tendertrace.plans.context import open_graph
from tests.comparing import rows

# A group this large has over a billion pairs, too many to enumerate in a test.
HOT_KEY_ROW_COUNT = 50_000

contracts_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "b", None]),
        st.sampled_from("xxy"),
        st.none() | st.integers(-40, 40),
    ),
    min_size=10,
    max_size=30,
)


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_key_pairs_are_spread_across_partitions(spark):
    pairs = pairing.find_pairs_by_key(
        spark.range(3000).selectExpr("id", "'one' AS key"), ["key"], "id"
    )
    assert pairs.count() == 3000 * 2999 // 2
    assert largest_partition_share(pairs) < 0.5


@pytest.fixture
def large_data_session(spark):
    """Return a session configured to plan small datasets as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


def test_lookup_against_aggregate_allows_skew_join_optimization(
    large_data_session, capsys
):
    facts = large_data_session.range(0, 20_000, 1, 8).selectExpr(
        "id", "string(if(id < 100, id, 0)) AS key"
    )
    joined = (
        lookup(facts, facts.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.expr("sum(id * count)"))
    )
    joined.collect()
    assert "skew=true" in get_physical_plan(joined, capsys)


def test_row_numbers_and_ranks_continue_across_partitions(large_data_session):
    records = [
        (None if row_id % 7 == 0 else "hot", row_id % 3, row_id)
        for row_id in range(500)
    ]
    df = large_data_session.createDataFrame(records, "key string, value int, id int")

    def get_expected_positions(sort_key) -> list[tuple]:
        return [
            (
                row_id,
                1
                + sum(
                    other_key == key and sort_key(*rest) < sort_key(value, row_id)
                    for other_key, *rest in records
                ),
            )
            for key, value, row_id in records
        ]

    numbered = ranking.number_rows(df, ["key"], [F.desc("value"), "id"])
    assert rows(numbered, "id", "position") == get_expected_positions(
        lambda value, row_id: (-value, row_id)
    )
    ranked = ranking.rank_descending(df, ["key"], "value", "id")
    assert rows(ranked, "id", "position") == get_expected_positions(
        lambda value, row_id: -value
    )


def test_split_pairs_for_hot_key_are_counted_without_enumeration(spark):
    contracts = spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        "'a' AS agency_id",
        "'s' AS supplier_id",
        "date_add('2026-01-01', int(id % 20)) AS signed_on",
        "1 AS total_value",
    )
    assert rows(split_counts.dealing_summary(contracts), "n_split_pairs") == [
        (HOT_KEY_ROW_COUNT * (HOT_KEY_ROW_COUNT - 1) // 2,)
    ]


def test_link_counts_and_clusters_for_large_hubs_avoid_enumerating_links(spark):
    def make_hub(name: str, start_id: int) -> DataFrame:
        members = spark.range(start_id, start_id + HOT_KEY_ROW_COUNT)
        return members.selectExpr(
            "id AS supplier_id", f"'{name}' AS hub", "true AS inside", "true AS facing"
        )

    memberships = ties.prune_hubs(
        make_hub("building", 0).union(make_hub("manager", HOT_KEY_ROW_COUNT // 2))
    )
    n_suppliers = HOT_KEY_ROW_COUNT * 3 // 2
    link_counts = ties.count_links(memberships).groupBy("n_links").count()
    assert rows(link_counts) == [
        (HOT_KEY_ROW_COUNT - 1, HOT_KEY_ROW_COUNT),
        (n_suppliers - 1, HOT_KEY_ROW_COUNT // 2),
    ]
    assert rows(
        find_clusters(memberships).groupBy("cluster_id", "cluster_size").count()
    ) == [(0, n_suppliers, n_suppliers)]


def test_largest_hub_is_not_expanded_for_each_overlapping_hub(spark):
    largest_hub = spark.range(10 * HOT_KEY_ROW_COUNT).selectExpr(
        "id AS supplier_id", "'giant' AS hub"
    )
    # Each of the 100 hubs shares 300 members with the largest hub and has one member outside it.
    overlapping_hubs = spark.range(-100, 30_000).selectExpr(
        "id", "string(pmod(id, 100))"
    )
    memberships = ties.prune_hubs(
        largest_hub.union(overlapping_hubs).selectExpr(
            "*", "true AS inside", "true AS facing"
        )
    )
    link_counts = ties.count_links(memberships).groupBy("n_links").count()
    assert rows(link_counts) == [
        (300, 100),
        (10 * HOT_KEY_ROW_COUNT - 1, 10 * HOT_KEY_ROW_COUNT - 30_000),
        (10 * HOT_KEY_ROW_COUNT, 30_000),
    ]


def test_dissimilar_subjects_for_hot_key_are_not_compared(spark):
    contracts = spark.range(HOT_KEY_ROW_COUNT + 1).selectExpr(
        "id AS contract_id",
        *(
            "'a' AS agency_id",
            "'s' AS supplier_id",
            "DATE '2026-01-01' AS signed_on",
            "1 AS total_value",
        ),
        f"format_string('compra x%1$d y%1$d z%1$d', id % {HOT_KEY_ROW_COUNT}) AS subject",
    )
    pairs = split_same_subject(GraphRecords(None, None, None, contracts))
    assert rows(pairs, "contract_id_1", "contract_id_2", "similarity") == [
        (0, HOT_KEY_ROW_COUNT, 1)
    ]


def test_ownership_traversal_skips_holdings_that_own_no_supplier(spark):
    chain = spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        "lpad(id, 8, 0) AS root", "format_string('%08d000100', id + 1) AS partner_id"
    )
    individual_owner = spark.range(1).selectExpr(
        f"lpad({HOT_KEY_ROW_COUNT}, 8, 0)", "'00000000001'"
    )
    supplier_near_owner = spark.range(
        HOT_KEY_ROW_COUNT - 2, HOT_KEY_ROW_COUNT - 1
    ).selectExpr("format_string('%08d000100', id) AS supplier_id")
    assert rows(
        find_ultimate_owners(supplier_near_owner, chain.union(individual_owner)),
        "depth",
    ) == [(3,)]


def test_frequent_bidder_with_many_links_avoids_join_explosion(spark):
    def pair_with_hot_supplier(group_column: str, offset: int) -> DataFrame:
        members_expr = f"explode(array(-1, id + {offset})) AS supplier_id"
        return spark.range(HOT_KEY_ROW_COUNT).selectExpr(
            f"string(id) AS {group_column}", members_expr
        )

    bids = pair_with_hot_supplier("tender_id", 0).selectExpr("*", "false AS won")
    links = pair_with_hot_supplier("hub", HOT_KEY_ROW_COUNT - 1).selectExpr(
        "*", "true AS inside", "true AS facing"
    )
    assert rows(
        bidding.find_linked_participants(bids, links), "supplier_id", "n_links"
    ) == [(-1, 1), (HOT_KEY_ROW_COUNT - 1, 1)]


def test_company_with_many_branches_and_partners_avoids_join_explosion(spark):
    numbers = spark.range(1, HOT_KEY_ROW_COUNT + 1)
    suppliers = numbers.selectExpr(
        "explode(array(lpad(id, 14, 0), format_string('%08d000100', id))) AS supplier_id"
    )
    partners = numbers.selectExpr(
        "explode(array('00000000', lpad(id, 8, 0))) AS root", "string(id) AS partner_id"
    )
    assert (
        ties.build_partner_memberships(suppliers, partners).count()
        <= 5 * HOT_KEY_ROW_COUNT
    )


def test_connected_components_converges_quickly_on_long_chains(spark):
    two_chains = (
        spark.range(2000).filter("id <> 700").selectExpr("id AS src", "id + 1 AS dst")
    )
    component_ranges = (
        connected_components(two_chains)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert rows(component_ranges.drop("component")) == [
        (0, 700, 701),
        (701, 2000, 1300),
    ]


def test_finds_ultimate_owners_through_long_ownership_cycle(spark):
    holdings = spark.range(100).selectExpr(
        "format_string('%08d', id) AS root",
        "format_string('%08d000100', (id + 1) % 100) AS partner_id",
    )
    individual_owner = spark.range(1).selectExpr("'00000099'", "'00000000001'")
    owners = find_ultimate_owners(
        holdings.selectExpr("partner_id AS supplier_id"),
        holdings.union(individual_owner),
    )
    assert rows(owners, "supplier_id", "depth") == [
        (f"{i:08d}000100", 100 - i) for i in range(100)
    ]


def test_value_filter_and_projection_are_pushed_down_to_scan(
    spark, seed_tables, capsys
):
    plan = get_physical_plan(
        get_small_contracts(open_graph(spark, seed_tables), 10_000), capsys
    )
    assert "Or(IsNull(valor_global),LessThan(valor_global,10000.00))" in plan
    assert "objeto_contrato" not in plan
