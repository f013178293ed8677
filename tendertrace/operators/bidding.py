"""Collusion indicators for tenders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin, pin_as_table
from tendertrace.functions.tax_ids import company_root
from tendertrace.operators.joins import (
    among,
    find_common_items,
    lookup,
    find_shared_group_items,
    union_all,
)
from tendertrace.operators.links import ENDPOINT_EXPRS
from tendertrace.operators.pairing import match, canonicalize_pairs
from tendertrace.operators.ranking import number_rows, get_top_per_group
from tendertrace.operators.ties import (
    count_links,
    build_partner_memberships,
    prune_hubs,
)

MIN_ROTATION_TENDERS = 3
MIN_SWITCH_RATE = 0.5
MIN_COVER_WINS = 3


def get_tender_participants(bids: DataFrame) -> DataFrame:
    """Return one row per ``tender_id`` and bidding ``supplier_id``, with ``won`` set if any of its bids won."""
    grouped_bids = bids.filter("supplier_id IS NOT NULL").groupBy(
        "tender_id", "supplier_id"
    )
    return grouped_bids.agg(F.expr("bool_or(won IS TRUE) AS won"))


def find_head_to_head_tenders(
    bids: DataFrame,
    suppliers: DataFrame,
    partners: DataFrame,
    min_tenders: int = MIN_ROTATION_TENDERS,
) -> DataFrame:
    """Find dated tenders in which two suppliers with a common partner both bid and exactly one of them won.

    This is the input to `bid_rotation`. Pairs with fewer than ``min_tenders`` such tenders may be omitted.
    """
    tender_dates = (
        bids.groupBy("tender_id")
        .agg(F.expr("min(held_on) AS held_on"))
        .filter("held_on IS NOT NULL")
    )
    participants, memberships = run_concurrently(
        bids.sparkSession,
        lambda: pin_as_table(
            lookup(get_tender_participants(bids), tender_dates, ["tender_id"], "inner")
        ),
        lambda: pin_as_table(
            build_partner_memberships(suppliers, partners).withColumn(
                "root", company_root("supplier_id")
            )
        ),
    )
    candidates = pin(
        among(
            participants, memberships.select("supplier_id").distinct(), ["supplier_id"]
        )
    )
    candidates = exclude_largest_tenders(candidates, min_tenders).drop("aside")
    hub_bidders = pin(
        find_shared_group_items(candidates, memberships, "tender_id", "hub")
    )
    winner_loser_pairs = match(
        hub_bidders.filter("won AND facing"),
        hub_bidders.filter("NOT won AND inside"),
        ["tender_id", "hub"],
    )
    supplier_pairs = (
        canonicalize_pairs(winner_loser_pairs.filter("root_1 <> root_2"), "supplier_id")
        .selectExpr(*ENDPOINT_EXPRS)
        .distinct()
    )

    return (
        find_common_items(supplier_pairs, participants, "tender_id")
        .join(
            participants.selectExpr(
                "tender_id", "supplier_id AS src", "won AS src_won", "held_on"
            ),
            ["tender_id", "src"],
        )
        .join(
            participants.selectExpr(
                "tender_id", "supplier_id AS dst", "won AS dst_won"
            ),
            ["tender_id", "dst"],
        )
        .filter("src_won <> dst_won")
    )


def bid_rotation(
    head_to_head: DataFrame,
    min_tenders: int = MIN_ROTATION_TENDERS,
    min_switch_rate: float = MIN_SWITCH_RATE,
) -> DataFrame:
    """Find supplier pairs that alternate wins in the tenders from `find_head_to_head_tenders`."""
    numbered = number_rows(head_to_head, ["src", "dst"], ["held_on", "tender_id"])
    previous = numbered.selectExpr(
        "src", "dst", "position + 1 AS position", "src_won AS src_won_before"
    )
    return (
        numbered.join(previous, ["src", "dst", "position"], "left")
        .groupBy("src", "dst")
        .agg(
            F.expr("count(*) AS n_tenders"),
            F.expr("count_if(src_won) AS src_wins"),
            F.expr("count_if(src_won <> src_won_before) AS n_switches"),
        )
        .withColumn("switch_rate", F.expr("try_divide(n_switches, n_tenders - 1)"))
        .filter(
            (F.col("n_tenders") >= min_tenders)
            & (F.col("switch_rate") >= min_switch_rate)
        )
    )


def find_linked_participants(participants: DataFrame, ties: DataFrame) -> DataFrame:
    """Return the participants linked to other bidders in the same tender, counting those bidders in ``n_links``."""
    # Scope each hub to a tender so that it contains only that tender's bidders.
    tender_memberships = find_shared_group_items(
        participants, ties, "tender_id", "hub"
    ).selectExpr(
        "struct(tender_id, supplier_id, won) AS entry",
        "to_json(array(tender_id, hub)) AS hub",
        "inside",
        "facing",
    )
    return count_links(prune_hubs(tender_memberships), "entry").select(
        "entry.*", "n_links"
    )


def linked_bidders(bids: DataFrame, ties: DataFrame) -> DataFrame:
    """Find tenders in which competing bidders are directly linked."""
    participants = pin_as_table(get_tender_participants(bids))
    link_stats = (
        find_linked_participants(participants, ties)
        .groupBy("tender_id")
        .agg(
            F.expr("sum(n_links) DIV 2 AS n_linked_pairs"),
            F.expr("count(*) AS n_linked_bidders"),
            F.expr("bool_or(won) AS linked_winner"),
        )
    )
    return (
        _count_bidders(participants)
        .join(link_stats, "tender_id")
        .selectExpr("*", "n_linked_bidders = n_bidders AS all_linked")
    )


def common_owner_bidders(bids: DataFrame, owners: DataFrame) -> DataFrame:
    """Find owners of two or more companies in the same tender; ``max_depth`` > 1 indicates a holding company."""
    participants = pin_as_table(get_tender_participants(bids))
    companies = participants.groupBy(
        "tender_id", company_root("supplier_id").alias("root")
    ).agg(F.expr("count(*) AS n_branches"), F.expr("bool_or(won) AS won"))
    owner_stats = (
        find_shared_group_items(pin(companies), owners, "tender_id", "owner_id", "root")
        .groupBy("tender_id", "owner_id")
        .agg(
            F.expr("count(*) AS n_companies"),
            F.expr("sum(n_branches) AS n_owned_bidders"),
            F.expr("max(depth) AS max_depth"),
            F.expr("bool_or(won) AS owner_won"),
        )
    )
    return lookup(
        owner_stats.filter("n_companies > 1"),
        _count_bidders(participants),
        ["tender_id"],
    )


def _count_bidders(participants: DataFrame) -> DataFrame:
    return participants.groupBy("tender_id").agg(F.expr("count(*) AS n_bidders"))


def exclude_largest_tenders(
    participants: DataFrame, min_shared: int, *role_columns: str
) -> DataFrame:
    """Drop each supplier's ``min_shared - 1`` largest tenders and list them in ``aside``. The result is pinned.

    This is prefix filtering: if two suppliers share at least ``min_shared`` tenders, the smallest
    is not among the ``min_shared - 1`` largest of either. The pair therefore still matches in the
    remaining rows, without generating every pair for a tender that all suppliers bid in.
    """
    bidder_keys = ["supplier_id", *role_columns]
    with_counts = lookup(participants, _count_bidders(participants), ["tender_id"])
    largest = get_top_per_group(
        with_counts, bidder_keys, [F.desc("n_bidders"), "tender_id"], min_shared - 1
    )
    exclusions = largest.groupBy(*bidder_keys).agg(
        F.expr("sort_array(collect_list(tender_id)) AS aside")
    )
    with_exclusions = lookup(participants, exclusions, bidder_keys).withColumn(
        "aside", F.expr("coalesce(aside, array())")
    )
    return pin(with_exclusions.filter("NOT array_contains(aside, tender_id)"))


def find_frequent_co_bidders(
    left: DataFrame, right: DataFrame, min_shared: int, condition: str
) -> DataFrame:
    """Find bidder pairs (``src`` from ``left``, ``dst`` from ``right``) sharing ``n_met`` >= ``min_shared`` tenders."""
    participants = union_all(
        left.selectExpr("tender_id", "supplier_id", "true AS is_first"),
        right.selectExpr("tender_id", "supplier_id", "false AS is_first"),
    )
    filtered = exclude_largest_tenders(participants, min_shared, "is_first")
    pair_counts = (
        match(
            filtered.filter("is_first"), filtered.filter("NOT is_first"), ["tender_id"]
        )
        .selectExpr(*ENDPOINT_EXPRS, "aside_1", "aside_2")
        .filter(condition)
        .groupBy("src", "dst", "aside_1", "aside_2")
        .count()
    )
    excluded_tenders = pair_counts.selectExpr(
        "src", "dst", "explode(array_union(aside_1, aside_2)) AS tender_id"
    )
    excluded_tenders = among(
        excluded_tenders,
        left.selectExpr("tender_id", "supplier_id AS src"),
        ["tender_id", "src"],
    )
    excluded_tenders = among(
        excluded_tenders,
        right.selectExpr("tender_id", "supplier_id AS dst"),
        ["tender_id", "dst"],
    )
    partial_counts = union_all(
        pair_counts.select("src", "dst", "count"),
        excluded_tenders.selectExpr("src", "dst", "1L AS count"),
    )
    return (
        partial_counts.groupBy("src", "dst")
        .agg(F.expr("sum(count) AS n_met"))
        .filter(f"n_met >= {min_shared}")
    )


def cover_bidders(bids: DataFrame, min_wins: int = MIN_COVER_WINS) -> DataFrame:
    """Find pairs in which one supplier won at least ``min_wins`` of their shared tenders and the other won none."""
    participants = pin_as_table(get_tender_participants(bids))
    wins = participants.filter("won")
    winner_loser_pairs = pin_as_table(
        find_frequent_co_bidders(
            wins, participants.filter("NOT won"), min_wins, "src <> dst"
        )
    )
    cover_wins = wins.selectExpr("tender_id", "supplier_id AS dst", "won")
    cover_pairs = (
        lookup(
            find_common_items(winner_loser_pairs, participants, "tender_id"),
            cover_wins,
            ["tender_id", "dst"],
        )
        .groupBy("src", "dst", "n_met")
        .agg(F.expr("count(*) AS n_shared"), F.expr("count(won) AS n_cover_wins"))
        .filter("n_cover_wins = 0")
    )
    tender_counts = (
        participants.groupBy("supplier_id").count().toDF("dst", "cover_tenders")
    )
    return lookup(cover_pairs, tender_counts, ["dst"]).selectExpr(
        "src AS winner_id",
        "dst AS cover_id",
        "n_shared",
        "n_met AS n_won",
        "cover_tenders",
        "n_shared / cover_tenders AS overlap",
    )
