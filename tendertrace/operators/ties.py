"""Supplier links stored as hub memberships, using space linear in the number of suppliers.

An office building with a million tenants has half a trillion links but only a million
memberships. A *ties* table therefore has one row per supplier and *hub*:

    supplier_id, kind, hub, inside, facing, hub_size

A supplier with ``facing`` set is linked to every supplier with ``inside`` set for the same hub.
Address, company, partner and manual-link hubs set both flags on every member. For neighbouring
house numbers, a supplier is ``inside`` its own number's hub and ``facing`` the nearby ones.
``hub_size`` counts the ``inside`` members.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import (
    run_concurrently,
    pin,
    pin_as_table,
    checkpoint_iteration,
)
from tendertrace.functions.tax_ids import ROOT_DIGITS, company_root
from tendertrace.model import Graph
from tendertrace.operators.addresses import supplier_sites
from tendertrace.operators.joins import (
    anti_join,
    among,
    grid_join,
    lookup,
    union_all,
    join_metrics,
)
from tendertrace.operators.links import (
    MAX_HOUSE_NUMBER_GAP,
    STREET_KEY_COLUMNS,
    get_company_roots,
    hand_links,
    select_numbered_sites,
    find_shared_partners,
)
from tendertrace.operators.ranking import get_first_per_key, get_top_per_group
from tendertrace.sources.inputs import Inputs

LINK_KINDS = (
    "same_address",
    "near_address",
    "corporate_group",
    "shared_partner",
    "hand_entered",
)

# Hubs with more members than this are counted once per profile instead of being expanded into pairs.
LARGE_HUB_THRESHOLD = 256
# Maximum number of large hubs in a supplier's profile; any others are expanded into pairs.
HUBS_PER_PROFILE = 256
# A company is treated as a chain if its branch count and shared partner count both exceed this.
CHAIN_THRESHOLD = 16


def build_address_memberships(graph: Graph) -> DataFrame:
    """Build the unpruned memberships of the address network from identical addresses and manual links."""
    return union_all(
        _select_memberships(graph.addresses, "same_address", "address"),
        _by_hand(graph.hand_links),
    )


def build_address_ties(graph: Graph) -> DataFrame:
    """Build the ties table for the address network."""
    return prune_hubs(pin(build_address_memberships(graph)))


def build_ties(inputs: Inputs, kinds: Sequence[str] = LINK_KINDS) -> DataFrame:
    """Build the ties table for the given ``kinds``, by default all five."""
    if not kinds or not set(kinds) <= set(LINK_KINDS):
        raise ValueError(
            f"Choose one or more of {', '.join(LINK_KINDS)}, not {list(kinds)}."
        )
    suppliers = inputs.suppliers.select("supplier_id")

    def build_location_hubs() -> DataFrame:
        sites = pin(supplier_sites(suppliers, inputs.registry))
        address_memberships = _select_memberships(
            sites.filter("address IS NOT NULL"), "same_address", "address"
        )
        return union_all(
            address_memberships,
            _build_near_address_memberships(select_numbered_sites(sites)),
        )

    def build_partner_hubs() -> DataFrame:
        memberships = pin(build_partner_memberships(suppliers, inputs.partners))
        return (
            memberships
            if "corporate_group" in kinds
            else _build_cross_company_hubs(memberships)
        )

    builders = {
        "same_address": build_location_hubs,
        "near_address": build_location_hubs,
        "corporate_group": lambda: _select_memberships(
            get_company_roots(suppliers), "corporate_group", "root"
        ),
        "shared_partner": build_partner_hubs,
        "hand_entered": lambda: _by_hand(
            pin(hand_links(inputs.manual_links, suppliers))
        ),
    }
    memberships = union_all(
        *run_concurrently(
            inputs.spark, *dict.fromkeys(builders[kind] for kind in kinds)
        )
    )
    return prune_hubs(memberships.filter(F.col("kind").isin(*kinds)))


def is_evidence() -> Column:
    """Check whether a hub's ``kind`` counts as a link between ``src`` and ``dst``.

    Branches of one company always share partners, so those links are excluded.
    """
    return (F.col("kind") != "shared_partner") | (
        company_root("src") != company_root("dst")
    )


def _build_cross_company_hubs(memberships: DataFrame) -> DataFrame:
    """Build partner hubs that do not link branches of the same company.

    Distinct roots differ in at least one bit, so each hub is split in two per bit. A supplier
    is ``inside`` the hub matching its own bit value and ``facing`` the other.
    """
    bits = F.explode(
        F.sequence(F.lit(0), F.lit((10**ROOT_DIGITS).bit_length() - 1))
    ).alias("bit")
    exploded = (
        memberships.filter("inside AND facing")
        .select("*", bits)
        .selectExpr("*", "explode(array(0, 1)) AS side")
    )
    bit_matches = F.bit_get(company_root("supplier_id").cast("int"), "bit") == F.col(
        "side"
    )
    split_hubs = exploded.select(
        "supplier_id",
        "kind",
        F.concat_ws(" ", "hub", "bit", "side"),
        bit_matches,
        ~bit_matches,
    )
    return memberships.filter("inside <> facing").union(split_hubs)


def build_partner_memberships(suppliers: DataFrame, partners: DataFrame) -> DataFrame:
    """Build hub memberships for suppliers that share a partner.

    Each partner is a hub, but a chain with many partners would need a row per branch and
    partner. Such a chain gets two dedicated hubs instead: one links its branches to the
    suppliers it shares any partner with, and the other links those back to its branches.
    """
    kind = "shared_partner"
    companies = get_company_roots(suppliers)
    shared_partners = pin_as_table(find_shared_partners(companies, partners))
    many_branch_roots, many_partner_roots = (
        rows.groupBy("root").count().filter(f"count > {CHAIN_THRESHOLD}")
        for rows in (companies, shared_partners)
    )
    chain_partners = among(
        shared_partners, many_branch_roots.join(many_partner_roots, "root"), ["root"]
    )
    if chain_partners.isEmpty():
        return _select_memberships(
            companies.join(shared_partners, "root"), kind, "partner_id"
        )

    non_chain_partners = companies.join(
        anti_join(shared_partners, chain_partners, shared_partners.columns), "root"
    )
    related_roots = (
        grid_join(
            chain_partners.toDF("chain", "partner_id"), shared_partners, ["partner_id"]
        )
        .select("chain", "root")
        .distinct()
    )
    related_suppliers = grid_join(pin(related_roots), companies, ["root"])
    return union_all(
        _select_memberships(non_chain_partners, kind, "concat('partner ', partner_id)"),
        _select_memberships(
            related_suppliers,
            kind,
            "concat('chain ', chain)",
            inside="root = chain",
            facing="root <> chain",
        ),
        _select_memberships(
            related_suppliers,
            kind,
            "concat('around ', chain)",
            inside="root <> chain",
            facing="root = chain",
        ),
    )


def _select_memberships(
    rows: DataFrame,
    kind: str,
    key_expr: str,
    inside: str = "true",
    facing: str = "true",
) -> DataFrame:
    hub = f"concat('{LINK_KINDS.index(kind)}', {key_expr})"
    return rows.selectExpr(
        "supplier_id",
        f"'{kind}' AS kind",
        f"{hub} AS hub",
        f"{inside} AS inside",
        f"{facing} AS facing",
    )


def _by_hand(links: DataFrame) -> DataFrame:
    endpoints = links.selectExpr(
        "src", "dst", "explode(array(src, dst)) AS supplier_id"
    )
    return _select_memberships(endpoints, "hand_entered", "to_json(array(src, dst))")


def _build_near_address_memberships(sites: DataFrame) -> DataFrame:
    """Build hub memberships for nearby house numbers.

    Most sites have no supplier nearby and are prefiltered using a street hash; `prune_hubs` removes false positives.
    """
    explode_gaps = (
        f"explode(sequence(-{MAX_HOUSE_NUMBER_GAP}, {MAX_HOUSE_NUMBER_GAP})) AS gap"
    )
    sites = sites.withColumn("street_hash", F.xxhash64(*STREET_KEY_COLUMNS))
    occupancy_masks = (
        sites.selectExpr("street_hash", "door", explode_gaps)
        .groupBy("street_hash", F.expr("door - gap AS door"))
        .agg(F.expr(f"bit_or(shiftleft(1L, gap + {MAX_HOUSE_NUMBER_GAP})) AS occupied"))
        .filter(
            f"bit_get(occupied, {MAX_HOUSE_NUMBER_GAP}) = 1 AND bit_count(occupied) > 1"
        )
    )
    nearby = lookup(
        sites, occupancy_masks, ["street_hash", "door"], "inner"
    ).selectExpr("*", explode_gaps)
    nearby = nearby.filter(f"bit_get(occupied, gap + {MAX_HOUSE_NUMBER_GAP}) = 1")
    key_expr = (
        f"to_json(array({', '.join(STREET_KEY_COLUMNS)}, CAST(door + gap AS string)))"
    )
    return _select_memberships(
        nearby, "near_address", key_expr, inside="gap = 0", facing="gap <> 0"
    )


def prune_hubs(memberships: DataFrame) -> DataFrame:
    """Drop the hubs that produce no links, add ``hub_size``, and pin the result."""
    linking_hubs = (
        memberships.groupBy("hub")
        .agg(
            F.expr("count_if(inside) AS hub_size"),
            F.expr("count(*) > 1 AND bool_or(facing) AS faced"),
        )
        .filter("faced AND hub_size > 0")
    )
    return pin_as_table(
        lookup(memberships, linking_hubs.drop("faced"), ["hub"], "inner")
    )


def build_link_table(ties: DataFrame) -> DataFrame:
    """Return every linked pair, with a flag for each of the `LINK_KINDS` and the number of flags set in ``n_kinds``."""
    pairs = grid_join(
        ties.filter("facing").selectExpr("hub", "supplier_id AS src", "kind"),
        ties.filter("inside").selectExpr("hub", "supplier_id AS dst"),
        ["hub"],
    )
    flags = (F.expr(f"bool_or(kind = '{kind}') AS {kind}") for kind in LINK_KINDS)
    return (
        pairs.filter("src < dst")
        .filter(is_evidence())
        .groupBy("src", "dst")
        .agg(*flags)
        .withColumn(
            "n_kinds",
            F.expr(" + ".join(f"CAST({kind} AS bigint)" for kind in LINK_KINDS)),
        )
    )


def propagate_to_neighbours(
    values: DataFrame, ties: DataFrame, column: str, agg_func: str
) -> DataFrame:
    """Propagate each supplier's ``column`` one hop, aggregating at each hub with ``agg_func``.

    The result has one row per receiving ``supplier_id`` and hub. A supplier may receive
    its own value.
    """
    messages = lookup(
        ties.filter("inside"),
        values.select("supplier_id", column),
        ["supplier_id"],
        "inner",
    )
    hub_values = messages.groupBy("hub").agg(
        F.expr(f"{agg_func}({column}) AS {column}")
    )
    return lookup(ties.filter("facing"), hub_values, ["hub"], "inner").select(
        "supplier_id", column
    )


def count_links(ties: DataFrame, member_key: str = "supplier_id") -> DataFrame:
    """Compute ``n_links``, the exact number of distinct neighbours of each ``member_key`` with ties.

    Members facing the same large hubs share a *profile*, whose neighbours are counted once:
    the largest hub contributes its size, and only neighbours outside it are enumerated.
    Neighbours from a member's remaining hubs are enumerated per member, excluding those
    already counted for its profile.
    """
    hub_members = ties.filter("inside").selectExpr("hub", f"{member_key} AS other")
    facing = ties.filter("facing").select(member_key, "hub", "hub_size")
    # Add a self-loop for every member so that exactly 1 can be subtracted from each count.
    self_loops = facing.selectExpr(member_key, f"{member_key} AS other")

    large_hubs = facing.filter(f"hub_size > {LARGE_HUB_THRESHOLD}")
    if large_hubs.isEmpty():
        neighbours = union_all(
            facing.join(hub_members, "hub").select(member_key, "other"), self_loops
        ).distinct()
        return neighbours.groupBy(member_key).agg(F.expr("count(*) - 1 AS n_links"))

    large_hubs = pin(
        get_top_per_group(
            large_hubs, [member_key], [F.desc("hub_size"), "hub"], HUBS_PER_PROFILE
        )
    )
    profile_hash = F.expr(
        "sha2(to_json(sort_array(collect_list(hub))), 256) AS profile"
    )
    largest_hub_aggs = F.expr("min_by(hub, position) AS largest"), F.expr(
        "max(hub_size) AS largest_size"
    )
    profiles = pin(large_hubs.groupBy(member_key).agg(profile_hash, *largest_hub_aggs))
    largest_hub_members = hub_members.toDF("largest", "other")
    secondary_hubs = pin(
        large_hubs.filter("position > 1")
        .join(profiles, member_key)
        .select("profile", "largest", "hub")
        .distinct()
    )
    secondary_members = grid_join(
        secondary_hubs.select("largest", "hub").distinct(), hub_members, ["hub"]
    )
    secondary_members = pin(
        anti_join(secondary_members, largest_hub_members, ["largest", "other"])
    )
    secondary_neighbours = pin(
        grid_join(secondary_hubs, secondary_members, ["largest", "hub"])
        .select("profile", "other")
        .distinct()
    )

    remaining_hubs = pin(anti_join(facing, large_hubs, [member_key, "hub"]))
    neighbours = union_all(
        grid_join(remaining_hubs, hub_members, ["hub"]).select(member_key, "other"),
        self_loops,
    ).distinct()
    extra_neighbours = anti_join(
        lookup(neighbours, profiles, [member_key]),
        largest_hub_members,
        ["largest", "other"],
    )
    extra_neighbours = anti_join(
        extra_neighbours, secondary_neighbours, ["profile", "other"]
    )
    profile_counts = join_metrics(
        profiles, secondary_neighbours.groupBy("profile").count(), ["profile"]
    )
    counts = union_all(
        extra_neighbours.selectExpr(member_key, "1L AS count"),
        profile_counts.selectExpr(member_key, "largest_size + count AS count"),
    )
    return counts.groupBy(member_key).agg(F.expr("sum(count) - 1 AS n_links"))


def compute_seed_distances(seeds: DataFrame, ties: DataFrame) -> DataFrame:
    """Find each reachable supplier's minimum ``hops`` and smallest ``nearest`` seed id by breadth-first search."""
    levels = []
    frontier = seeds.selectExpr("supplier_id", "0L AS hops", "supplier_id AS nearest")
    while True:
        level, size = checkpoint_iteration(frontier, len(levels))
        levels.append(level)
        if size == 0:
            return union_all(*levels)
        candidates = propagate_to_neighbours(level, ties, "nearest", "min").selectExpr(
            "*", f"{len(levels)}L AS hops"
        )
        # Links are undirected, so any revisited supplier must be in the current or previous level.
        closest = get_first_per_key(
            union_all(*levels[-2:], candidates), ["supplier_id"], ["hops", "nearest"]
        )
        frontier = closest.filter(f"hops = {len(levels)}")
