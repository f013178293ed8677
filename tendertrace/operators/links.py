"""Links between suppliers, as edge lists with ``src`` < ``dst``.

A group of n suppliers has n(n-1)/2 links. Use these lists where the pairs themselves
are the result; `tendertrace.operators.ties` counts and traverses links in linear space.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.tax_ids import company_root, is_company, tax_digits
from tendertrace.functions.text import normalize_text
from tendertrace.operators.addresses import supplier_sites
from tendertrace.operators.joins import among, grid_join, join_metrics
from tendertrace.operators.pairing import (
    match,
    find_cross_group_pairs,
    find_pairs_by_key,
    side,
    canonicalize_pairs,
)

# House numbers at most this far apart are neighbours.
MAX_HOUSE_NUMBER_GAP = 2

STREET_KEY_COLUMNS = ("street", "district", "town", "state")
ENDPOINT_EXPRS = ("supplier_id_1 AS src", "supplier_id_2 AS dst")


def hand_links(manual_links: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return manual links between two different known suppliers, deduplicated regardless of direction."""
    links = manual_links.filter("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    for endpoint in ("src", "dst"):
        links = among(
            links, suppliers.selectExpr(f"supplier_id AS {endpoint}"), [endpoint]
        )
    return links.distinct()


def symmetrize_links(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each link in both directions, with ``supplier_id``, ``other_id`` and ``extra_cols``."""
    return links.selectExpr(
        "stack(2, src, dst, dst, src) AS (supplier_id, other_id)", *extra_cols
    )


def same_address_links(addresses: DataFrame) -> DataFrame:
    """Link suppliers whose ``address`` matches exactly."""
    return find_pairs_by_key(addresses, ["address"], "supplier_id").selectExpr(
        *ENDPOINT_EXPRS, "address"
    )


def with_link_counts(suppliers: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other ``suppliers`` with the same ``address``."""
    link_counts = (
        suppliers.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.expr("count(*) - 1 AS n_links"))
    )
    return join_metrics(suppliers, link_counts, ["address"])


def normalized_address_links(addresses: DataFrame) -> DataFrame:
    """Link suppliers whose addresses differ only in case, accents, spacing or punctuation."""
    normalized = addresses.withColumn("address_key", normalize_text("address")).filter(
        "address_key <> ''"
    )
    pairs = find_cross_group_pairs(
        normalized, ["address_key"], "address", "supplier_id"
    )
    return pairs.selectExpr(
        *ENDPOINT_EXPRS,
        "address_key",
        "address_1 AS src_address",
        "address_2 AS dst_address",
    )


def select_numbered_sites(sites: DataFrame) -> DataFrame:
    """Select supplier sites with a street name and a numeric house number, returned as ``door``."""
    numbered_sites = sites.filter("street <> ''").filter(
        F.col("house_number").rlike(r"\A[0-9]{1,9}\z")
    )
    return numbered_sites.selectExpr(
        "supplier_id", *STREET_KEY_COLUMNS, "try_cast(house_number AS bigint) AS door"
    )


def near_address_links(
    suppliers: DataFrame, registry: DataFrame, max_gap: int = MAX_HOUSE_NUMBER_GAP
) -> DataFrame:
    """Link suppliers on the same street whose house numbers differ by 1 to ``max_gap``.

    Each site is exploded to the next ``max_gap`` house numbers and equi-joined on them,
    which avoids comparing all pairs on a long street.
    """
    if max_gap < 1:
        raise ValueError(f"max_gap must be 1 or more, not {max_gap}.")
    sites = pin(select_numbered_sites(supplier_sites(suppliers, registry)))
    probes = sites.selectExpr(
        "*", f"explode(sequence(1L, {max_gap})) AS gap"
    ).withColumn("door", F.expr("door + gap"))
    pairs = match(probes, sites, [*STREET_KEY_COLUMNS, "door"]).withColumnRenamed(
        "gap_1", "number_gap"
    )
    return canonicalize_pairs(pairs, "supplier_id").selectExpr(
        *ENDPOINT_EXPRS, "number_gap"
    )


def get_company_roots(suppliers: DataFrame) -> DataFrame:
    """Return ``supplier_id`` and company ``root`` for the suppliers that are companies."""
    return suppliers.filter(is_company("supplier_id")).select(
        "supplier_id", company_root("supplier_id").alias("root")
    )


def corporate_group_links(suppliers: DataFrame) -> DataFrame:
    """Link branches of the same company. ``same_branch`` flags tax ids that differ only in formatting."""
    pairs = find_pairs_by_key(
        get_company_roots(suppliers).withColumn("digits", tax_digits("supplier_id")),
        ["root"],
        "supplier_id",
    )
    return pairs.selectExpr(
        *ENDPOINT_EXPRS, "root", "digits_1 = digits_2 AS same_branch"
    )


def find_shared_partners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return ``root`` and ``partner_id`` for the partners in two or more of the ``companies``."""
    valid_partners = partners.filter("partner_id <> ''").select("root", "partner_id")
    company_partners = among(
        valid_partners, companies.select("root").distinct(), ["root"]
    ).distinct()
    return among(
        company_partners,
        company_partners.groupBy("partner_id").count().filter("count > 1"),
        ["partner_id"],
    )


def shared_partner_links(suppliers: DataFrame, partners: DataFrame) -> DataFrame:
    """Link suppliers of different companies that share direct partners, counted in ``n_partners``.

    Companies are paired first, so that their branches are not paired once per partner.
    """
    companies = get_company_roots(suppliers)
    pairs = (
        find_pairs_by_key(
            find_shared_partners(companies, partners), ["partner_id"], "root"
        )
        .groupBy("root_1", "root_2")
        .count()
    )
    for side_number in (1, 2):
        pairs = grid_join(
            pin(pairs), side(companies, [], side_number), [f"root_{side_number}"]
        )
    return canonicalize_pairs(pairs, "supplier_id").selectExpr(
        *ENDPOINT_EXPRS, "count AS n_partners"
    )
