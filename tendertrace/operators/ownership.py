"""Resolve the ultimate owners of suppliers through holding companies."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin, pin_as_table, checkpoint_iteration
from tendertrace.functions.tax_ids import COMPANY_DIGITS, PERSON_DIGITS, ROOT_DIGITS
from tendertrace.operators.joins import among, grid_join, union_all
from tendertrace.operators.links import get_company_roots


def find_ultimate_owners(suppliers: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each supplier company's individual owners (``owner_id``) at minimum ``depth``; a direct partner is 1."""
    return grid_join(
        get_company_roots(suppliers),
        _find_owners_by_root(suppliers, partners),
        ["root"],
    ).drop("root")


def find_common_owners(suppliers: DataFrame, partners: DataFrame) -> DataFrame:
    """Return pinned ``root``, ``owner_id`` and ``depth`` rows for ultimate owners of two or more supplier companies."""
    owners = _find_owners_by_root(suppliers, partners)
    return pin(
        among(
            owners, owners.groupBy("owner_id").count().filter("count > 1"), ["owner_id"]
        )
    )


def _find_owners_by_root(suppliers: DataFrame, partners: DataFrame) -> DataFrame:
    individual_owners = partners.filter(
        _partner_id_has_digits(PERSON_DIGITS)
    ).selectExpr("root AS company", "partner_id AS owner_id")
    corporate_owners = partners.filter(
        _partner_id_has_digits(COMPANY_DIGITS)
    ).selectExpr("root AS company", f"left(partner_id, {ROOT_DIGITS}) AS holder")
    ancestors = _find_ancestor_companies(
        get_company_roots(suppliers).select("root"),
        pin_as_table(corporate_owners.distinct()),
    )
    owners = grid_join(ancestors, individual_owners.distinct(), ["company"]).groupBy(
        "root", "owner_id"
    )
    return pin(owners.agg(F.expr("min(height) + 1 AS depth")))


def _partner_id_has_digits(n_digits: int) -> Column:
    return F.col("partner_id").rlike(rf"\A[0-9]{{{n_digits}}}\z")


def _find_ancestor_companies(
    roots: DataFrame, corporate_owners: DataFrame
) -> DataFrame:
    """Return each root's ancestors (``company``) at minimum distance (``height``), including the root itself at 0.

    The breadth-first search starts from the suppliers, so holding companies that own none cost
    nothing. Only companies are tracked, since individuals and branches multiply the rows. Only
    newly visited companies are expanded, so the search terminates on ownership cycles.
    """
    visited = roots.selectExpr("root", "root AS company", "0L AS height")
    for height in count():
        min_heights = visited.groupBy("root", "company").agg(
            F.expr("min(height) AS height")
        )
        visited, n_new = checkpoint_iteration(
            min_heights, height, f"count_if(height = {height})"
        )
        if n_new == 0:
            break
        parents = grid_join(
            visited.filter(f"height = {height}"), corporate_owners, ["company"]
        )
        visited = union_all(
            visited,
            parents.selectExpr("root", "holder AS company", "height + 1 AS height"),
        )
    return visited
