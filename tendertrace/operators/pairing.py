"""Pair generation, for results that list pairs explicitly.

The cost of each function is proportional to the pairs it returns, and skew is handled by
`grid_join`. Results that only count pairs or traverse links do not use this module.
In the output, key columns appear once and every other column twice, suffixed with ``_1``
and ``_2``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin, pin_as_table, materialize_for_joins
from tendertrace.operators.joins import (
    anti_join,
    among,
    grid_join,
    find_hot_keys,
    lookup,
    union_all,
)

# Longer periods replicate fewer contracts into the next period, but yield more candidate pairs outside the window.
WINDOWS_PER_PERIOD = 3


def side(df: DataFrame, keys: Sequence[str], side_number: int) -> DataFrame:
    """Suffix every non-key column with ``side_number`` to mark its side of the pair."""
    return df.toDF(
        *(
            column if column in keys else f"{column}_{side_number}"
            for column in df.columns
        )
    )


def match(first: DataFrame, second: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join ``first`` and ``second`` on ``keys``, suffixing their other columns with ``_1`` and ``_2``."""
    return grid_join(side(first, keys, 1), side(second, keys, 2), keys)


def canonicalize_pairs(pairs: DataFrame, id_col: str) -> DataFrame:
    """Swap the sides where needed so that side 1 has the smaller ``id_col``."""
    is_ordered = f"{id_col}_1 < {id_col}_2"
    opposite_cols = {
        f"{column[:-2]}_2": column for column in pairs.columns if column.endswith("_1")
    }
    opposite_cols |= {first: second for second, first in opposite_cols.items()}
    return pairs.selectExpr(
        *(
            (
                f"if({is_ordered}, {column}, {opposite_cols[column]}) AS {column}"
                if column in opposite_cols
                else column
            )
            for column in pairs.columns
        )
    )


def find_pairs_by_key(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each unordered pair of rows with the same key, the smaller ``id_col`` first."""
    df = pin(df)
    return match(df, df, keys).filter(f"{id_col}_1 < {id_col}_2")


def find_cross_group_pairs(
    df: DataFrame, keys: Sequence[str], part: str, id_col: str
) -> DataFrame:
    """Return each unordered pair of rows with the same key but different ``part``, the smaller ``id_col`` first.

    A hot key may be dominated by one ``part`` group and have few such pairs. So its largest group
    only appears on side 2 of the join, which limits candidate pairs to three times the output.
    The rows of all other keys are shuffled once, for a regular join.
    """

    def self_join(unskewed_df: DataFrame) -> DataFrame:
        pairs = side(unskewed_df, keys, 1).join(side(unskewed_df, keys, 2), list(keys))
        return pairs.filter(f"{part}_1 <> {part}_2 AND {id_col}_1 < {id_col}_2")

    # Spark would infer these null checks in a different order on each side, preventing shuffle reuse.
    df = pin_as_table(df).filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    hot_keys = find_hot_keys(df, df, keys)
    if hot_keys.isEmpty():
        return self_join(df)
    hot_keys = materialize_for_joins(hot_keys)
    regular_pairs = self_join(anti_join(df, hot_keys, keys))
    skewed_pairs = _find_skewed_cross_group_pairs(
        among(df, hot_keys, keys), keys, part, id_col
    )
    # As the union's first input, the regular join would keep an alias on one side only, preventing shuffle reuse.
    return union_all(skewed_pairs.select(*regular_pairs.columns), regular_pairs)


def _find_skewed_cross_group_pairs(
    df: DataFrame, keys: Sequence[str], part: str, id_col: str
) -> DataFrame:
    multi_group_keys = (
        df.groupBy(*keys, part)
        .count()
        .groupBy(*keys)
        .agg(
            F.expr(f"max_by({part}, struct(count, {part})) AS _largest"),
            F.expr("count(*) AS _parts"),
        )
        .filter("_parts > 1")
    )
    multi_group_df = pin(
        lookup(df, multi_group_keys, keys, "inner").selectExpr(
            *df.columns, f"{part} = _largest AS _major"
        )
    )
    pairs = match(multi_group_df.filter("NOT _major"), multi_group_df, keys).filter(
        f"_major_2 OR {part}_1 < {part}_2"
    )
    return canonicalize_pairs(pairs.drop("_major_1", "_major_2"), id_col)


def find_new_pairs_by_key(
    batch: DataFrame, earlier: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the same-key pairs created by appending ``batch`` to ``earlier``."""
    combined = _join_with_history(batch, earlier, keys)
    return _deduplicate_pairs(match(combined.filter("is_new"), combined, keys), id_col)


def find_pairs_in_window(
    contracts: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Return each pair of contracts with the same key signed at most ``days`` apart, with ``gap_days``.

    Dates are bucketed into periods that become part of the join key, which avoids a
    self-join over the full history of two parties that sign daily for years.
    """
    return _filter_pairs_in_window(
        find_pairs_by_key(
            _assign_periods(contracts, days), [*keys, "_period"], "contract_id"
        ),
        days,
    )


def close_pairs_across(
    contracts: DataFrame, keys: Sequence[str], part: str, days: int
) -> DataFrame:
    """Like `find_pairs_in_window`, but return only pairs that differ in ``part``."""
    return _filter_pairs_in_window(
        find_cross_group_pairs(
            _assign_periods(contracts, days), [*keys, "_period"], part, "contract_id"
        ),
        days,
    )


def join_within_window(
    first: DataFrame, second: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Join contracts in ``first`` to those in ``second`` with the same key, signed at most ``days`` apart."""
    return _filter_pairs_in_window(
        match(
            _assign_periods(first, days),
            _assign_periods(second, days),
            [*keys, "_period"],
        ),
        days,
    )


def find_new_pairs_in_window(
    batch: DataFrame, earlier: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Return the `find_pairs_in_window` pairs added by appending ``batch`` to ``earlier``, with ``is_new`` per side."""
    has_date = "signed_on IS NOT NULL"
    contracts = _join_with_history(
        batch.filter(has_date), earlier.filter(has_date), keys
    )
    return _deduplicate_pairs(
        join_within_window(contracts.filter("is_new"), contracts, keys, days),
        "contract_id",
    )


def get_signing_period(days: int) -> Column:
    """Return the `find_pairs_in_window` period in which a contract was signed."""
    return F.expr(_period("unix_date(signed_on)", days))


def _join_with_history(
    batch: DataFrame, earlier: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the batch with only the history that shares its keys, so a small batch shuffles none of the rest."""
    matching_history = among(
        earlier.select(*batch.columns), batch.select(*keys).distinct(), keys
    )
    return pin(
        union_all(
            batch.selectExpr("*", "true AS is_new"),
            matching_history.selectExpr("*", "false AS is_new"),
        )
    )


def _deduplicate_pairs(pairs: DataFrame, id_col: str) -> DataFrame:
    return canonicalize_pairs(
        pairs.filter(f"NOT is_new_2 OR {id_col}_1 < {id_col}_2"), id_col
    )


def _period(day_expr: str, days: int) -> str:
    if days < 0:
        raise ValueError(f"The window must be 0 days or more, not {days}.")
    return f"floor(({day_expr}) / {WINDOWS_PER_PERIOD * days + 1})"


def _assign_periods(contracts: DataFrame, days: int) -> DataFrame:
    """Assign each dated contract to its signing period, and also to the next if its window overlaps it."""
    day_expr = "unix_date(signed_on)"
    periods_expr = (
        f"sequence({_period(day_expr, days)}, {_period(f'{day_expr} + {days}', days)})"
    )
    return contracts.filter("signed_on IS NOT NULL").selectExpr(
        "*", f"explode({periods_expr}) AS _period"
    )


def _filter_pairs_in_window(pairs: DataFrame, days: int) -> DataFrame:
    """Keep pairs at most ``days`` apart, only in the later contract's signing period to avoid duplicates."""
    later_period_expr = _period("unix_date(greatest(signed_on_1, signed_on_2))", days)
    pairs_with_gap = pairs.selectExpr(
        "*", "CAST(abs(datediff(signed_on_1, signed_on_2)) AS bigint) AS gap_days"
    )
    return pairs_with_gap.filter(
        f"gap_days <= {days} AND _period = {later_period_expr}"
    ).drop("_period")
