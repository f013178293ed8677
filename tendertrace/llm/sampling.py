"""Bounded-size samples for model fitting. Hash-based sampling is deterministic across partitionings and retries."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table

# Oversample slightly, so that only the candidate rows have to be sorted.
MARGIN, SPARE_ROWS = 1.1, 100
SAMPLE_GROWTH_FACTOR = 16


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows."""
    fraction = _sample_fraction(max_rows, df.count())
    return (
        df.filter(_uniform_row_hash(df) < fraction)
        .distinct()
        .orderBy(_uniform_row_hash(df))
        .limit(max_rows)
    )


def sample_texts(
    df: DataFrame, max_rows: int, max_chars: int, by: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows whose untruncated ``text`` totals at most ``max_chars`` characters.

    If ``by`` is set, stratify by that column, which must not be null, and split both limits equally across strata.
    """
    stratum = F.col(by) if by else F.lit("all")
    counts = dict(df.groupBy(stratum).count().limit(max_rows + 1).collect())
    if len(counts) > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot hold every value of {by}."
        )
    if not counts:
        return df
    row_quota = max_rows // len(counts)
    char_quota = max_chars // len(counts)

    fractions = {
        value: _sample_fraction(row_quota, count) for value, count in counts.items()
    }
    while True:
        fraction = F.create_map(*map(F.lit, chain(*fractions.items())))[stratum]
        candidates = pin_as_table(
            df.filter(
                (_uniform_row_hash(df) < fraction) & (F.length("text") <= char_quota)
            ).distinct()
        )
        subsampled_strata = [value for value in fractions if fractions[value] < 1]
        candidate_counts = (
            dict(candidates.groupBy(stratum).count().collect())
            if subsampled_strata
            else {}
        )
        # Duplicate rows have the same hash, so a stratum of mostly duplicates can fall short of its quota.
        underfilled_strata = [
            value
            for value in subsampled_strata
            if 2 * candidate_counts.get(value, 0) < row_quota
        ]
        if not underfilled_strata:
            break
        fractions.update(
            {
                value: fractions[value] * SAMPLE_GROWTH_FACTOR
                for value in underfilled_strata
            }
        )

    running_window = Window.partitionBy("stratum").orderBy("draw")
    selected_hashes = (
        candidates.select(
            stratum.alias("stratum"),
            _uniform_row_hash(candidates).alias("draw"),
            F.length("text").alias("chars"),
        )
        .select(
            "draw",
            F.count("*").over(running_window).alias("rows"),
            F.sum("chars").over(running_window).alias("chars"),
        )
        .filter((F.col("rows") <= row_quota) & (F.col("chars") <= char_quota))
        .select("draw")
    )
    return candidates.join(
        F.broadcast(selected_hashes),
        _uniform_row_hash(candidates) == F.col("draw"),
        "left_semi",
    )


def _sample_fraction(target_rows: int, total_rows: int) -> float:
    return (target_rows * MARGIN + SPARE_ROWS) / max(total_rows, 1)


def _uniform_row_hash(df: DataFrame) -> Column:
    """Hash each row's values to a uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53
