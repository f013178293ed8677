"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.execution import pin, pin_as_table, materialize_for_joins

# A key is hot when its join output exceeds one tile of TILE_ROWS x TILE_ROWS rows.
TILE_ROWS = 512
# Maximum salt buckets per shuffle partition on each join side; enough for hashing to spread tiles evenly.
TILES_PER_PARTITION = 4
# Sample one in this many rows to estimate key sizes. Sampling only affects tiling: every row is joined.
ESTIMATE_FROM = 16
# In `deduplicate_and_join`, a key with more rows than this is salted into buckets (stripes) of about this size.
STRIPE_ROWS = 20_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition before a fan-out, with an explicit partition count so Spark does not coalesce small inputs."""
    return df.repartition(shuffle_partitions(df), *keys)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a table with few rows per key, using null-safe equality.

    Spark broadcasts the table if it measures it as small, and otherwise splits skewed
    partitions, but only when both sides come straight from a shuffle. A table just
    aggregated by the key would not; the null-safe comparison forces a separate shuffle.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def deduplicate_and_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Deduplicate a possibly skewed ``df`` and inner join it to a table with one row per key. Null keys never match.

    Deduplication and the join share one shuffle and sort. Spark cannot split the partitions
    of such a shuffle, so a first pass finds the hot keys that need salting.
    """
    bucket_counts = df.groupBy(key).agg(
        F.expr(f"int(ceil(count(*) / {STRIPE_ROWS})) AS _stripes")
    )
    hot_keys = materialize_for_joins(bucket_counts.filter("_stripes > 1"))
    n_buckets = F.expr("coalesce(_stripes, 1)")
    join_keys = [key, "_stripe"]
    salted = lookup(df, hot_keys, [key]).select(
        *df.columns, F.pmod(F.hash(*df.columns), n_buckets).alias("_stripe")
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("_stripe")
    replicated = lookup(table, hot_keys, [key]).select(*table.columns, all_salts)

    dedup_window = Window.partitionBy(
        *join_keys, *(column for column in df.columns if column != key)
    ).orderBy(key)
    numbered = salted.repartition(*join_keys).withColumn(
        "_copy", F.row_number().over(dedup_window)
    )
    return (
        numbered.filter("_copy = 1")
        .join(replicated, join_keys)
        .drop("_copy", "_stripe")
    )


def among(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``table`` (null-safe left semi join)."""
    return lookup(df, table.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``table`` (null-safe left anti join)."""
    return lookup(df, table.select(*keys), keys, "left_anti")


def unseen(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Anti join a batch against a much larger history, which is scanned but not shuffled."""
    return anti_join(
        batch, among(history.select(key), batch.select(key).distinct(), [key]), [key]
    )


def join_metrics(df: DataFrame, metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the counts and sums in ``metrics`` to ``df``, filling missing values with 0."""
    metric_exprs = (
        f"coalesce({column}, 0) AS {column}"
        for column in metrics.columns
        if column not in keys
    )
    return lookup(df, metrics, keys).selectExpr(*df.columns, *metric_exprs)


def find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate which keys repeat on both sides and exceed one tile, and how many salt buckets each side needs."""

    def build_bucket_count_expr(side: str) -> str:
        max_buckets = TILES_PER_PARTITION * shuffle_partitions(left)
        return f"least(ceil(n_{side} * {ESTIMATE_FROM} / {TILE_ROWS}), {max_buckets}) AS _{side}_stripes"

    return (
        left.selectExpr(*keys, "true AS on_left")
        .union(right.selectExpr(*keys, "false"))
        .sample(1 / ESTIMATE_FROM, seed=0)
        .dropna()
        .groupBy(*keys)
        .agg(
            F.expr("count_if(on_left) AS n_left"),
            F.expr("count_if(NOT on_left) AS n_right"),
        )
        .filter(
            f"least(n_left, n_right) > 1 AND double(n_left) * n_right > {(TILE_ROWS / ESTIMATE_FROM) ** 2}"
        )
        .selectExpr(
            *keys, build_bucket_count_expr("left"), build_bucket_count_expr("right")
        )
    )


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, spreading the output of hot keys over all tasks.

    Adaptive execution detects skew by input bytes, so it misses a key whose few megabytes
    join into billions of rows. Here hot keys are salted on both sides, and each combination
    of a left and a right salt bucket is joined as a separate tile. All other keys use a
    regular join. Both sides are read more than once, so pin them first if they are expensive.
    """
    hot_keys = find_hot_keys(left, right, keys)
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    hot_keys = pin_as_table(hot_keys)
    salted_keys = [*keys, "_left_stripe", "_right_stripe"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = lookup(df, hot_keys, keys, "inner").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), _{side}_stripes) AS _{side}_stripe",
            f"explode(sequence(0L, _{other_side}_stripes - 1)) AS _{other_side}_stripe",
        )
        return repartition_for_fanout(salted, salted_keys)

    regular_join = anti_join(left, hot_keys, keys).join(
        anti_join(right, hot_keys, keys), list(keys)
    )
    salted_join = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left").hint("merge"), salted_keys
    )
    return union_all(regular_join, salted_join.select(*regular_join.columns))


def find_common_items(
    pairs: DataFrame, supplier_items: DataFrame, item_col: str
) -> DataFrame:
    """Return one row per supplier pair ``(src, dst)`` and ``item_col`` value the two have in common.

    ``supplier_items`` has distinct ``(supplier_id, item_col)`` rows. Candidates come from the
    supplier with fewer items, so a link to a very large supplier costs no more than any
    other link. Skew from links between several large suppliers is handled by `grid_join`.
    """
    supplier_items = supplier_items.select("supplier_id", item_col)
    item_counts = supplier_items.groupBy("supplier_id").count()
    pairs_with_counts = lookup(
        pairs, item_counts.toDF("src", "_src_items"), ["src"], "inner"
    )
    pairs_with_counts = lookup(
        pairs_with_counts, item_counts.toDF("dst", "_dst_items"), ["dst"], "inner"
    )
    oriented_pairs = pairs_with_counts.selectExpr(
        *pairs.columns,
        "if(_src_items <= _dst_items, src, dst) AS _quiet",
        "if(_src_items <= _dst_items, dst, src) AS _busy",
    )
    candidates = grid_join(
        pin(oriented_pairs), supplier_items.toDF("_quiet", item_col), ["_quiet"]
    )
    return among(
        candidates, supplier_items.toDF("_busy", item_col), ["_busy", item_col]
    ).select(*pairs.columns, item_col)


def find_shared_group_items(
    member_items: DataFrame,
    memberships: DataFrame,
    item_col: str,
    group_col: str,
    member_col: str = "supplier_id",
) -> DataFrame:
    """Join pinned items and memberships on ``member_col``, to find members of a group that share an item.

    A large member's items multiplied by its groups could far exceed both inputs. So the member
    with the most items in a group only gets rows for items that another member also has.
    """
    member_item_counts = lookup(
        memberships, member_items.groupBy(member_col).count(), [member_col], "inner"
    )
    largest_members = pin_as_table(
        member_item_counts.groupBy(group_col).agg(
            F.max_by(member_col, F.struct("count", member_col)).alias(member_col)
        )
    )
    other_member_items = pin(
        grid_join(
            member_items,
            anti_join(memberships, largest_members, [group_col, member_col]),
            [member_col],
        )
    )
    candidates = lookup(
        other_member_items.select(item_col, group_col).distinct(),
        among(memberships, largest_members, [group_col, member_col]),
        [group_col],
    )
    return union_all(
        other_member_items,
        lookup(candidates, member_items, [member_col, item_col], "inner"),
    )
