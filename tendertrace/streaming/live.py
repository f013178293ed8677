"""Split-purchase alerts backed by Spark's state store, for trigger intervals of seconds.

Unlike a monitor, this query never reads history, so the cost of a micro-batch does not
grow over time. The trade-off is that it cannot tell which version of a resent contract
came first, so every distinct version is checked.

Spark drops rows whose ``received_at`` is behind the watermark, for example after a clock
jumps ahead. `LateRowMonitor` stores those rows and backfills their pairs later.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.functions.values import is_under_threshold
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount
from tendertrace.operators.arrivals import LATENESS_DAYS, is_timely
from tendertrace.operators.cleansing import parse_dates
from tendertrace.operators.joins import anti_join, among
from tendertrace.operators.pairing import side
from tendertrace.operators.splitting import (
    COMBINED_VALUE,
    PAIR_IDS,
    PARTY_IDS,
    new_split_pairs,
)
from tendertrace.storage.store import Change

# Salt buckets per agency, supplier and period. Fixed because a stream's skew cannot be measured in advance.
DEFAULT_STRIPES = 4

_VERSION_COLUMNS = ["contract_id", *PARTY_IDS, "signed_on", "total_value"]
_ALERT_COLUMNS = (
    *PAIR_IDS,
    *PARTY_IDS,
    "signed_on_1",
    "signed_on_2",
    "total_value_1",
    "total_value_2",
    COMBINED_VALUE,
)


def build_live_split_alerts(
    feed: DataFrame,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
    lateness: int = LATENESS_DAYS,
    salt_buckets: int = DEFAULT_STRIPES,
) -> DataFrame:
    """Return the split pairs among a streaming feed's on-time rows, for append output mode.

    The watermark is on ``received_at``, so a mistyped date cannot advance it. A version may
    arrive up to ``lateness`` days late and its match may be signed ``days`` later, which
    bounds both the deduplication state and the join state.
    """
    contracts = (
        _select_candidates(feed, threshold, lateness)
        .withWatermark("received_at", f"{lateness + 2} days")
        .dropDuplicatesWithinWatermark(_VERSION_COLUMNS)
    )

    def period_expr(offset_days: int) -> str:
        return f"floor((unix_date(signed_on) + {offset_days}) / {2 * days + 1})"

    join_keys = [*PARTY_IDS, "stripe", "period"]
    window_periods = f"sequence({period_expr(-days)}, {period_expr(days)})"
    left_exprs = (
        f"pmod(hash(contract_id), {salt_buckets}) AS stripe",
        f"explode({window_periods}) AS period",
    )
    right_exprs = (
        f"explode(sequence(0, {salt_buckets - 1})) AS stripe",
        f"{period_expr(0)} AS period",
    )
    left = side(contracts.selectExpr("*", *left_exprs), join_keys, 1)
    right = side(contracts.selectExpr("*", *right_exprs), [], 2)
    max_arrival_gap = f"INTERVAL {lateness + days + 2} DAYS"
    conditions = [
        *(f"{key} = {key}_2" for key in join_keys),
        f"received_at_2 >= received_at_1 - {max_arrival_gap}",
        f"received_at_2 <= received_at_1 + {max_arrival_gap}",
        "contract_id_1 < contract_id_2",
        f"abs(datediff(signed_on_1, signed_on_2)) <= {days}",
    ]
    return left.join(right, F.expr(" AND ".join(conditions))).selectExpr(
        *_ALERT_COLUMNS
    )


@dataclass(frozen=True)
class LateRowMonitor:
    """Stores rows that `build_live_split_alerts` may drop because ``received_at`` is far behind an earlier batch."""

    name: ClassVar[str] = "live_backfill"
    threshold: Amount = THRESHOLD
    days: int = WINDOW_DAYS
    lateness: int = LATENESS_DAYS

    def process(self, batch: DataFrame, change: Change) -> None:
        candidates = _select_candidates(
            batch, self.threshold, self.lateness
        ).withColumn("day", F.expr("unix_date(date(received_at))"))
        latest_day_key = f"{self.name}.latest_day"
        latest_day = F.lit(change.notes.get(latest_day_key)).cast("int")
        change.append(
            self.name,
            candidates.filter(F.col("day") < latest_day - self.lateness)
            .select(*_VERSION_COLUMNS)
            .distinct(),
        )
        change.notes[latest_day_key] = candidates.agg(
            F.greatest(F.max("day"), latest_day)
        ).first()[0]

    def missed_alerts(
        self, late_rows: DataFrame, feed: DataFrame, raised_alerts: DataFrame
    ) -> DataFrame:
        """Return the split pairs between ``late_rows`` and the ``feed`` so far that are not in ``raised_alerts``."""
        late = late_rows.distinct()
        versions = _select_candidates(feed, self.threshold, self.lateness).select(
            *_VERSION_COLUMNS
        )
        other_versions = anti_join(
            among(versions, late, PARTY_IDS).distinct(), late, _VERSION_COLUMNS
        )
        pairs = new_split_pairs(late, other_versions, self.threshold, self.days).filter(
            "contract_id_1 <> contract_id_2"
        )
        return anti_join(
            pairs.selectExpr(*_ALERT_COLUMNS), raised_alerts, raised_alerts.columns
        )


def _select_candidates(feed: DataFrame, threshold: Amount, lateness: int) -> DataFrame:
    candidates = parse_dates(
        feed.filter(is_timely(lateness) & is_under_threshold(threshold))
    )
    return candidates.selectExpr(
        *_VERSION_COLUMNS, "CAST(received_at AS timestamp) AS received_at"
    )
