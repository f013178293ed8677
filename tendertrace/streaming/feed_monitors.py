"""Monitors that consume the contract feed or lookup responses without needing the stored graph."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently
from tendertrace.functions.values import total, is_under_threshold
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount
from tendertrace.operators.addresses import company_ids, get_first_responses
from tendertrace.operators.arrivals import LATENESS_DAYS, deduplicate_feed, is_timely
from tendertrace.operators.cleansing import parse_dates
from tendertrace.operators.joins import anti_join, lookup, union_all, unseen
from tendertrace.operators.links import ENDPOINT_EXPRS
from tendertrace.operators.pairing import find_new_pairs_by_key
from tendertrace.operators.splitting import PAIR_IDS, PARTY_IDS, new_split_pairs
from tendertrace.storage.store import Change

BACKFILL = "backfill"
TIMELY_CONTRACTS = "timely_contracts"
BUFFERED_CONTRACTS = "held_contracts"

_EARLIEST_DAY = -(2**31)


@dataclass(frozen=True)
class RecentSplitAlerts:
    """Detect split pairs among on-time contracts. All other rows are routed to `BACKFILL`.

    Contracts are buffered only while an on-time contract could still match them. The
    watermark follows receipt time, so a mistyped signing date cannot make other rows late.
    If receipt times go backwards, that batch is matched against the full on-time history.
    """

    name: ClassVar[str] = "recent_split_alerts"
    threshold: Amount = THRESHOLD
    days: int = WINDOW_DAYS
    lateness: int = LATENESS_DAYS

    def process(self, batch: DataFrame, change: Change) -> None:
        is_on_time = is_timely(self.lateness)
        timely_contracts = parse_dates(batch.filter(is_on_time)).selectExpr(
            "contract_id",
            *PARTY_IDS,
            "signed_on",
            "total_value",
            "feed_id",
            "date(received_at) AS received_on",
        )
        new_contracts, _ = run_concurrently(
            change.spark,
            lambda: _append_unseen_contracts(
                change, TIMELY_CONTRACTS, timely_contracts
            ),
            lambda: change.append(BACKFILL, batch.filter(~is_on_time)),
        )

        watermark_key = f"{self.name}.held_since_day"
        watermark = change.notes.get(watermark_key, _EARLIEST_DAY)
        lookback_start, next_watermark = new_contracts.selectExpr(
            f"coalesce(unix_date(min(signed_on)) - {self.days}, {watermark})",
            f"greatest(unix_date(max(received_on)) - {self.lateness + self.days}, {watermark})",
        ).first()
        buffered = change.read(BUFFERED_CONTRACTS, or_like=timely_contracts)
        existing = (
            anti_join(change.read(TIMELY_CONTRACTS), new_contracts, ["contract_id"])
            if lookback_start < watermark
            else buffered
        )
        change.notes[watermark_key] = next_watermark

        under_threshold = union_all(buffered, new_contracts).filter(
            is_under_threshold(self.threshold)
        )
        next_buffer = under_threshold.filter(
            f"unix_date(signed_on) >= {next_watermark}"
        )
        run_concurrently(
            change.spark,
            lambda: change.append(self.name, self._alerts(new_contracts, existing)),
            lambda: change.replace(BUFFERED_CONTRACTS, next_buffer),
        )

    def _alerts(self, new_contracts: DataFrame, existing: DataFrame) -> DataFrame:
        pairs = new_split_pairs(new_contracts, existing, self.threshold, self.days)
        return pairs.select(*PAIR_IDS, *PARTY_IDS, "gap_days", "combined_value")


@dataclass(frozen=True)
class AgencySpend:
    """Aggregate spend by agency and signing month. Late rows update their month; resent rows are deduplicated."""

    name: ClassVar[str] = "agency_spend"
    threshold: Amount = THRESHOLD

    def process(self, batch: DataFrame, change: Change) -> None:
        columns = (
            "contract_id",
            "feed_id",
            "agency_id",
            "signed_on",
            "total_value",
            "received_at",
        )
        new_contracts = _append_unseen_contracts(
            change, f"{self.name}_contracts", parse_dates(batch.select(*columns))
        )
        increments = new_contracts.dropna(subset=["agency_id", "signed_on"]).select(
            "agency_id",
            F.trunc("signed_on", "month").alias("month_start"),
            F.expr("1L AS n_contracts"),
            "total_value",
            is_under_threshold(self.threshold).cast("bigint").alias("n_under"),
            F.expr(
                "CAST(datediff(date(received_at), signed_on) AS bigint) AS max_lag_days"
            ),
        )
        group_keys = ["agency_id", "month_start"]

        def merge_increments(totals: DataFrame) -> DataFrame:
            return (
                union_all(totals, increments)
                .groupBy(*group_keys)
                .agg(
                    F.expr("sum(n_contracts) AS n_contracts"),
                    total("total_value").alias("total_value"),
                    F.expr("sum(n_under) AS n_under"),
                    F.expr("max(max_lag_days) AS max_lag_days"),
                )
            )

        if self.name in change:
            change.revise_near(self.name, increments, merge_increments)
        else:
            change.replace(
                self.name, merge_increments(increments.limit(0)), shard_by=group_keys
            )


@dataclass(frozen=True)
class AddressLinker:
    """Link two ``suppliers`` that share an address once the lookup responses for both have arrived."""

    name: ClassVar[str] = "answered_links"
    suppliers: DataFrame

    def process(self, batch: DataFrame, change: Change) -> None:
        new_responses = unseen(
            batch, change.read_near("answered_companies", batch), "tax_digits"
        )
        first_responses = change.append(
            "answered_companies",
            get_first_responses(new_responses),
            shard_by=["tax_digits"],
        )
        addresses = first_responses.filter("address IS NOT NULL").select(
            "tax_digits", "address", "response_id"
        )
        supplier_addresses = lookup(
            company_ids(self.suppliers), addresses, ["tax_digits"], "inner"
        ).drop("tax_digits")

        existing_suppliers = change.read_near("located_suppliers", supplier_addresses)
        new_suppliers = change.append(
            "located_suppliers", supplier_addresses, shard_by=["address"]
        )
        pairs = find_new_pairs_by_key(
            new_suppliers, existing_suppliers, ["address"], "supplier_id"
        )
        links = pairs.selectExpr(
            *ENDPOINT_EXPRS,
            "address",
            "greatest(response_id_1, response_id_2) AS raised_by",
        )
        change.append(self.name, links)


def _append_unseen_contracts(
    change: Change, table: str, contracts: DataFrame
) -> DataFrame:
    """Append and return the contracts whose id is not yet in the table. Only shards matching the batch are read."""
    return change.append(
        table,
        deduplicate_feed(contracts, change.read_near(table, contracts)),
        shard_by=["contract_id"],
    )
