"""Looking for collusion in tenders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tendertrace.execution import run_concurrently, pin
from tendertrace.operators import bidding, companions, tenders
from tendertrace.operators.joins import among
from tendertrace.operators.ownership import find_common_owners
from tendertrace.operators.ties import build_ties
from tendertrace.sources import schemas
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Store, Target


def bid_rotation(
    spark: SparkSession,
    source: Source,
    *,
    min_tenders: int = bidding.MIN_ROTATION_TENDERS,
    min_switch_rate: float = bidding.MIN_SWITCH_RATE,
) -> DataFrame:
    """Find suppliers with a partner in common that take turns winning the tenders they both enter."""
    inputs = open_inputs(spark, source)
    duels = bidding.find_head_to_head_tenders(
        inputs.bids, inputs.suppliers, inputs.partners, min_tenders
    )
    return bidding.bid_rotation(duels, min_tenders, min_switch_rate)


def linked_bidders(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the tenders in which supposed competitors are linked to each other."""
    inputs = open_inputs(spark, source)
    return bidding.linked_bidders(inputs.bids, build_ties(inputs))


def common_owner_bidders(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the tenders in which one person is behind several bidders, also through holding companies."""
    inputs = open_inputs(spark, source)
    return bidding.common_owner_bidders(
        inputs.bids, find_common_owners(inputs.suppliers, inputs.partners)
    )


def cover_bidders(
    spark: SparkSession, source: Source, *, min_wins: int = bidding.MIN_COVER_WINS
) -> DataFrame:
    """Find suppliers that keep entering the same tenders as another and always lose to it."""
    return bidding.cover_bidders(open_inputs(spark, source).bids, min_wins)


def cobidding_cores(
    spark: SparkSession,
    source: Source,
    *,
    min_tenders: int = companions.COMPANION_TENDERS,
    min_companions: int = companions.CORE_COMPANIONS,
) -> DataFrame:
    """Isolate the tight circles of suppliers that keep meeting each other in tenders."""
    return companions.cobidding_core(
        open_inputs(spark, source).bids, min_tenders, min_companions
    )


def collusion_audit_run(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Run all four tender detectors and write one case per suspect tender, with the money at stake.

    Each detector's full result, ``collusion_cases`` and ``cases_per_agency`` replace earlier ones together.
    """
    inputs = open_inputs(spark, source)
    inputs.verify(
        schemas.BIDS,
        schemas.SUPPLIERS,
        schemas.REGISTRY,
        schemas.PARTNERS,
        schemas.MANUAL_LINKS,
    )
    with Store(spark, target).change() as change:

        def written(detector: Callable[[SparkSession, Source], DataFrame]) -> DataFrame:
            return change.replace(detector.__name__, detector(spark, inputs))

        def rotated() -> DataFrame:
            duels = pin(
                bidding.find_head_to_head_tenders(
                    inputs.bids, inputs.suppliers, inputs.partners
                )
            )
            return among(
                duels,
                change.replace("bid_rotation", bidding.bid_rotation(duels)),
                ["src", "dst"],
            )

        signs = {
            "linked": lambda: written(linked_bidders),
            "common_owner": lambda: written(common_owner_bidders),
            "rotation": rotated,
            "cover": lambda: tenders.find_cover_bid_tenders(
                written(cover_bidders),
                pin(bidding.get_tender_participants(inputs.bids)),
            ),
        }
        suspects = dict(zip(signs, run_concurrently(spark, *signs.values())))
        cases = change.replace(
            "collusion_cases", tenders.collusion_cases(inputs.bids, suspects)
        )
        change.replace("cases_per_agency", tenders.cases_per_agency(cases))
    return cases
