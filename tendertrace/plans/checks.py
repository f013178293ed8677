"""Pre-load and post-load data quality checks."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendertrace.model import AGENCY, CONTRACT, METHOD, SUPPLIER
from tendertrace.operators import addresses, cleansing, quality, staging, warehouse
from tendertrace.operators.joins import union_all
from tendertrace.plans.context import open_graph
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Store, Target

# Match all keys (empty prefix), each leading digit, and foreign suppliers ("EX-").
CENSUS_PREFIXES = ("", *string.digits, "EX-")


def check_unique_keys(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """List duplicate business keys in the inputs and write a pass/fail result per label to ``key_verdicts``."""
    inputs = open_inputs(spark, source)
    keys = union_all(
        quality.select_node_keys(inputs.agency_units, AGENCY),
        quality.select_node_keys(cleansing.clean_suppliers(inputs.suppliers), SUPPLIER),
        quality.select_node_keys(inputs.methods, METHOD),
        quality.select_node_keys(inputs.facts, CONTRACT),
        quality.select_node_keys(inputs.feed, CONTRACT),
    )
    with Store(spark, target).change() as txn:
        duplicate_keys = txn.replace("repeated_keys", quality.find_duplicate_keys(keys))
        txn.replace("key_verdicts", quality.key_verdicts(duplicate_keys))
    return duplicate_keys


def orphan_contracts(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Quarantine the full contract rows a load would silently drop, and report which foreign keys are invalid."""
    orphans = Store(spark, target).replace(
        "orphan_contracts", warehouse.orphan_contracts(open_inputs(spark, source))
    )
    return orphans.select(
        "contract_id",
        "agency_status",
        "supplier_status",
        "method_status",
        "total_value",
    )


def contract_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the issues per agency that cause missed detections: duplicates, missing values and invalid dates."""
    return quality.compute_contract_quality(open_inputs(spark, source).facts)


def load_census(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    prefixes: Sequence[str] = CENSUS_PREFIXES
) -> DataFrame:
    """Count the agencies, suppliers and contracts whose keys start with each prefix."""
    return quality.count_keys_by_prefix(open_graph(spark, source, graph_at), prefixes)


def ingest_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize a dry run of a full load for each address source."""
    inputs = open_inputs(spark, source)
    address_sources = {
        "registry": staging.stage_registry_suppliers(inputs),
        "lookup": staging.stage_lookup_suppliers(inputs),
    }
    return quality.ingest_summary(warehouse.WarehouseGraph(inputs), address_sources)


def address_source_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the registry and lookup service addresses for each company."""
    inputs = open_inputs(spark, source)
    return addresses.compare_address_sources(
        inputs.suppliers, inputs.registry, inputs.responses
    )


def duplicate_supplier_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find suppliers whose contracts are split across differently formatted versions of the same tax id."""
    inputs = open_inputs(spark, source)
    return quality.duplicate_supplier_ids(inputs.suppliers, inputs.facts)
