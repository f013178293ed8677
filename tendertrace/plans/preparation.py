"""Standalone jobs for the individual load steps: joining, cleansing and address enrichment."""

from pyspark.sql import DataFrame, SparkSession

from tendertrace.execution import materialize_for_joins
from tendertrace.model import PARTIES, AMOUNT_COLUMNS, DATE_COLUMNS, SAMPLE_SUPPLIERS
from tendertrace.operators import addresses, cleansing, warehouse
from tendertrace.operators.joins import deduplicate_and_join, lookup
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Store, Target


def read_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loadable contract with its party names, in the same schema for any warehouse layout."""
    inputs = open_inputs(spark, source)
    detail_columns = ("contract_id", "category", "subject")
    facts = inputs.facts.select(
        *detail_columns, *(party.key for party in PARTIES), "total_value", "signed_on"
    )
    agencies = warehouse.agencies(inputs.agency_units).select("agency_id", "agency")
    suppliers = cleansing.clean_suppliers(inputs.suppliers).selectExpr(
        "raw_id AS supplier_id", "name AS supplier"
    )
    # The inner joins that add party names also drop contracts with unknown parties.
    contracts = deduplicate_and_join(facts, agencies, "agency_id")
    contracts = lookup(contracts, suppliers, ["supplier_id"], "inner")
    contracts = lookup(
        contracts, materialize_for_joins(inputs.methods), ["method_id"], "inner"
    )
    return contracts.select(
        *detail_columns, "agency", "supplier", "method", "total_value", "signed_on"
    )


def denormalize_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Join the contract fact table to its three dimensions without deduplicating."""
    inputs = open_inputs(spark, source)
    return warehouse.denormalize(
        inputs.facts, inputs.agency_units, inputs.suppliers, inputs.methods
    ).select(
        *("contract_id", "contract_no", "subject", "total_value", "signed_on"),
        *("agency_id", "agency", "unit_code", "unit_name"),
        *("supplier_id", "supplier", "method_id", "method"),
    )


def top_multi_agency_suppliers(
    spark: SparkSession, source: Source, *, limit: int = SAMPLE_SUPPLIERS
) -> DataFrame:
    """Rank the suppliers that sell to the most agencies, as candidates for an audit."""
    return warehouse.get_top_multi_agency_suppliers(
        open_inputs(spark, source).facts, limit
    )


def clean_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize supplier IDs, classify suppliers as companies or individuals, and prefer the legal name."""
    return cleansing.clean_suppliers(open_inputs(spark, source).suppliers)


def clean_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse dates, fill null amounts and count malformed dates for each feed contract."""
    cleaned = cleansing.clean_contracts(open_inputs(spark, source).feed)
    return cleaned.select(
        "feed_id", "contract_id", *AMOUNT_COLUMNS, *DATE_COLUMNS, "n_bad_dates"
    )


def registry_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return one tax ID and address line per establishment in the company registry."""
    return addresses.registry_addresses(open_inputs(spark, source).registry)


def payload_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's address from its first stored lookup response, or null if it failed or is malformed."""
    return addresses.get_first_responses(open_inputs(spark, source).responses).drop(
        "response_id"
    )


def enrich_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each supplier with the registry address of the branch that exactly matches its ID."""
    inputs = open_inputs(spark, source)
    return addresses.enrich_addresses(
        inputs.suppliers.select("supplier_id", "supplier"), inputs.registry
    )


def pending_lookups(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Write the address fetcher's work queue: the distinct companies that have never been looked up."""
    inputs = open_inputs(spark, source)
    pending = addresses.pending_lookups(inputs.suppliers, inputs.responses)
    return Store(spark, target).replace("pending_lookups", pending)
