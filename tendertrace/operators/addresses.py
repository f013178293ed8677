"""Supplier address enrichment. Contracts have no addresses, so these come from the registry or from lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.functions.addresses import (
    RESPONSE_FIELDS,
    format_address,
    extract_valid_response,
    parse_response,
)
from tendertrace.functions.tax_ids import is_company, tax_digits
from tendertrace.functions.text import words
from tendertrace.operators.joins import anti_join, among, lookup
from tendertrace.operators.ranking import get_first_per_key

HTTP_OK = 200
# A shorter address from a lookup response consists mostly of separators.
MIN_ADDRESS_LENGTH = 10

SITE_FIELDS = ("street", "house_number", "district", "town", "state")


def registry_sites(registry: DataFrame) -> DataFrame:
    """Return deduplicated establishments with ``tax_digits``, non-null `SITE_FIELDS` and ``address``."""
    return _deduplicate_with_address(_select_site_fields(registry))


def _select_site_fields(registry: DataFrame) -> DataFrame:
    return registry.selectExpr(
        "concat(root, branch, check_digits) AS tax_digits",
        "trim(concat_ws(' ', street_type, street_name)) AS street",
        *(f"coalesce({field}, '') AS {field}" for field in SITE_FIELDS[1:]),
    )


def _deduplicate_with_address(sites: DataFrame) -> DataFrame:
    has_location = F.expr("street <> '' OR town <> ''")
    return sites.distinct().withColumn(
        "address", F.when(has_location, format_address(*SITE_FIELDS))
    )


def registry_addresses(registry: DataFrame) -> DataFrame:
    """Return one ``address`` per ``tax_digits``; null if the registry has neither street nor town."""
    return registry_sites(registry).select("tax_digits", "address")


def supplier_sites(suppliers: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each ``supplier_id`` to the `registry_sites` row for its exact branch.

    Most registry rows are not suppliers, so deduplication runs after the join.
    """
    supplier_keys = suppliers.select(
        "supplier_id", tax_digits("supplier_id").alias("tax_digits")
    )
    return _deduplicate_with_address(
        _select_site_fields(registry).join(supplier_keys, "tax_digits")
    )


def enrich_addresses(suppliers: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``in_registry`` and the registry's ``address`` to every supplier."""
    sites = suppliers.join(supplier_sites(suppliers, registry), "supplier_id", "left")
    return sites.selectExpr(
        *suppliers.columns, "street IS NOT NULL AS in_registry", "address"
    )


def get_first_responses(responses: DataFrame) -> DataFrame:
    """Return ``response_id``, ``status`` and ``address`` for each company's first lookup, even if it failed."""
    raw_responses = responses.select("tax_digits", "response_id", "status", "body")
    parsed_responses = (
        get_first_per_key(raw_responses, ["tax_digits"], ["response_id"])
        .withColumn("parsed", parse_response("body"))
        .withColumn("answer", extract_valid_response("parsed"))
        .selectExpr(
            "*",
            *(
                f"coalesce(answer.{field}, '') AS {column}"
                for column, field in RESPONSE_FIELDS.items()
            ),
        )
        .withColumn(
            "street",
            F.regexp_replace(
                F.concat_ws(" ", "street_type", "street_name"), r"(?U)^\s+|\s+$", ""
            ),
        )
        .withColumn("line", format_address(*SITE_FIELDS))
    )
    is_valid = f"status = {HTTP_OK} AND answer IS NOT NULL AND length(line) >= {MIN_ADDRESS_LENGTH}"
    return parsed_responses.selectExpr(
        "tax_digits",
        "response_id",
        "status",
        f"CASE WHEN {is_valid} THEN line END AS address",
    )


def company_ids(suppliers: DataFrame) -> DataFrame:
    """Return ``supplier_id`` and ``tax_digits`` for the suppliers that are companies."""
    companies = suppliers.filter(is_company("supplier_id"))
    return companies.select(
        "supplier_id", tax_digits("supplier_id").alias("tax_digits")
    )


def enrich_from_responses(suppliers: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``address`` from lookup responses to every supplier. Only companies can have one."""
    addresses = get_first_responses(
        among(responses, company_ids(suppliers), ["tax_digits"])
    ).select("tax_digits", "address")
    keyed_suppliers = suppliers.withColumn("tax_digits", tax_digits("supplier_id"))
    return lookup(keyed_suppliers, addresses, ["tax_digits"]).drop("tax_digits")


def pending_lookups(suppliers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return companies not yet looked up. A stored failure counts as a response and is not retried."""
    companies = (
        company_ids(suppliers)
        .groupBy("tax_digits")
        .agg(F.expr("count(*) AS n_suppliers"))
    )
    return anti_join(
        companies, responses.select("tax_digits").distinct(), ["tax_digits"]
    )


def compare_address_sources(
    suppliers: DataFrame, registry: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each company's registry and lookup addresses, with the comparison result in ``verdict``."""
    companies = company_ids(suppliers).select("tax_digits").distinct()
    from_registry = registry_addresses(registry).toDF("tax_digits", "registry_address")
    from_lookups = get_first_responses(responses).selectExpr(
        "tax_digits", "address AS lookup_address"
    )
    verdict = (
        F.when(F.expr("registry_address IS NULL AND lookup_address IS NULL"), "neither")
        .when(F.isnull("lookup_address"), "registry_only")
        .when(F.isnull("registry_address"), "lookup_only")
        .when(F.expr("registry_address = lookup_address"), "equal")
        .when(words("registry_address") == words("lookup_address"), "spelling")
        .otherwise("different")
    )
    joined = companies.join(from_registry, "tax_digits", "left").join(
        from_lookups, "tax_digits", "left"
    )
    return joined.withColumn("verdict", verdict)
