"""Data quality checks run before and after a load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.functions.tax_ids import COMPANY_DIGITS, PERSON_DIGITS, tax_digits
from tendertrace.functions.values import count_unordered_pairs
from tendertrace.model import AGENCY, CONTRACT, LABELS, SUPPLIER, Graph, NodeType
from tendertrace.operators.joins import among, lookup, union_all, join_metrics

# SQL predicate for each data defect that can make a detector miss a contract.
DEFECT_CONDITIONS = {
    "no_value": "total_value IS NULL",
    "not_positive": "total_value <= 0",
    "undated": "signed_on IS NULL",
    "ends_before_start": "ends_on < starts_on",
    "published_before_signing": "published_on < signed_on",
}


def select_node_keys(df: DataFrame, node: NodeType, *extra_cols: str) -> DataFrame:
    """Project one node type to the common ``label`` and ``node_key`` schema so that all types can be unioned."""
    return df.selectExpr(
        f"'{node.label}' AS label",
        f"CAST({node.key} AS string) AS node_key",
        *extra_cols,
    )


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the duplicate keys in the output of `select_node_keys`, with their counts in ``n_rows``."""
    key_counts = (
        keys.filter("node_key IS NOT NULL")
        .groupBy("label", "node_key")
        .agg(F.expr("count(*) AS n_rows"))
    )
    return key_counts.filter("n_rows > 1")


def key_verdicts(duplicates: DataFrame) -> DataFrame:
    """Summarize `find_duplicate_keys` output as a count and a ``passed`` flag for each of the four labels."""
    labels = duplicates.sparkSession.range(1).select(
        F.explode(F.lit(LABELS)).alias("label")
    )
    return (
        duplicates.unionByName(labels, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.expr("count(node_key) AS n_repeated_keys"),
            F.expr("count(node_key) = 0 AS passed"),
        )
    )


def compute_contract_quality(facts: DataFrame) -> DataFrame:
    """Compute each agency's duplicate count, `DEFECT_CONDITIONS` counts and maximum publication lag."""
    contracts = facts.groupBy(
        "contract_id",
        "agency_id",
        "total_value",
        "signed_on",
        "starts_on",
        "ends_on",
        "published_on",
    ).count()
    return contracts.groupBy("agency_id").agg(
        F.expr("count(*) AS n_contracts"),
        F.expr("sum(count - 1) AS n_copies"),
        *(
            F.expr(f"count_if({condition}) AS {defect}")
            for defect, condition in DEFECT_CONDITIONS.items()
        ),
        F.expr(
            "CAST(max(datediff(published_on, signed_on)) AS bigint) AS max_lag_days"
        ),
    )


def duplicate_supplier_ids(suppliers: DataFrame, facts: DataFrame) -> DataFrame:
    """Find supplier ids that normalize to the same tax id, with contract counts per variant and per tax id."""
    ids = suppliers.select("supplier_id", tax_digits("supplier_id").alias("tax_digits"))
    ids = ids.filter(f"length(tax_digits) IN ({PERSON_DIGITS}, {COMPANY_DIGITS})")
    variant_counts = (
        ids.groupBy("tax_digits")
        .agg(F.expr("count(*) AS n_spellings"))
        .filter("n_spellings > 1")
    )
    duplicate_ids = pin_as_table(lookup(ids, variant_counts, ["tax_digits"], "inner"))

    contracts = among(
        facts.select("contract_id", "supplier_id").distinct(),
        duplicate_ids,
        ["supplier_id"],
    )
    contract_counts = contracts.groupBy("supplier_id").agg(
        F.expr("count(*) AS n_contracts")
    )
    variant_metrics = join_metrics(duplicate_ids, contract_counts, ["supplier_id"])
    tax_id_totals = variant_metrics.groupBy("tax_digits").agg(
        F.expr("sum(n_contracts) AS party_contracts")
    )
    return lookup(variant_metrics, tax_id_totals, ["tax_digits"])


def count_keys_by_prefix(graph: Graph, prefixes: Sequence[str]) -> DataFrame:
    """Count the agency, supplier and contract keys that start with each prefix, including prefixes with no matches."""
    prefix_col = F.explode(F.lit(sorted(set(prefixes)))).alias("prefix")
    node_tables = (
        (graph.agencies, AGENCY),
        (graph.suppliers, SUPPLIER),
        (graph.contracts(), CONTRACT),
    )
    keys = union_all(*(select_node_keys(df, node) for df, node in node_tables))
    return (
        keys.select("*", prefix_col)
        .filter("startswith(node_key, prefix)")
        .unionByName(
            keys.sparkSession.range(1).select(prefix_col), allowMissingColumns=True
        )
        .groupBy("prefix")
        .agg(
            *(
                F.expr(f"count_if(label = '{node.label}') AS n_{node.table}")
                for _, node in node_tables
            ),
            F.expr("count(label) AS n_total"),
        )
    )


def count_contracts_per_supplier(graph: Graph) -> DataFrame:
    return (
        graph.contracts().groupBy("supplier_id").agg(F.expr("count(*) AS n_contracts"))
    )


def compute_load_metrics(suppliers: DataFrame) -> DataFrame:
    """Compute a single row of load metrics from the suppliers' ``n_contracts`` and ``address`` columns."""
    per_address = suppliers.groupBy("address").agg(
        F.expr("count(*) AS n"), F.expr("sum(n_contracts) AS n_contracts")
    )
    return per_address.withColumn("n_pairs", count_unordered_pairs("n")).selectExpr(
        "coalesce(sum(n_contracts), 0) AS n_contracts",
        "coalesce(sum(n), 0) AS n_suppliers",
        "coalesce(sum(n_contracts) FILTER (WHERE address IS NOT NULL), 0) AS n_with_address",
        "coalesce(sum(n_pairs) FILTER (WHERE address IS NOT NULL), 0) AS n_links",
    )


def ingest_summary(graph: Graph, address_sources: Mapping[str, DataFrame]) -> DataFrame:
    """Run `compute_load_metrics` for each named ``source`` of supplier addresses."""
    suppliers = count_contracts_per_supplier(graph)
    return union_all(
        *(
            compute_load_metrics(
                suppliers.join(
                    addresses.select("supplier_id", "address"), "supplier_id", "left"
                )
            ).select(F.lit(source).alias("source"), "*")
            for source, addresses in address_sources.items()
        )
    )
