"""Fuzzy matching of supplier names, and name search for auditors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.tax_ids import company_root, tax_digits
from tendertrace.functions.text import normalize_text, word_set
from tendertrace.operators.joins import (
    among,
    grid_join,
    lookup,
    repartition_for_fanout,
    union_all,
)
from tendertrace.operators.links import ENDPOINT_EXPRS
from tendertrace.operators.pairing import find_cross_group_pairs
from tendertrace.operators.ranking import get_top_per_group

# Shorter names produce too many false positives.
MIN_NAME_LENGTH = 10
MAX_SEARCH_RESULTS = 10


def find_similar_names(suppliers: DataFrame) -> DataFrame:
    """Pair suppliers of different parties whose names have an edit distance (``edits``) of 0 or 1.

    Formatting variants of a tax id and branches of a company count as one party. Names are
    normalized with `normalize_text` before comparison.
    """
    party = F.coalesce(
        F.concat(F.lit("root "), company_root("supplier_id")), tax_digits("supplier_id")
    )
    supplier_names = pin(
        suppliers.select(
            "supplier_id",
            party.alias("party"),
            normalize_text("supplier").alias("name"),
        )
    )
    supplier_names = supplier_names.filter(f"length(name) >= {MIN_NAME_LENGTH}")

    name_counts = pin(
        repartition_for_fanout(supplier_names.groupBy("name").count(), ["name"])
    )
    name_pairs = union_all(
        name_counts.filter("count > 1").selectExpr("name AS low", "name AS high"),
        _find_pairs_one_edit_apart(name_counts.select("name")),
    )
    pair_members = pin(
        name_pairs.selectExpr(
            "low", "high", "explode(array_distinct(array(low, high))) AS name"
        )
    )
    pairs = find_cross_group_pairs(
        lookup(supplier_names, pair_members, ["name"], "inner"),
        ["low", "high"],
        "party",
        "supplier_id",
    )
    return pairs.filter("low = high OR name_1 <> name_2").selectExpr(
        *ENDPOINT_EXPRS, "CAST(low <> high AS bigint) AS edits"
    )


def _find_pairs_one_edit_apart(names: DataFrame) -> DataFrame:
    """Return pairs ``low`` < ``high`` of distinct names at edit distance 1.

    Two such names are equal after deleting a character from one, or from the same position in
    both. Joining on hashes of these variants finds only those pairs, apart from hash collisions,
    which the final Levenshtein check removes. Only hashes are shuffled, so long names stay cheap.
    """
    hashed = names.selectExpr(
        "xxhash64(name) AS digest", "name", "CAST(name AS binary) AS letters"
    )
    variants = hashed.selectExpr(
        "digest", "letters", "explode(sequence(1, length(letters))) AS place"
    ).selectExpr(
        "digest",
        "place",
        "xxhash64(concat(substring(letters, 1, place - 1), substring(letters, place + 1))) AS variant",
    )
    # A variant and position match at most one name per possible character, so no join key can be hot.
    # Spark's size estimate ignores the explode, so hint a sort-merge join to avoid broadcasting the variants.
    other_variants = variants.toDF("other", "place", "variant").hint("merge")
    substitutions = variants.join(other_variants, ["variant", "place"]).filter(
        "digest < other"
    )
    deletions = among(
        variants, hashed.selectExpr("digest AS variant"), ["variant"]
    ).selectExpr("*", "variant AS other")
    candidates = (
        union_all(substitutions, deletions).select("digest", "other").distinct()
    )
    return (
        candidates.join(hashed.selectExpr("digest", "name AS first"), "digest")
        .join(hashed.selectExpr("digest AS other", "name AS second"), "other")
        .filter("levenshtein(first, second, 1) = 1")
        .selectExpr("least(first, second) AS low", "greatest(first, second) AS high")
        .distinct()
    )


def build_searchable_entities(
    agencies: DataFrame, suppliers: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return ``label``, ``node_key``, ``name`` and ``n_contracts`` for every agency and supplier."""
    entities = agencies.selectExpr(
        "'agency' AS label", "agency_id AS node_key", "agency AS name"
    ).union(suppliers.selectExpr("'supplier'", "supplier_id", "supplier"))
    contract_counts = (
        facts.select("contract_id", "agency_id", "supplier_id")
        .distinct()
        .selectExpr(
            "stack(2, 'agency', agency_id, 'supplier', supplier_id) AS (label, node_key)"
        )
        .groupBy("label", "node_key")
        .count()
    )
    entities_with_counts = entities.join(contract_counts, ["label", "node_key"], "left")
    return entities_with_counts.selectExpr(
        *entities.columns, "coalesce(count, 0) AS n_contracts"
    )


def search(
    requests: DataFrame, entities: DataFrame, limit: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """For each request, return the top entities by contract count whose name has every word of its ``term``.

    Each distinct term is searched once, by probing an inverted index with its rarest word.
    """
    tokenized_requests = pin(
        requests.select("request_id", word_set("term").alias("term"))
    )
    term_words = (
        tokenized_requests.select("term")
        .distinct()
        .selectExpr("term", "explode(term) AS word")
    )
    entity_words = entities.withColumn("name_words", word_set("name")).selectExpr(
        "*", "explode(name_words) AS word"
    )
    inverted_index = pin(
        among(entity_words, term_words.select("word").distinct(), ["word"])
    )

    word_frequencies = lookup(
        term_words, inverted_index.groupBy("word").count(), ["word"]
    )
    probes = pin(
        word_frequencies.groupBy("term").agg(
            F.expr("min_by(word, struct(coalesce(count, 0), word)) AS word")
        )
    )
    hits = grid_join(probes, inverted_index, ["word"]).filter(
        "size(array_except(term, name_words)) = 0"
    )
    top_hits = get_top_per_group(
        hits, ["term"], [F.desc("n_contracts"), "label", "node_key"], limit
    )
    return lookup(tokenized_requests, top_hits, ["term"], "inner").select(
        "request_id", "position", *entities.columns
    )
