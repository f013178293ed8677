"""Detect the licence of each file in a directory tree, using only Spark expressions and joins.

Candidate passages are matched against licence templates by cosine similarity of sparse TF-IDF vectors.
Candidates are the sentences, lines, paragraphs and comment blocks that mention licensing anywhere in
the text, plus the full text of a licence file. A file without its own notice inherits from the
licence file in its nearest ancestor directory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.llm.expressions import let
from tendertrace.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tendertrace.llm.tasks import sanitize_text
from tendertrace.operators.joins import lookup

MIN_COSINE = 0.7
UNRECOGNISED = "NOASSERTION"
# Every licence notice contains at least one of these substrings.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?\z"
)
TERM_PATTERN = r"[0-9]+(?:\.[0-9]+)?|[a-z][a-z0-9]*"
COMMENT_LINE_PATTERN = r"^\s*(#|//|/\*|\*|--|;)"
SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
BLANK_LINE_PATTERN = r"\n[ \t\r#/*;-]*\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the id, path and applicable licence for each row of ``doc_id``, ``path`` and ``text``.

    ``origin`` is ``notice``, ``license_file`` or ``inherited``; ``license_path`` is the file that
    declares the ``license``, and ``cosine`` is the match similarity. All four are null if no licence applies.
    ``templates`` contains (licence id, template text) pairs.

    A licence file that matches no template yields `UNRECOGNISED` and overrides ancestor licences. Multiple
    matches in a file or directory are ranked with grants before "all rights reserved", then by highest cosine,
    smallest id and smallest path. A passage tied between two licences is discarded. Null text is treated as
    empty, a null path inherits nothing, duplicate rows are preserved and other columns are ignored.
    """
    scanned = pin_as_table(_with_passages(files))
    passages = scanned.select(
        "digest", F.explode("passages").alias("passage")
    ).distinct()
    matches = _best_matches(
        passages.select("passage").distinct(),
        _template_vectors(files.sparkSession, templates),
    )
    matched_passages = lookup(
        passages, matches.filter(F.col("cosine") >= min_cosine), ["passage"], "inner"
    )
    declared_licenses = pin_as_table(
        _select_best_per_key(matched_passages, "digest", "license", "cosine")
    )

    license_files = lookup(
        scanned.filter("is_license_file"), declared_licenses, ["digest"]
    ).select(
        "directory",
        F.coalesce("license", F.lit(UNRECOGNISED)).alias("license"),
        "cosine",
        F.col("path").alias("license_path"),
    )
    inherited_licenses = _resolve_inherited_licenses(
        scanned.select("directory").dropna().distinct(), license_files
    )

    direct_license = F.struct(
        F.coalesce("license", F.lit(UNRECOGNISED)).alias("license"),
        "cosine",
        F.col("path").alias("license_path"),
    )
    origin = F.when(F.col("is_license_file"), "license_file").when(
        F.isnotnull("license"), "notice"
    )
    return (
        lookup(
            lookup(scanned.drop("passages"), declared_licenses, ["digest"]),
            pin_as_table(inherited_licenses),
            ["directory"],
        )
        .select(
            "doc_id",
            "path",
            F.when(origin.isNotNull(), direct_license)
            .otherwise(F.col("inherited"))
            .alias("applies"),
            origin.when(F.isnotnull("inherited"), "inherited").alias("origin"),
        )
        .select("doc_id", "path", "applies.*", "origin")
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Extract each file's directory and candidate passages. Files with identical passages share a ``digest``."""
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), "path"), "/+", "/")
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )

    def extract_passages(text: Column) -> Column:
        lines = F.split(text, "\n")
        comments = F.array_join(
            F.transform(
                lines, lambda line: F.when(line.rlike(COMMENT_LINE_PATTERN), line)
            ),
            "\n",
            "",
        )
        full_text = F.array(F.when(is_license_file, text))
        blocks = F.concat(F.split(text, BLANK_LINE_PATTERN), F.split(comments, "\n\n+"))
        candidates = F.concat(
            F.split(text, SENTENCE_END_PATTERN), lines, blocks, full_text
        )
        return F.when(
            _has_license_keyword(text),
            F.array_distinct(F.filter(candidates, _has_license_keyword)),
        )

    return files.select(
        "doc_id",
        "path",
        F.regexp_replace(normalized_path, r"/[^/]*\z", "").alias("directory"),
        is_license_file.alias("is_license_file"),
        let(sanitize_text("text"), extract_passages).alias("passages"),
    ).withColumn("digest", F.sha2(F.to_json("passages"), 256))


def _has_license_keyword(text: Column) -> Column:
    return let(
        F.lower(text),
        lambda lowered: reduce(
            lambda a, b: a | b,
            (lowered.contains(keyword) for keyword in LICENSE_KEYWORDS),
        ),
    )


def _term_weights(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in each text, identified by ``keys``."""
    terms = df.select(
        *keys,
        F.explode(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)).alias(
            "term"
        )
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an L2-normalized TF-IDF vector per template. ``idf`` is computed across licences and is at least 1."""
    license_ids, template_texts = (
        F.lit([pair[i] for pair in templates]).cast("array<string>") for i in (0, 1)
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(template_texts).alias("template", "wording")
    )
    terms = _term_weights(
        templates_df.withColumn("license", license_ids[F.col("template")]),
        "wording",
        "template",
        "license",
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    return pin_as_table(
        terms.withColumn("idf", 1 + F.log(len(dict(templates)) / doc_frequency))
        .withColumn(
            "unit",
            weight
            / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .drop("tf")
    )


def _best_matches(passages: DataFrame, template_vectors: DataFrame) -> DataFrame:
    """Return the most similar ``license`` and its ``cosine`` for each distinct ``passage``, dropping ties.

    Broadcast size is bounded by the caller's template list. Out-of-vocabulary terms get the minimum idf.
    """
    keyed_passages = pin_as_table(
        passages.withColumn("passage_id", F.unhex(F.md5("passage")))
    )
    terms = _term_weights(
        keyed_passages.repartition("passage_id"), "passage", "passage_id"
    )
    idf = F.broadcast(template_vectors.select("term", "idf").distinct())
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("passage_id")))
    passage_vectors = terms.join(idf, "term", "left").select(
        "passage_id", "term", (weight / l2_norm).alias("own")
    )
    return (
        passage_vectors.join(F.broadcast(template_vectors), "term")
        .groupBy("passage_id", "template", "license")
        .agg(F.round(F.sum(F.col("own") * F.col("unit")), 6).alias("cosine"))
        .groupBy("passage_id")
        .agg(
            F.expr("max(struct(cosine, license)) AS best"),
            F.expr("min(struct(-cosine, license)).license AS rival"),
        )
        .filter("best.license = rival")
        .join(keyed_passages, "passage_id")
        .select("passage", "best.*")
    )


def _select_best_per_key(matches: DataFrame, key: str, *columns: str) -> DataFrame:
    sort_key = F.struct(
        F.isnull("cosine"),
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("cosine"),
        *columns
    )
    return (
        matches.groupBy(key)
        .agg(F.min_by(F.struct(*columns), sort_key).alias("best"))
        .select(key, "best.*")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve each directory's ``inherited`` licence from the nearest licence file at or above it, if any."""
    license_columns = ["license", "cosine", "license_path"]
    declared_licenses = _select_best_per_key(
        license_files, "directory", *license_columns
    ).withColumnRenamed("directory", "ancestor")
    depths = F.sequence(F.lit(1), F.size(F.split("directory", "/")))
    ancestors = directories.select(
        "directory", F.explode(depths).alias("depth")
    ).withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    ancestor_licenses = lookup(ancestors, declared_licenses, ["ancestor"], "inner")
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by(F.struct(*license_columns), "depth").alias("inherited")
    )
