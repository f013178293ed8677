"""Extract the main text of web pages, choosing content paths by majority vote within each host.

A single page is unreliable: its comments or teasers may outscore a short article. However, a site
puts its articles at a consistent DOM path. So each page votes for the path of its top-ranked container,
the votes are aggregated by host, and every page is re-extracted using the selected paths.

Pages have ``url`` and ``html`` columns. Null ``html`` is treated as empty. A page whose URL is null or
has no host does not vote and falls back to its own top-ranked container. Duplicate rows each vote and
each appear in the output.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.llm.markup import parse
from tendertrace.llm.tasks import (
    apply_arrow_udf,
    sanitize_text,
    with_computed_columns,
    with_struct_fields,
)
from tendertrace.operators.joins import lookup

MIN_VOTES = 2
MIN_HOST_SHARE = 0.02


def select_content_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_HOST_SHARE
) -> DataFrame:
    """Return each ``host`` and its content ``paths``, by descending vote rate and vote count, then by name.

    A path is selected if it ranks first on more than half of the pages that contain it, so each of a site's
    layouts can have its own. It also needs at least ``min_votes`` votes and ``min_share`` of the host's
    total votes, which bounds the length of the list.
    """

    def rank_paths(html_batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [parse(html).ranked_paths() for html in html_batch.to_pylist()],
                pa.list_(pa.string()),
            )
        ]

    pages_with_host = pages.select(_extract_host().alias("host"), "html").filter(
        "host <> ''"
    )
    path_votes = pin_as_table(
        with_computed_columns(
            pages_with_host, "html", "paths array<string>", rank_paths
        )
        .select("host", F.posexplode("paths").alias("place", "path"))
        .groupBy("host", "path")
        .agg(F.count_if(F.col("place") == 0).alias("votes"), F.count("*").alias("seen"))
        .filter("votes > 0")
    )
    host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    return (
        lookup(
            path_votes.filter(F.col("votes") >= min_votes).filter("2 * votes > seen"),
            host_totals,
            ["host"],
        )
        .filter(F.col("votes") >= min_share * F.col("turnout"))
        .groupBy("host")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-votes / seen, -votes, path))).path AS paths"
            )
        )
    )


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Add ``text`` and the ``content_path`` it was extracted from, replacing any columns with those names.

    Uses the host's first content path that contains prose on the page, falling back to the page's top-ranked
    path. A page without prose gets an empty text and a null path. Blocks are separated by a blank line.
    ``content_paths`` may be the `select_content_paths` output of an earlier crawl; by default it is
    computed from ``pages``.
    """

    def extract_batch(batch: pa.StructArray) -> list[pa.Array]:
        texts, paths = [], []
        for html, host_paths in zip(
            *(column.to_pylist() for column in batch.flatten())
        ):
            page = parse(html)
            page_paths = page.ranked_paths()
            path = next(
                (
                    path
                    for path in [*(host_paths or ()), *page_paths[:1]]
                    if path in page_paths
                ),
                None,
            )
            texts.append(page.text_at(path) if path else "")
            paths.append(path)
        return [pa.array(texts, pa.string()), pa.array(paths, pa.string())]

    content_paths = (
        pin_as_table(select_content_paths(pages))
        if content_paths is None
        else content_paths
    )
    pages_with_paths = lookup(
        pages.select(_extract_host().alias("host"), F.struct("*").alias("page")),
        content_paths,
        ["host"],
    )
    udf_input = F.struct(sanitize_text("page.html").alias("html"), "paths")
    extracted = apply_arrow_udf(
        pages.sparkSession, udf_input, "text string, content_path string", extract_batch
    )
    return with_struct_fields(pages_with_paths, extracted, "page.*")


def _extract_host() -> Column:
    host = F.regexp_extract(
        sanitize_text("url"),
        r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.lower(host)
