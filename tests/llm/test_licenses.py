"""Tests for license detection. All files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter

import pytest

from tendertrace.llm.license_templates import HEADERS, ALL_RIGHTS_RESERVED, TEMPLATES
from tendertrace.llm.licenses import TERM_PATTERN, UNRECOGNISED, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    make_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

FILE_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def scan_texts(spark, texts, **options):
    return scan_licenses(
        make_df(
            spark,
            [(n, f"{n}/file.py", text) for n, text in enumerate(texts)],
            FILE_SCHEMA,
        ),
        **options,
    )


def test_detects_license_notices_at_any_position(spark):
    commented_header = textwrap.indent(textwrap.fill(HEADERS["GPL-2.0"], 60), "# ")
    expected = {
        f"{generate_text(1, 50_000)}\n{MIT}": "MIT",
        f"{generate_text(2)}\nLicensed under CC BY-NC 4.0.\n{generate_text(3)}": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        f"{generate_text(5)}. {GPL} {generate_text(6)}": "GPL-3.0",
        f"# Copyright 2020 Some One\n{commented_header}\nimport os": "GPL-2.0",
        "// SPDX-License-Identifier: Apache-2.0\r\nint x;": "Apache-2.0",
        f"All rights reserved.\n\n{textwrap.fill(HEADERS['BSD-3-Clause'])}": "BSD-3-Clause",
        "Copyright 2020 Some One. All rights reserved.": ALL_RIGHTS_RESERVED,
        "I lost my driving license under the bed.": None,
        "This work is licensed under the Frobnitz License.": None,
        generate_text(4): None,
    }
    result_df = scan_texts(spark, list(expected))
    assert collect_by_id(result_df, "license") == list(expected.values())
    assert not uses_python_udf(result_df)


def test_every_template_is_its_own_best_match(spark):
    assert collect_by_id(
        scan_texts(spark, [text for _, text in TEMPLATES]), "license"
    ) == [spdx_id for spdx_id, _ in TEMPLATES]


def test_cosine_similarity_matches_reference(spark):
    templates = [
        ("A", "license of the red red sun"),
        ("B", "license of the moon"),
        ("C", "free as the sun"),
    ]
    text = "the red sun license, red and new"

    def compute_tfidf(document):
        doc_freqs = {
            term: sum(term in template.split() for _, template in templates)
            or len(templates)
            for term in re.findall(TERM_PATTERN, document)
        }
        term_freqs = Counter(re.findall(TERM_PATTERN, document))
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(len(templates) / doc_freqs[term]))
            for term, n in term_freqs.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(templates[0][1]).get(term, 0)
        for term, weight in compute_tfidf(text).items()
    )
    row = scan_texts(spark, [text], templates=templates).first()
    assert (row["license"], row["cosine"]) == ("A", pytest.approx(cosine, abs=1e-6))


def test_files_inherit_from_nearest_license_file(spark):
    cases_by_path = {
        "app/LICENSE": (
            textwrap.fill(HEADERS["MIT"]),
            "MIT",
            "license_file",
            "app/LICENSE",
        ),
        "app/main.py": ("code", "MIT", "inherited", "app/LICENSE"),
        "/app//a/b/c/deep.py": (None, "MIT", "inherited", "app/LICENSE"),
        "app/own.py": (GPL, "GPL-3.0", "notice", "app/own.py"),
        "app/lib/COPYING.txt": (GPL, "GPL-3.0", "license_file", "app/lib/COPYING.txt"),
        "app/lib/LICENSE-MIT": (MIT, "MIT", "license_file", "app/lib/LICENSE-MIT"),
        "app/lib/x/util.py": ("code", "GPL-3.0", "inherited", "app/lib/COPYING.txt"),
        "app/library/license.py": ("code", "MIT", "inherited", "app/LICENSE"),
        "app/closed/LICENSE": (
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "app/closed/LICENSE",
        ),
        "app/closed/core.py": ("code", UNRECOGNISED, "inherited", "app/closed/LICENSE"),
        "application/main.py": ("code", None, None, None),
    }
    files_df = make_df(
        spark,
        [(0, path, text) for path, (text, *_) in cases_by_path.items()],
        FILE_SCHEMA,
    )
    actual = collect_multiset(
        scan_licenses(files_df).select("path", "license", "origin", "license_path")
    )
    assert actual == {
        (path, *expected): 1 for path, (_, *expected) in cases_by_path.items()
    }


def test_handles_nulls_duplicates_and_column_collisions(spark):
    rows = [
        (None, "LICENSE", MIT),
        (1, None, GPL),
        (1, None, GPL),
        (2, None, None),
        *((3, "a/b", text) for text in EDGE_CASE_TEXTS),
    ]
    actual = collect_multiset(
        scan_licenses(with_clashing_columns(make_df(spark, rows, FILE_SCHEMA))).select(
            "doc_id", "license"
        )
    )
    assert actual == {
        (None, "MIT"): 1,
        (1, "GPL-3.0"): 2,
        (2, None): 1,
        (3, "MIT"): len(EDGE_CASE_TEXTS),
    }


def test_handles_empty_input(spark):
    assert scan_texts(spark, []).collect() == []
