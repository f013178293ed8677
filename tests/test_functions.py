"""Test column expressions against pure Python reference implementations. Malformed inputs are synthetic."""

import re
import sys
import unicodedata
from datetime import date

from tendertrace.functions.tax_ids import company_root, person_type
from tendertrace.functions.text import words
from tendertrace.functions.values import strict_date
from tendertrace.operators.addresses import get_first_responses


def evaluate_expression(spark, expression, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression("text")).collect())


def test_words_matches_unicode_normalisation_for_every_cased_or_decomposable_character(
    spark,
):
    def reference_tokenise(text: str) -> list[str]:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return re.findall(
            "[a-z0-9]+",
            "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            ),
        )

    characters = [
        c
        for c in map(chr, range(1, sys.maxunicode))
        if c < "Ͱ" or unicodedata.normalize("NFD", c.lower()) != c
    ]
    texts = [
        " ".join(f"x{c}y" for c in characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    assert evaluate_expression(spark, words, texts) == {
        text: reference_tokenise(text) for text in texts
    }


def test_words_does_not_truncate_long_text(spark):
    text = "item " * 10_000 + "Último"
    assert evaluate_expression(spark, words, [text, None, "--"]) == {
        text: ["item"] * 10_000 + ["ultimo"],
        None: None,
        "--": [],
    }


def test_strict_date_parses_only_valid_dates_in_exact_format(spark):
    malformed = [
        "None",
        "",
        "2026-02-30",
        "2026-07",
        "2026-7-01",
        "31/07/2026",
        " 2026-07-01",
        "2026-07-01\n",
    ]
    malformed += ["2026-07-01T00:00", "0000-01-01", "２０２６-07-01", None]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0026-07-01": date(26, 7, 1),
    } | dict.fromkeys(malformed)
    assert evaluate_expression(spark, strict_date, expected) == expected


def test_fourteen_digit_tax_id_is_classified_as_company(spark):
    roots = {
        "01.234.567/0001-00": "01234567",
        " 01234567000100": "01234567",
        "012.345.678-90": None,
        "EX-1": None,
    }
    assert evaluate_expression(spark, company_root, roots) == roots
    assert evaluate_expression(spark, person_type, roots) == {
        tax_id: "PJ" if root else "PF" for tax_id, root in roots.items()
    }


def test_address_is_parsed_only_from_complete_json_object(spark):
    valid_body = '{"logradouro":"S\\u00e3o  Bento ","numero":12,"bairro":null,"uf":"XX","other":{"municipio":"no"}}'
    invalid_bodies = [
        valid_body[:-1],
        valid_body[:40],
        valid_body + "}",
        valid_body + " x",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        f"{valid_body}]}}",
    ]
    invalid_bodies += [
        valid_body.replace('"', "'"),
        "{}",
        '{"uf":"X"}',
        "null",
        "12",
        "",
        None,
    ]
    expected = {
        valid_body: "São  Bento, 12 - , /XX",
        f" {valid_body}\n": "São  Bento, 12 - , /XX",
    } | dict.fromkeys(invalid_bodies)
    responses = spark.createDataFrame(
        [(repr(body), 1, 200, body) for body in expected],
        "tax_digits string, response_id long, status int, body string",
    )
    actual = dict(
        get_first_responses(responses).select("tax_digits", "address").collect()
    )
    assert actual == {repr(body): address for body, address in expected.items()}
