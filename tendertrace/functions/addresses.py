"""Build single-line addresses from registry fields or a lookup service's JSON response."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each address component to its field in the lookup response.
RESPONSE_FIELDS = {
    "street_type": "descricao_tipo_de_logradouro",
    "street_name": "logradouro",
    "house_number": "numero",
    "district": "bairro",
    "town": "municipio",
    "state": "uf",
}

_RESPONSE_SCHEMA = ", ".join(f"{field}: string" for field in RESPONSE_FIELDS.values())
_VALIDATION_SCHEMA = "closed boolean, unreadable string"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def format_address(
    street: str, house_number: str, district: str, town: str, state: str
) -> Column:
    """Format non-null address components as ``street, number - district, town/state``."""
    return F.expr(
        f"concat({street}, ', ', {house_number}, ' - ', {district}, ', ', {town}, '/', {state})"
    )


def parse_response(body: str) -> Column:
    """Parse a JSON response body for `extract_valid_response`.

    Spark's parser returns partial results for truncated JSON and ignores content after the
    first value. Wrapping the body in an envelope exposes both cases. A crafted body could
    close one envelope itself, but not two that end with different brackets.
    """

    def parse_wrapped(prefix: str, suffix: str, schema: str) -> Column:
        return F.from_json(
            F.concat(F.lit(prefix), body, F.lit(suffix + ',"closed":true}')),
            schema,
            _JSON_OPTIONS,
        )

    in_list = parse_wrapped(
        '{"answers":[',
        "]",
        f"answers array<struct<{_RESPONSE_SCHEMA}>>, {_VALIDATION_SCHEMA}",
    )
    return F.struct(
        in_list.alias("in_list"),
        parse_wrapped('{"answers":{"only":', "}", _VALIDATION_SCHEMA).alias(
            "in_object"
        ),
    )


def extract_valid_response(parsed: str) -> Column:
    """Return the response's address fields, or null unless the body was exactly one JSON object."""
    checks = (
        f"{parsed}.{name}.closed AND {parsed}.{name}.unreadable IS NULL"
        for name in ("in_list", "in_object")
    )
    responses = f"{parsed}.in_list.answers"
    return F.expr(
        f"CASE WHEN {' AND '.join(checks)} AND size({responses}) = 1 THEN get({responses}, 0) END"
    )
