from datetime import date
from decimal import Decimal

import pytest

from tendertrace.cli import build_parser, main
from tests.comparing import rows


def parse(*args: str):
    return build_parser().parse_args(args)


def test_options_are_parsed_as_job_parameter_types():
    assert parse("agency_contracts", "in", "--since", "2026-01-31").since == date(
        2026, 1, 31
    )
    assert parse("agency_contracts", "in", "--agency-id", "007").agency_id == "007"
    assert parse(
        "full_audit_run", "in", "--threshold", "59906.02"
    ).threshold == Decimal("59906.02")
    assert parse("split_parameter_sweep", "in", "--windows", "1", "2").windows == [1, 2]
    assert parse("load_sample_registry", "in").contracts == 200


def test_malformed_amount_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        parse("full_audit_run", "in", "--threshold", "ten")
    assert "'ten' is not an amount" in capsys.readouterr().err


def test_job_writes_output_and_readable_store_tables(
    spark, seed_tables, tmp_path, capsys
):
    output = str(tmp_path / "result")
    target = str(tmp_path / "store")
    main(
        [
            "supplier_risk_report",
            str(seed_tables),
            "--days",
            "13",
            "--target",
            target,
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output).filter("n_split_pairs > 0"), "supplier") == [
        ("Alfa",)
    ]

    main(["compact", target])
    main(["read_table", target, "supplier_risk_report"])
    assert "Gama" in capsys.readouterr().out
