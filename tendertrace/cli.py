"""Command-line interface: ``tendertrace <job> <source> [options]``.

Options are generated from each job's keyword-only parameters, so new jobs require no changes here.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tendertrace.model import Amount
from tendertrace.plans.catalog import JOBS
from tendertrace.session import build_session
from tendertrace.sources.inputs import Inputs, read_mapping
from tendertrace.sources.readers import CsvExport, Database, Reader
from tendertrace.sources.schemas import LAYOUTS
from tendertrace.storage.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    result = arguments.run(build_session(arguments.master), arguments)
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tendertrace", description="Audit public procurement networks with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    session = _session_options()
    outputs = _result_options()
    inputs = _input_options()

    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = commands.add_parser(
            name,
            parents=[session, outputs, inputs],
            help=summary,
            description=description,
        )
        for option in _job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            type_kwargs = _argument_kwargs(option.annotation)
            command.add_argument(
                flag, default=option.default, help="default: %(default)s", **type_kwargs
            )
        command.set_defaults(run=_run_job, job=job)

    read = commands.add_parser(
        "read_table", parents=[session, outputs], help="Read a table that a job wrote."
    )
    read.add_argument("target")
    read.add_argument("table")
    read.set_defaults(
        run=lambda spark, arguments: Store(spark, arguments.target).read(
            arguments.table
        )
    )

    compact = commands.add_parser(
        "compact", parents=[session], help="Merge the small files that appends left."
    )
    compact.add_argument("target")
    compact.set_defaults(
        run=lambda spark, arguments: Store(spark, arguments.target).compact()
    )
    return parser


def _session_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--master", help="Spark master; not needed under spark-submit")
    return parser


def _result_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    return parser


def _input_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("source", help="folder of Parquet input tables")
    parser.add_argument(
        "--layout",
        default="full",
        help=f"the warehouse's names: {', '.join(LAYOUTS)}, or a JSON file of your own",
    )
    warehouse_group = parser.add_mutually_exclusive_group()
    warehouse_group.add_argument(
        "--warehouse-csv",
        help="read the warehouse tables from this folder of CSV exports",
    )
    warehouse_group.add_argument(
        "--warehouse-jdbc", help="read the warehouse tables from this JDBC URL"
    )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    parser.add_argument(
        "--signed-between",
        nargs=2,
        type=date.fromisoformat,
        help="dates over which to divide a parallel JDBC read",
    )
    return parser


def _job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _argument_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    if annotation == Amount:
        return {"type": _parse_amount}
    if type_args := get_args(annotation):
        return _argument_kwargs(type_args[0])
    return {"type": date.fromisoformat if annotation is date else annotation}


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not an amount") from None


def _warehouse(arguments: argparse.Namespace) -> Reader | None:
    if arguments.warehouse_jdbc:
        options = (
            json.loads(arguments.jdbc_options.read_text())
            if arguments.jdbc_options
            else {}
        )
        return Database(arguments.warehouse_jdbc, options, arguments.signed_between)
    return CsvExport(arguments.warehouse_csv) if arguments.warehouse_csv else None


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    layout = LAYOUTS.get(arguments.layout) or read_mapping(spark, arguments.layout)
    inputs = Inputs(spark, arguments.source, _warehouse(arguments), layout)
    options = {
        option.name: getattr(arguments, option.name)
        for option in _job_options(arguments.job)
    }
    return arguments.job(spark, inputs, **options)
