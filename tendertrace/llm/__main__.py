"""Command-line interface: ``python -m tendertrace.llm <job> <source> <output>``."""

import argparse
from collections.abc import Sequence

from tendertrace.llm import jobs
from tendertrace.session import build_session

JOBS = (
    jobs.chat_transcripts,
    jobs.token_digests,
    jobs.benchmark_overlap,
    jobs.file_licenses,
    jobs.simhash_groups,
    jobs.secret_spans,
    jobs.document_languages,
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tendertrace.llm",
        description="Prepare a text corpus with Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("source", help="folder of Parquet corpus tables")
        command.add_argument("output", help="new Parquet folder for the result")
        command.add_argument(
            "--master", help="Spark master; not needed under spark-submit"
        )
        command.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    arguments.job(build_session(arguments.master), arguments.source).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
