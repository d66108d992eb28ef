"""Command line: ``python -m meterlab.llm JOB --input FOLDER [--result FOLDER]``."""

import argparse
import inspect
import os
from collections.abc import Sequence

from meterlab.llm import queries
from meterlab.session import build_session, local_session
from meterlab.storage.scratch import discarding_intermediates


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``queries``."""
    parser = argparse.ArgumentParser(prog="meterlab.llm", description=queries.__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        job_doc = inspect.getdoc(job)
        command = commands.add_parser(job.__name__, help=job_doc, description=job_doc)
        command.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        command.add_argument(
            "--result",
            help="new Parquet folder for the result, which is otherwise only previewed",
        )
        command.set_defaults(job=job)
        for name in _get_path_options(job):
            command.add_argument("--" + name.replace("_", "-"))
    return parser


def _get_path_options(job) -> list[str]:
    """Return the names of a job's optional path parameters, which follow the session and input directory."""
    return list(inspect.signature(job).parameters)[2:]


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    # spark-submit starts the JVM and passes its port; in that case it also configures the master and resources.
    spark = build_session() if "PYSPARK_GATEWAY_PORT" in os.environ else local_session()
    options = {name: getattr(args, name) for name in _get_path_options(args.job)}
    with discarding_intermediates():
        result = args.job(spark, args.input, **options)
        if args.result is None:
            result.show(truncate=40)
        else:
            result.write.parquet(args.result)


if __name__ == "__main__":
    main()
