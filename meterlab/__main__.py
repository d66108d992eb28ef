"""Command line: ``python -m meterlab JOB --input FOLDER [--output FOLDER] [--result FOLDER]``."""

import argparse
import ast
import inspect
import os
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime
from functools import partial

from meterlab.catalog import JOBS
from meterlab.domain import Period
from meterlab.session import build_session, local_session
from meterlab.sources.inputs import Inputs
from meterlab.storage.scratch import discarding_intermediates

# Maps a job parameter's type annotation to the function that parses its CLI value.
_OPTION_TYPES = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for its scalar parameters and settings."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    common_parser.add_argument(
        "--result",
        help="new Parquet folder for the job's result, which is otherwise only previewed",
    )
    common_parser.add_argument(
        "--release",
        help="folder of a saved release to score with, in place of model_bundles",
    )
    common_parser.add_argument(
        "--deliveries",
        help="folder of meter, weather and building CSV folders, in place of csv_lines",
    )
    for name in ("history", "forecast"):
        common_parser.add_argument(
            f"--{name}",
            nargs=2,
            type=datetime.fromisoformat,
            metavar=("FIRST", "LAST"),
            help=f"first and last local hour of the {name} (default: $METERLAB_{name.upper()}, or from the data)",
        )
    parser = argparse.ArgumentParser(
        prog="meterlab", description="Run a job on a folder of input tables."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            parents=[common_parser],
            help=job_doc.splitlines()[0],
            description=job_doc,
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.name == "output_dir":
                command.add_argument(
                    "--output",
                    dest="output_dir",
                    help="folder for the tables that the job stores",
                )
            elif parameter.annotation is bool:
                command.add_argument(flag, action="store_true")
            elif option_type := _OPTION_TYPES.get(parameter.annotation):
                command.add_argument(
                    flag,
                    type=option_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
            elif setting_names := _get_setting_names(parameter.default):
                command.add_argument(
                    flag,
                    type=partial(_apply_overrides, parameter.default),
                    default=parameter.default,
                    metavar="NAME=VALUE ...",
                    help=f"changes to any of: {', '.join(setting_names)}",
                )
    return parser


def _get_setting_names(settings: object) -> list[str]:
    """Return the field names of a settings dataclass or a mapping of them, or an empty list for other values."""
    instance = (
        next(iter(settings.values())) if isinstance(settings, Mapping) else settings
    )
    return [field.name for field in fields(instance)] if is_dataclass(instance) else []


def _apply_overrides(settings: object, text: str) -> object:
    """Apply overrides such as ``"round_limit=200 max_depth=4,8"`` to a settings object or each one in a mapping."""
    if isinstance(settings, Mapping):
        return {key: _apply_overrides(entry, text) for key, entry in settings.items()}
    overrides = dict(override.split("=") for override in text.split())
    return replace(
        settings, **{name: ast.literal_eval(value) for name, value in overrides.items()}
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    # spark-submit starts the JVM and passes its port; in that case it also configures the master and resources.
    spark = build_session() if "PYSPARK_GATEWAY_PORT" in os.environ else local_session()
    history, forecast = (
        bounds and Period(*bounds) for bounds in (args.history, args.forecast)
    )
    inputs = Inputs(spark, args.input, history, forecast, args.release, args.deliveries)
    job, arg_values = JOBS[args.job], vars(args)
    options = {
        name: arg_values[name]
        for name in inspect.signature(job).parameters
        if name in arg_values
    }
    with discarding_intermediates():
        result = job(spark, inputs, **options)
        if args.result is None:
            result.show(truncate=40)
        else:
            result.write.parquet(args.result)


if __name__ == "__main__":
    main()
