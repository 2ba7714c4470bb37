"""Command-line interface: `python -m dockcast JOB --data-dir DIR [--out-dir DIR] [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from dockcast.plans import (
    board,
    ingest,
    landing,
    monitoring,
    observations,
    releases,
    rides,
    scoring,
    stations,
    status,
    training,
    weather,
)
from dockcast.session import session_builder
from dockcast.streaming import scoring as stream_scoring
from dockcast.streaming import status as stream_status
from dockcast.streaming import training as stream_training
from dockcast.streaming import weather as stream_weather

_JOB_MODULES = [
    landing,
    ingest,
    releases,
    weather,
    stations,
    status,
    rides,
    observations,
    training,
    scoring,
    monitoring,
    board,
    stream_weather,
    stream_status,
    stream_training,
    stream_scoring,
]


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs keyed by name: the public functions defined in `modules` whose first parameter is `spark`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    required = parameter.default is parameter.empty or parameter.name == "out_dir"
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=date.fromisoformat if arg_type is date else arg_type,
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="dockcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="NEW_DIR",
            help="write the result as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job on the cluster configured by `spark-submit`, or locally by default."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    save_dir = options.pop("save")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dockcast").setLevel(logging.INFO)
    result = discover_jobs(modules)[job_name](
        session_builder(f"dockcast {job_name}").config(map=spark_conf).getOrCreate(),
        **options,
    )
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(truncate=40)
