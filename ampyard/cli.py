"""Command-line interface: `ampyard <job> --source <folder> [--output <folder>]`.

Every public function of a package's `queries` module is a job, and its parameters are the job's options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from ampyard.plans.full_run import StageFailed
from ampyard.quality.suites import ChecksFailed
from ampyard.session import build_session

log = logging.getLogger("ampyard")

PACKAGES = (
    "plans",
    "sources",
    "cleaning",
    "warehouse",
    "quality",
    "reporting",
    "demand",
    "forecasting",
    "siting",
    "streaming",
)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all charging network jobs, keyed by name."""
    return discover_jobs(
        *(import_module(f"ampyard.{package}.queries") for package in PACKAGES)
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    option_type = (*get_args(option.annotation), option.annotation)[0]
    converter = date.fromisoformat if option_type is date else option_type
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif option.default is option.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        parser.add_argument(flag, type=converter, default=option.default)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_job_parser(
    jobs: Mapping[str, Job], program: str, program_description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="where Spark runs; by default as spark-submit decides"
    )
    common.add_argument(
        "--conf", type=_setting, action="append", default=[], help="a Spark NAME=VALUE"
    )
    common.add_argument(
        "--show",
        type=int,
        default=25,
        metavar="ROWS",
        help="how many result rows to print",
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the whole result, as Parquet"
    )

    parser = argparse.ArgumentParser(prog=program, description=program_description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def build_parser() -> argparse.ArgumentParser:
    return build_job_parser(
        get_all_jobs(), "ampyard", "Analytics for a vehicle-charging network."
    )


def run(args: argparse.Namespace) -> int:
    """Run the selected job and return its exit code, which is 1 if a failed stage or check stopped it."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        result = args.job(
            spark,
            **{
                option.name: getattr(args, option.name)
                for option in _get_job_options(args.job)
            },
        )
    except (ChecksFailed, StageFailed) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=40)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    return run(build_parser().parse_args(argv))
