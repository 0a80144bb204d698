"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import ModuleType, NoneType
from typing import get_args

from canvass.plans.audiences import jobs as audiences
from canvass.plans.contacts import jobs as contacts
from canvass.plans.dmarc import jobs as dmarc
from canvass.plans.fundraising import jobs as fundraising
from canvass.plans.mailings import jobs as mailings
from canvass.plans.models import jobs as models
from canvass.plans.quality import jobs as quality
from canvass.plans.replication import jobs as replication
from canvass.session import build_session
from canvass.streaming import jobs as streams


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(
    fundraising,
    mailings,
    audiences,
    contacts,
    replication,
    quality,
    dmarc,
    streams,
    models,
)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="canvass", description="Run one analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        _spark, source_param, *option_params = inspect.signature(
            job
        ).parameters.values()
        subparser.add_argument(source_param.name)
        for param in option_params:
            _add_option(subparser, param)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("canvass").setLevel(logging.INFO)
    result_df = jobs[job_name](build_session(f"canvass {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type, *other_types = get_args(param.annotation) or [param.annotation]
    convert = _time if param_type is datetime else param_type

    def value(text: str) -> object:
        return None if text == "none" and NoneType in other_types else convert(text)

    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param.default is param.empty:
        parser.add_argument(flag, type=value, required=True)
    else:
        parser.add_argument(
            flag, type=value, default=param.default, help="default: %(default)s"
        )


def _time(text: str) -> datetime:
    """Parse 'now' or an ISO date or timestamp into a naive UTC datetime."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
