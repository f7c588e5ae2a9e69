"""Run any job from the command line: `python -m pacelake <job> <source folder> [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from pacelake.plans import (
    exports,
    intensity,
    landing,
    models,
    overview,
    planning,
    population,
    profiles,
    recovery,
    runs,
    silver,
    stored_runs,
    streams,
    training_load,
)
from pacelake.session import build_session

_JOB_MODULES = (
    landing,
    silver,
    exports,
    profiles,
    training_load,
    runs,
    stored_runs,
    intensity,
    recovery,
    planning,
    overview,
    population,
    models,
    streams,
)
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs (public functions) defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=_PARSERS[value_type])
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=_PARSERS[value_type],
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pacelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save-to",
            help="a new folder for the result as Parquet; otherwise it is shown",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from `modules`."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
