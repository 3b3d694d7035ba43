"""Command-line interface for running jobs. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import partial
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from tallyhouse.learning import forecast, late_delivery, segments
from tallyhouse.plans import calendar, loaders, merge, publish, rebuild, tables, upkeep
from tallyhouse.quality import (
    bronze,
    files,
    reconcile,
    structure,
    transactions,
    versions,
)
from tallyhouse.reports import customers, distributors, products, sales, targets
from tallyhouse.session import session_builder
from tallyhouse.streaming import arrivals, marts, upserts

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    *(loaders, rebuild, tables, calendar, merge, publish, upkeep),
    *(arrivals, upserts, marts),
    *(files, bronze, reconcile, structure, versions, transactions),
    *(sales, targets, products, customers, distributors),
    *(late_delivery, forecast, segments),
)

_OPTION_TYPES = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_OPTION_HELP = {
    "data_dir": "folder to read: a landing area, Bronze exports or a warehouse",
    "warehouse_dir": "warehouse to write to; without it nothing is kept after the run",
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = jobs[job](session_builder(f"tallyhouse {job}").getOrCreate(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=30, help="rows to print without --output"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        command.add_argument(option, action="store_true")
        return
    is_required = parameter.default is parameter.empty
    command.add_argument(
        option,
        type=partial(_parse, get_args(parameter.annotation) or [parameter.annotation]),
        required=is_required,
        default=parameter.default,
        help=_OPTION_HELP.get(
            parameter.name, None if is_required else "default: %(default)s"
        ),
    )


def _parse(types: Sequence[type], text: str) -> object:
    """Try to parse `text` as each of `types` in order and return the first valid result."""
    for parse in filter(None, map(_OPTION_TYPES.get, types)):
        with suppress(ValueError):
            return parse(text)
    raise argparse.ArgumentTypeError(f"{text!r} is no {types[0].__name__}")
