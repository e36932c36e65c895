"""Command-line interface: ``python -m ebbtide <job> --option value ...``.

Each job is a subcommand whose parameters become options. Settings dataclasses are flattened, so
``SampleRules.min_level`` becomes ``--min-level``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from ebbtide.catalogue import JOBS
from ebbtide.config import Period, current_day
from ebbtide.session import build_session


def day(text: str) -> date:
    """Parse a date such as ``2019-09-01``, ``today`` or ``today-30`` (30 days ago)."""
    if text.startswith("today"):
        return current_day() + timedelta(days=int(text.removeprefix("today") or 0))
    return date.fromisoformat(text)


def period(text: str) -> Period:
    """Parse a month (``2019-09``) or an end-exclusive date range (``2019-09-01:today-30``)."""
    if ":" in text:
        return Period(*map(day, text.split(":")))
    return Period.month(*map(int, text.split("-")))


def number_range(text: str) -> tuple[int, int]:
    """Parse an inclusive integer range such as ``4-10``."""
    first, last = map(int, text.split("-"))
    return first, last


_ARG_CONVERTERS = {Period: period, date: day, tuple[int, int]: number_range}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="ebbtide", description="Churn analytics jobs for Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, type_hints[parameter.name], parameter.default
            )
        subparser.add_argument(
            "--save-as",
            help="a new Parquet folder for the result, which is otherwise shown",
        )
    return parser


def get_job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed options."""

    def resolve(name: str, default: Any) -> Any:
        if not _is_settings(default):
            return getattr(options, name)
        return dataclasses.replace(
            default,
            **{field: resolve(field, value) for field, value in vars(default).items()},
        )

    return {
        param.name: resolve(param.name, param.default)
        for param in _get_job_parameters(options.job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show or save its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ebbtide").setLevel(logging.INFO)
    job_kwargs = get_job_arguments(options)
    result = options.job(build_session(f"ebbtide {options.job.__name__}"), **job_kwargs)
    if options.save_as:
        result.write.parquet(options.save_as)
    else:
        result.show()


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _is_settings(value: Any) -> bool:
    return dataclasses.is_dataclass(value) and not isinstance(value, Period)


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    if _is_settings(default):
        for field, field_type in get_type_hints(kind).items():
            # A field shared by several settings classes, such as the seed, maps to a single option.
            if parser.get_default(field) is None:
                _add_option(parser, field, field_type, getattr(default, field))
        return
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, **_get_argparse_kwargs(kind))
    else:
        parser.add_argument(
            flag,
            default=default,
            help="default: %(default).60s",
            **_get_argparse_kwargs(kind),
        )


def _get_argparse_kwargs(kind: Any) -> dict[str, Any]:
    if get_origin(kind) is UnionType:
        return _get_argparse_kwargs(get_args(kind)[0])
    if get_origin(kind) is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(get_args(kind)[0])}
    if get_origin(kind) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _ARG_CONVERTERS.get(kind, kind)}
