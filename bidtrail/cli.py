"""The command line: ``python -m bidtrail <job> --source <folder> --destination <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from bidtrail.incremental import jobs as incremental
from bidtrail.models import jobs as models
from bidtrail.plans import imports
from bidtrail.plans import jobs as plans
from bidtrail.quality import jobs as quality
from bidtrail.reports import jobs as reports
from bidtrail.session import build_session
from bidtrail.settings import PILOT, Settings
from bidtrail.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes ``(spark, source, destination, settings)``; some add keyword options."""
    return {
        name: job
        for module in (plans, imports, quality, reports, incremental, streaming, models)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each setting and job option."""
    parser = argparse.ArgumentParser(
        prog="bidtrail", description="Attribute auction bids and sales to sources."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of the source tables, or what to import",
        )
        subparser.add_argument(
            "--destination",
            help="folder of the stored tables; without it nothing is kept",
        )
        subparser.add_argument(
            "--output", help="write the job's result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="else print this many rows",
        )
        _add_flags(
            subparser.add_argument_group("job options"),
            _get_job_options(job),
            get_type_hints(job),
        )
        _add_flags(
            subparser.add_argument_group("settings"),
            asdict(PILOT),
            get_type_hints(Settings),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    raw_args = vars(parser.parse_args(argv))
    args = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in raw_args.items()
    }
    try:
        settings = Settings(**{name: args[name] for name in asdict(PILOT)})
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bidtrail").setLevel(logging.INFO)

    job = all_jobs()[args["job"]]
    options = {name: args[name] for name in _get_job_options(job)}
    result = job(
        build_session(), args["source"], args["destination"], settings, **options
    )
    if args["output"]:
        result.write.parquet(args["output"])
    else:
        result.show(args["show"], truncate=False)


def _get_job_options(job: Job) -> dict[str, Any]:
    return job.__kwdefaults__ or {}


def _add_flags(
    group: Any, defaults: Mapping[str, Any], type_hints: Mapping[str, Any]
) -> None:
    for name, default in defaults.items():
        default_str = (
            " ".join(map(str, default)) if isinstance(default, tuple) else default
        )
        flag = f"--{name.replace('_', '-')}"
        group.add_argument(
            flag,
            default=default,
            help=f"default: {default_str}",
            **_get_argparse_kwargs(type_hints[name]),
        )


def _get_argparse_kwargs(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the given type."""
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(type_hint, UnionType):
        return _get_argparse_kwargs(
            next(member for member in get_args(type_hint) if member is not NoneType)
        )
    if get_args(type_hint):
        return {**_get_argparse_kwargs(get_args(type_hint)[0]), "nargs": "*"}
    return {
        "type": date.fromisoformat if type_hint is date else type_hint,
        "metavar": type_hint.__name__.upper(),
    }
