"""Command-line interface with a subcommand per job in :mod:`tallyloom.plans` and an option per job parameter."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyloom.plans import (
    backfills,
    baskets,
    cancellations,
    places,
    price_analysis,
    price_reports,
    sales,
    store_reports,
    sun,
    web_pages,
    workbooks,
)
from tallyloom.session import build_session
from tallyloom.sinks.files import write_table

_JOB_MODULES = (
    price_reports,
    price_analysis,
    sales,
    baskets,
    cancellations,
    store_reports,
    workbooks,
    sun,
    places,
    web_pages,
    backfills,
)
_COMMON_PARAMETERS = ("spark", "data_dir", "output_dir")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    origin = typing.get_origin(param_type)
    if origin in (Sequence, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    display_default = (
        " ".join(map(str, parameter.default))
        if origin is Sequence
        else parameter.default
    )
    return {
        "type": date.fromisoformat if param_type is date else param_type,
        "nargs": "*" if origin is Sequence else None,
        "default": parameter.default,
        "help": f"default: {display_default}" if display_default else None,
    }


def build_parser(
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for the jobs in ``offered``, which defaults to all jobs."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run one job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            help="folder to write to; without it the first rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _COMMON_PARAMETERS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run a job. Unless it writes its own output, its result is saved as a table named after the job.

    Without ``--output-dir``, the first rows are printed instead.
    """
    options = vars(build_parser(offered).parse_args(argv))
    name = options.pop("job")
    output_dir = options["output_dir"]
    job = (offered or get_jobs())[name]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    if not job_writes_output:
        del options["output_dir"]
    result_df = job(build_session(f"tallyloom {name}"), **options)
    if not output_dir:
        result_df.show(truncate=60)
    elif not job_writes_output:
        write_table(result_df, output_dir, name)
