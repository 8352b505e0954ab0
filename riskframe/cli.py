"""CLI: ``python -m riskframe JOB DATA_DIR [options]``. Job options are derived from the job function's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType

from riskframe.catalogue import JOBS, JobFunction
from riskframe.session import build_session
from riskframe.sources.store import Store

# Parsers for option types that cannot be constructed directly from a string.
ARGUMENT_PARSERS = {date: date.fromisoformat, dict: json.loads}


def _get_argument_options(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is list:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    return (
        {"action": "store_true"}
        if annotation is bool
        else {"type": ARGUMENT_PARSERS.get(annotation, annotation)}
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: JobFunction) -> None:
    parser.add_argument(
        "data_dir",
        help="folder that holds the tables, each as NAME.parquet or NAME.csv",
    )
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        help_text = f"default: {default}" if default else None
        parser.add_argument(
            flag,
            default=default,
            help=help_text,
            **_get_argument_options(type_hints[name]),
        )
    common = parser.add_argument_group("for every job")
    common.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="also store the job's result as Parquet in this folder",
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default: 20)",
    )


def build_parser(jobs: Mapping[str, JobFunction] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(job_parser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, JobFunction] = JOBS
) -> int:
    """Run one job. On a missing table or column, or an invalid option value, print a short error and return 1."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_dir, num_rows = (
        options.pop(key) for key in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result = jobs[job_name](spark, **options)
    except (FileNotFoundError, ValueError) as error:
        print(f"riskframe {job_name}: {error}", file=sys.stderr)
        return 1
    if output_dir:
        result = Store(spark, output_dir).save(job_name, result)
    if num_rows:
        result.show(num_rows, truncate=40)
    return 0
