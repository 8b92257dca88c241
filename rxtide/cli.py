"""CLI entry point: ``python -m rxtide <job> <source> [options]``. Options are derived from each job's signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from rxtide import plans
from rxtide.session import build_session
from rxtide.sources.reports import write_report

FORMATS = ("csv", "json", "parquet", "orc")

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> JobRegistry:
    """Return the public functions defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and name[0] != "_"
    }


def jobs() -> JobRegistry:
    """Return the public functions of the modules in ``rxtide.plans``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            registry |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(registry.items()))


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rxtide", description="Run a job on the tables of a source."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "source", help="the folder of the input tables, or one Parquet or CSV table"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            job_parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_options(parameter),
            )
        job_parser.add_argument(
            "--result",
            help="a report folder to publish the result in; without it, rows are shown",
        )
        job_parser.add_argument(
            "--format",
            choices=FORMATS,
            default=FORMATS[0],
            help="the format of --result",
        )
        job_parser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name, result_dir, file_format, master = (
        options.pop(key) for key in ("job", "result", "format", "master")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rxtide").setLevel(logging.INFO)
    spark = build_session(master)
    result_df = offered[job_name](spark, **options)
    if result_dir is None:
        result_df.show(truncate=40)
    else:
        write_report(spark, result_dir, {job_name: result_df}, file_format)


def _get_argparse_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` options from a parameter's type annotation."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is list:
        return {"nargs": "*"}
    return {"type": date.fromisoformat if param_type is date else param_type}
