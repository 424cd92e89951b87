"""Command-line interface: ``python -m starfit study | run | list``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starfit import plans
from starfit.errors import ConfigurationError, IncompleteOutputError, MissingInputError
from starfit.plans.study import build_study_report
from starfit.runtime import SESSION_DEFAULTS
from starfit.sources.store import Store


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`starfit.plans` that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "starfit.plans.")
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    spark = (
        SparkSession.builder.appName("starfit")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    try:
        if args.command == "study":
            result = build_study_report(
                spark, args.ratings, args.movies, args.output_dir
            )
        else:
            result = _run_job(spark, jobs[args.job], args.data_dir, args.output_dir)
    except (ConfigurationError, IncompleteOutputError, MissingInputError) as error:
        print(f"starfit: {error}", file=sys.stderr)
        return 1
    result.show(args.show, truncate=60)
    return 0


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir)
    result = job(spark, data_dir)
    return (
        Store(spark, output_dir).write(job.__name__, result) if output_dir else result
    )


def _build_parser(jobs: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starfit", description="Rating analytics on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' accepts")

    study_parser = subparsers.add_parser(
        "study", help="run the whole study on two '::' text exports"
    )
    study_parser.add_argument(
        "ratings", help="file, folder or glob of the ratings export"
    )
    study_parser.add_argument(
        "movies", help="file, folder or glob of the movies export"
    )
    study_parser.add_argument(
        "output_dir", help="folder for all tables and models; a rerun resumes from it"
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=sorted(jobs), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument("data_dir", help="folder of <table>.parquet")
    run_parser.add_argument(
        "output_dir", nargs="?", help="folder in which to store what the job makes"
    )

    for subparser in (study_parser, run_parser):
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
    return parser
