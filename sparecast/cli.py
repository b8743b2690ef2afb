"""Command-line interface for running any job or analysis by name."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sparecast import plans
from sparecast.errors import DataCheckError, SchemaError
from sparecast.session import build_session
from sparecast.sources.csv_files import write_csv
from sparecast.streaming import jobs as streaming_jobs
from sparecast.streaming.runner import StreamOptions

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions that take ``(spark, data_dir)``, keyed by name, excluding ``read_`` helpers."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in (*modules, streaming_jobs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = _resolve_job_options(parser, args, job)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sparecast").setLevel(logging.INFO)
    try:
        result_df = job(build_session(args.master), args.data_dir, **options)
    except (FileNotFoundError, SchemaError, DataCheckError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.csv:
        write_csv(result_df, args.csv)
    else:
        result_df.show(args.rows, truncate=False)


def _resolve_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace, job: Job
) -> dict[str, object]:
    """Build the job's keyword arguments, exiting with a usage error on unsupported options."""
    job_params = list(inspect.signature(job).parameters)[2:]
    options = dict(args.set)
    for name in options.keys() - job_params:
        parser.error(f"{args.job} has no option {name}")
    if "output_dir" in job_params:
        if not args.output:
            parser.error(f"{args.job} stores tables and needs --output")
        options["output_dir"] = args.output
    elif args.output:
        parser.error(f"{args.job} stores nothing; use --csv to keep its result")
    if args.every:
        if "options" not in job_params:
            parser.error(f"{args.job} is not a streaming job")
        options["options"] = StreamOptions(interval=args.every)
    return options


def _option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, where the value is a ``yyyy-mm-dd`` date or JSON."""
    name, value = text.split("=", 1)
    return name, (
        dt.date.fromisoformat(value)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
        else json.loads(value)
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    job_list = "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="sparecast",
        epilog=f"jobs:\n{job_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", metavar="FOLDER", help="where the job stores its tables"
    )
    parser.add_argument(
        "--csv",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep a streaming job running, such as "5 minutes"',
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option, such as size=50",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    return parser
