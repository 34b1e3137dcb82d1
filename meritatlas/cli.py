"""Command-line interface: ``map``, ``typed-map`` and ``backup-map`` for common runs, plus one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meritatlas.catalog import JOBS
from meritatlas.functions.geocoders import BACKUP, PRIMARY, Geocoder
from meritatlas.plans import map_runs
from meritatlas.plans.caches import (
    export_cache_files,
    refresh_address_cache,
    upsert_caches,
)
from meritatlas.plans.live import fetch_pages_live, geocode_live
from meritatlas.scratch import discarding_steps
from meritatlas.session import build_session
from meritatlas.sources.web import Service
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.schools import DEFAULT_TOP_N
from meritatlas.streaming.store import Pace

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

PAGES_PER_SECOND = 5.0
GEOCODER_TIMEOUT_S = 15.0


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("meritatlas").setLevel(logging.INFO)
    with build_session(arguments.master) as spark:
        run(spark, arguments)


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command, then clean up its intermediate tables."""
    start_time = time.monotonic()
    with discarding_steps(spark):
        arguments.handle(spark, arguments)
    log.info("Done in %.1f s", time.monotonic() - start_time)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data-dir", required=True, help="folder of the input tables; only read"
    )
    common.add_argument(
        "--work-dir",
        required=True,
        help="folder for saved caches, landed replies and results",
    )
    common.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )

    parser = argparse.ArgumentParser(
        prog="meritatlas", description="Turn school statistics into ranked merit maps."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(job)
        return subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.partition("\n")[0],
            description=docstring,
        )

    command = add_command("map", map_runs.full_extraction_run)
    _add_map_arguments(command, map_runs.cache_only_run)
    _add_lookup_arguments(command, map_runs.full_extraction_run, PRIMARY)

    command = add_command("typed-map", map_runs.typed_cache_only_run)
    _add_map_arguments(command, map_runs.typed_cache_only_run)
    command.set_defaults(map_only=True)

    command = add_command("backup-map", map_runs.backup_best_schools_run)
    _add_map_arguments(command, map_runs.backup_cache_only_run, DEFAULT_TOP_N)
    _add_lookup_arguments(command, map_runs.backup_best_schools_run, BACKUP)

    for name, job in JOBS.items():
        _add_job_arguments(add_command(name, job), job)
    return parser


def _add_map_arguments(
    command: argparse.ArgumentParser, from_caches: Job, top_n: int | None = None
) -> None:
    command.add_argument(
        "--statistics",
        help="semicolon export to read in place of the school_results table",
    )
    command.add_argument(
        "--cache-dir",
        help="folder of JSON caches to load first; lookups are saved as JSON again",
    )
    top_help = f"handle only the N best schools (default: {top_n or 'all'})"
    command.add_argument("--top", type=int, default=top_n, metavar="N", help=top_help)
    command.set_defaults(handle=_draw_map, from_caches=from_caches)


def _add_lookup_arguments(
    command: argparse.ArgumentParser, with_lookups: Job, geocoder: Geocoder
) -> None:
    command.add_argument(
        "--map-only",
        action="store_true",
        help="use the caches alone and leave them unchanged",
    )
    group = command.add_argument_group(
        "live lookups", "Without these, only landed pages and replies are used."
    )
    group.add_argument("--page-url", help="URL of a school's page, with {} for its id")
    group.add_argument("--pages-per-second", type=float, default=PAGES_PER_SECOND)
    group.add_argument(
        "--geocoder-url",
        help="URL of the geocoder, with {} for the query and {key} for an API key",
    )
    group.add_argument(
        "--api-key-file", type=Path, help="local file that holds the geocoder's API key"
    )
    command.set_defaults(with_lookups=with_lookups, geocoder=geocoder)


def _add_job_arguments(command: argparse.ArgumentParser, job: Job) -> None:
    """Add command-line options for the job-specific parameters."""
    for parameter in _get_job_parameters(job):
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.name == "pace":
            command.add_argument(
                "--every",
                help='keep running, with a batch at this interval, such as "1 minute"',
            )
            command.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
        elif parameter.annotation == "bool":
            command.add_argument(option, action="store_true")
        else:
            option_type = int if parameter.annotation.startswith("int") else str
            command.add_argument(
                option,
                type=option_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    command.set_defaults(handle=_run_job, job=job)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "data_dir", "work_dir")
    ]


def _draw_map(spark: SparkSession, arguments: argparse.Namespace) -> None:
    workspace_args = (spark, arguments.data_dir, arguments.work_dir)
    job_args = (*workspace_args, arguments.statistics, arguments.top)
    if arguments.cache_dir:
        upsert_caches(*workspace_args, cache_dir=arguments.cache_dir)
    if arguments.map_only:
        arguments.from_caches(*job_args, pages=True)
        return
    if arguments.page_url:
        fetch_pages_live(
            *job_args, site=Service(arguments.page_url, arguments.pages_per_second)
        )
    if arguments.geocoder_url:
        refresh_address_cache(*job_args)
        geocode_live(
            *job_args,
            service=_build_geocoder_service(arguments),
            geocoder=arguments.geocoder,
        )
    arguments.with_lookups(*job_args, pages=True)
    if arguments.cache_dir:
        export_cache_files(*workspace_args)


def _build_geocoder_service(arguments: argparse.Namespace) -> Service:
    url = arguments.geocoder_url
    if "{key}" in url:
        if not arguments.api_key_file:
            raise SystemExit(
                "The geocoder URL has {key} in it, so --api-key-file is needed"
            )
        url = url.replace("{key}", arguments.api_key_file.read_text().strip())
    return Service(url, arguments.geocoder.requests_per_second, GEOCODER_TIMEOUT_S)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the job, write its output under ``results`` in the work directory, and show the first rows."""

    def resolve(key: str) -> object:
        return (
            Pace(arguments.files_per_batch, arguments.every)
            if key == "pace"
            else getattr(arguments, key)
        )

    options = {
        parameter.name: resolve(parameter.name)
        for parameter in _get_job_parameters(arguments.job)
    }
    result = arguments.job(spark, arguments.data_dir, arguments.work_dir, **options)
    workspace = Workspace(spark, arguments.data_dir, arguments.work_dir)
    workspace.publish_table(f"results/{arguments.job.__name__}", result).show(
        truncate=40
    )
