"""Command-line interface: run a job, read its result, run a query, or list jobs and queries."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.errors import JobFailedError, SettingsError
from logweir.launch import JOBS, STREAMING_JOBS, build_job, launch
from logweir.plans.catalog import QUERIES
from logweir.session import build_session
from logweir.settings import Settings, parse_properties
from logweir.streaming.fanout_job import FanOutJob

log = logging.getLogger(__name__)

JOB_FAILED = 1
BAD_SETTINGS = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingsError as error:
        print(f"logweir: {error}", file=sys.stderr)
        return BAD_SETTINGS
    except JobFailedError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return JOB_FAILED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument(
        "--properties", metavar="FILE", help="a file of NAME=VALUE settings"
    )
    settings.add_argument(
        "-D",
        dest="overrides",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting, which wins over the file and over system properties",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result"
    )

    parser = argparse.ArgumentParser(
        "logweir", description="Consume, deliver and audit topics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = commands.add_parser("run", parents=[settings], help="run a job")
    run_parser.set_defaults(command=_run_command)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--once", action="store_true", help="end when the job has caught up"
    )

    result_parser = commands.add_parser(
        "result",
        parents=[settings, output],
        help="show what a streaming job has written so far",
    )
    result_parser.set_defaults(command=_result_command)
    jobs_with_result = [name for name in STREAMING_JOBS if name != FanOutJob.name]
    result_parser.add_argument("job", choices=jobs_with_result, metavar="JOB")

    query_parser = commands.add_parser(
        "query", parents=[output], help="run a named query"
    )
    query_parser.set_defaults(command=_query_command)
    query_parser.add_argument("name", choices=QUERIES, metavar="QUERY")
    query_parser.add_argument(
        "data_dir", metavar="TABLES", help="the folder with the Parquet tables"
    )

    commands.add_parser("list", help="list the jobs and queries").set_defaults(
        command=_list_command
    )
    return parser


def _run_command(options: argparse.Namespace) -> None:
    spark = build_session(options.job)
    launch(options.job, spark, _load_settings(spark, options), follow=not options.once)


def _result_command(options: argparse.Namespace) -> None:
    spark = build_session(options.job)
    _write_or_show(
        build_job(options.job, spark, _load_settings(spark, options)).result(),
        options.output,
    )


def _query_command(options: argparse.Namespace) -> None:
    spark = build_session(options.name)
    _write_or_show(QUERIES[options.name].run(spark, options.data_dir), options.output)


def _list_command(options: argparse.Namespace) -> None:
    for title, entries in (("Jobs", JOBS), ("Queries", QUERIES)):
        width = max(map(len, entries))
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:{width}}  {entry.purpose.replace('``', '')}")


def _load_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    return Settings.load(spark, options.properties, parse_properties(options.overrides))


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)
