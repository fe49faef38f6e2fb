"""Command-line interface to list, describe and run jobs, and to show or compact their output tables."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from waybill.catalog import JOBS
from waybill.errors import ConfigError, require, require_choice
from waybill.options import bind
from waybill.session import build_session
from waybill.sinks.keyed import KeyedTable, open_table
from waybill.sources.schemas import TABLE_SCHEMAS
from waybill.sources.tables import TABLE_SETTING


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid configuration, print an error and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except ConfigError as error:
        parser.error(str(error))


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe_job(args: argparse.Namespace) -> None:
    print(inspect.getdoc(JOBS[args.job]), end="\n\n")
    for option in list(inspect.signature(JOBS[args.job]).parameters.values())[2:]:
        print(f"{option.name} = {option.default!r}")


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_kwargs = bind(
        job, dict(args.set) | ({"output_dir": args.output} if args.output else {})
    )
    for name, _ in args.table:
        require_choice("a table", name, tuple(TABLE_SCHEMAS))
    spark = build_session(
        args.master, {TABLE_SETTING.format(name): path for name, path in args.table}
    )
    _output_result(job(spark, args.source, **job_kwargs), args)


def _show_table(args: argparse.Namespace) -> None:
    _output_result(open_table(build_session(args.master), args.path).read(), args)


def _compact_table(args: argparse.Namespace) -> None:
    table = open_table(build_session(args.master), args.path)
    require(
        isinstance(table, KeyedTable), "only a table with a key has commits to fold"
    )
    table.compact()


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        df.write.parquet(args.result)
    else:
        df.show(args.rows, truncate=60)


def _parse_assignment(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waybill",
        description="Deliver, audit and monitor broker messages on Spark.",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=help_text)
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("list", _list_jobs, "list the jobs")
    describe = add_command(
        "describe", _describe_job, "show what a job does, and its options"
    )
    run = add_command("run", _run_job, "run a job")
    show = add_command("show", _show_table, "show the current rows of a written table")
    compact = add_command(
        "compact",
        _compact_table,
        "fold a keyed table's commits into one, while no job writes to it",
    )
    for subparser in (describe, run):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")
    for subparser in (show, compact):
        subparser.add_argument("path", help="the folder of the table")
    run.add_argument("source", help="the folder of the input tables")
    run.add_argument("--output", help="the folder for the job's tables and progress")
    assignment_kwargs = {"type": _parse_assignment, "action": "append", "default": []}
    run.add_argument(
        "--set", **assignment_kwargs, metavar="NAME=JSON", help="an option of the job"
    )
    run.add_argument(
        "--table",
        **assignment_kwargs,
        metavar="NAME=PATH",
        help="read an input from a table that a job wrote",
    )
    for subparser in (run, show):
        subparser.add_argument(
            "--result",
            help="write all rows to this new Parquet folder instead of showing some",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    for subparser in (run, show, compact):
        subparser.add_argument(
            "--master", help="a Spark master, if spark-submit has not chosen one"
        )
    return parser
