"""Command-line interface: one subcommand per job, plus `query NAME` for the built-in queries."""

import argparse
import inspect
import re
import signal
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from threading import Event
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanewatch import commands
from lanewatch.functions.times import resolve_as_of
from lanewatch.plans.scratch import temporary_scratch
from lanewatch.queries.catalog import get_all_queries, get_public_functions
from lanewatch.session import create_cluster_session, create_local_session
from lanewatch.streaming.runner import DRAIN, run_until

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `5s`, `15m`, `1.5h` or `7d`."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 5s, 15m, 1.5h or 7d"
        )
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def moment(text: str) -> datetime:
    """Parse `now` or an ISO-8601 timestamp, assuming UTC if no time zone is given."""
    return resolve_as_of(None if text == "now" else datetime.fromisoformat(text))


def _add_subcommand(subparsers, name: str, function: Callable) -> None:
    """Register `function` as a subcommand, with an option for each parameter after `spark`."""
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    signature = inspect.signature(function)
    for parameter in list(signature.parameters.values())[1:]:
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        required = parameter.default is parameter.empty
        option = f"--{parameter.name.replace('_', '-')}"
        if param_type is bool:
            parser.add_argument(option, action="store_true")
            continue
        parser.add_argument(
            option,
            type={timedelta: duration, datetime: moment}.get(param_type, param_type),
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )
    if signature.return_annotation is StreamingQuery:
        parser.add_argument(
            "--once", action="store_true", help="process what has arrived, then stop"
        )
    elif signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing the first",
        )
    parser.set_defaults(function=function)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lanewatch", description="Shipment telemetry analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    job_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in get_public_functions(commands).items():
        _add_subcommand(job_parsers, name.replace("_", "-"), function)
    query_parsers = job_parsers.add_parser(
        "query", help="Run a query over a folder of tables."
    ).add_subparsers(required=True, metavar="NAME")
    for name, function in get_all_queries().items():
        _add_subcommand(query_parsers, name, function)
    return parser


def _register_stop_signals() -> Event:
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command."""
    signature = inspect.signature(args.function)
    options = {
        name: value
        for name, value in vars(args).items()
        if name in signature.parameters
    }
    run_command = partial(args.function, spark, **options)
    if signature.return_annotation is None:
        run_command()
    elif signature.return_annotation is DataFrame:
        if args.output:
            run_command().write.parquet(args.output)
        else:
            run_command().show(100, truncate=False)
    elif args.once:
        run_command(every=DRAIN).awaitTermination()
    else:
        run_until(_register_stop_signals(), run_command, args.every)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = (
        create_local_session(args.local)
        if args.local
        else create_cluster_session(args.function.__name__)
    )
    with temporary_scratch():
        run(spark, args)
