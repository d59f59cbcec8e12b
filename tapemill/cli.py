"""Command-line interface for streaming jobs, store reports, store maintenance and predefined plans."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tapemill.feed.messages import CHANNELS
from tapemill.plans.catalog import PLANS, get_plan_summary
from tapemill.reports.desk import ReportService
from tapemill.reports.responses import handle_request
from tapemill.reports.routes import ROUTES
from tapemill.session import build_session
from tapemill.sources.tables import SCHEMAS, stream_files
from tapemill.sources.topic import stream_topic
from tapemill.store.audits import preview_rollups
from tapemill.store.market_store import MarketStore, create_symbols_df
from tapemill.store.retention import downsample_minutes_before
from tapemill.streaming.ingest import archive_topic, publish_frames
from tapemill.streaming.prices import maintain_quotes
from tapemill.streaming.rollups import run_rollups
from tapemill.streaming.runner import find_stale_progress_files

# Maps a plan parameter's type annotation to its `add_argument` keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "str | None": {},
    "int | None": {"type": int},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
}

_SHARED_OPTIONS = {
    "--topic": {
        "required": True,
        "help": "kafka://host:port/topic, a folder, or a *.jsonl dump of payloads",
    },
    "--store": {"required": True, "help": "the folder of the keyed tables"},
    "--progress": {
        "required": True,
        "help": "the folder in which this job saves how far it has come",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '10 seconds' or the like",
    },
}

_Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tapemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.local)
    try:
        return arguments.command(spark, arguments) or 0
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"tapemill: {error}", file=sys.stderr)
        return 2


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream recorded socket frames into the topic."""
    frames = stream_files(spark, arguments.frames, SCHEMAS["socket_frames"])
    publish_frames(frames, arguments.topic, arguments.progress, arguments.every)


def _stream_all(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update a store's minute, hour and quote tables in a single pass over the topic."""
    locations = (arguments.topic, arguments.store, arguments.progress)
    run_rollups(spark, *locations, arguments.every, arguments.channels, quotes=True)


def _stream_rollups(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update a store's minute and hour tables from the topic."""
    run_rollups(
        spark,
        arguments.topic,
        arguments.store,
        arguments.progress,
        arguments.every,
        arguments.channels,
    )


def _stream_quotes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update a store's quote table from the topic."""
    maintain_quotes(
        stream_topic(spark, arguments.topic),
        arguments.store,
        arguments.progress,
        arguments.every,
    )


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Archive the topic's raw records, partitioned by day and channel."""
    archive_topic(
        stream_topic(spark, arguments.topic),
        arguments.to,
        arguments.progress,
        arguments.every,
    )


def _insert_quote(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Insert a single quote manually."""
    quote = (
        arguments.symbol,
        arguments.time,
        arguments.buy_price,
        arguments.sell_price,
    )
    MarketStore(spark, arguments.store).enter_quotes([quote])


def _set_watchlist(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Set the watchlist of symbols ranked by a store's top-volume report."""
    MarketStore(spark, arguments.store).watch(
        create_symbols_df(spark, arguments.symbols)
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Print the JSON response for each request path, one per line. Exit with 1 if any status is not 200."""
    service = ReportService(
        MarketStore.open(spark, arguments.store), arguments.watch, arguments.as_of
    )
    responses = [handle_request(service, path) for path in arguments.paths]
    for response in responses:
        print(json.dumps(response.body))
    return int(any(response.status != 200 for response in responses))


def _preview(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the first rows of a store's rollup tables."""
    store = MarketStore.open(spark, arguments.store)
    preview_df = preview_rollups(
        {"minute": store.minutes.read(), "hour": store.hours.read()}, arguments.rows
    )
    preview_df.orderBy("grain", "row_no").show(2 * arguments.rows, truncate=False)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact a store and print the paths that are no longer needed. Its streaming jobs must be stopped first."""
    store = MarketStore.open(spark, arguments.store)
    if arguments.fold_before:
        downsample_minutes_before(store, arguments.fold_before)
    unused_paths = [
        path
        for progress in arguments.progress
        for path in find_stale_progress_files(spark, progress)
    ]
    for table in (store.minutes, store.hours, store.quotes):
        table.compact()
        table.purge()
        unused_paths += table.unused_paths()
    for path in unused_paths:
        print(path)


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined plan on a data directory; 'run --help' lists the available plans."""
    plan = PLANS[arguments.plan]
    result = plan(
        spark,
        arguments.data_dir,
        **{name: getattr(arguments, name) for name in _get_plan_options(plan)},
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapemill", description="Market-feed jobs and reports on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: _Command, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in shared_options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    publish = add_command("publish", _publish, "--topic", "--progress", "--every")
    publish.add_argument(
        "--frames",
        required=True,
        help="where files of frames arrive: a folder, or folder/*.jsonl",
    )

    for name, handler in (("stream", _stream_all), ("rollups", _stream_rollups)):
        job = add_command(name, handler, "--topic", "--store", "--progress", "--every")
        job.add_argument(
            "--channels",
            nargs="+",
            choices=CHANNELS,
            help="default: all but the instrument channel",
        )

    add_command("quotes", _stream_quotes, "--topic", "--store", "--progress", "--every")

    archive = add_command("archive", _archive, "--topic", "--progress", "--every")
    archive.add_argument("--to", required=True, help="the archive's folder")

    insert = add_command("enter", _insert_quote, "--store")
    insert.add_argument("symbol")
    insert.add_argument(
        "time", type=datetime.fromisoformat, help="ISO 8601; UTC unless it names a zone"
    )
    insert.add_argument("buy_price", type=float)
    insert.add_argument("sell_price", type=float)

    add_command("watch", _set_watchlist, "--store").add_argument(
        "symbols", nargs="*", metavar="SYMBOL"
    )

    query = add_command("ask", _query, "--store")
    query.add_argument(
        "paths", nargs="+", metavar="PATH", help=", ".join(ROUTES.values())
    )
    query.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO 8601; default: now"
    )
    query.add_argument(
        "--watch",
        type=lambda text: text.split(","),
        metavar="A,B",
        help="default: the store's list",
    )

    add_command("preview", _preview, "--store").add_argument(
        "--rows", type=int, default=15
    )

    compact = add_command("upkeep", _compact, "--store")
    compact.add_argument(
        "--fold-before",
        type=date.fromisoformat,
        metavar="DATE",
        help="fold older minutes into days",
    )
    compact.add_argument(
        "--progress",
        nargs="+",
        default=[],
        help="progress folders to look through as well",
    )

    plans = add_command("run", _run_plan).add_subparsers(
        dest="plan", required=True, metavar="PLAN"
    )
    for name, plan in PLANS.items():
        _add_plan_arguments(
            plans.add_parser(
                name, help=get_plan_summary(name), description=plan.__doc__
            ),
            plan,
        )
    return parser


def _add_plan_arguments(parser: argparse.ArgumentParser, plan: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of the archived tables")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as a new Parquet table"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if it is not saved",
    )
    for name, parameter in _get_plan_options(plan).items():
        option = f"--{name.replace('_', '-')}"
        kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _get_plan_options(plan: Callable) -> dict[str, inspect.Parameter]:
    """Return the plan's optional parameters that can be parsed from the command line."""
    _, _, *optional = inspect.signature(plan).parameters.values()
    return {
        parameter.name: parameter
        for parameter in optional
        if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
    }
