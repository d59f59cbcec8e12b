"""End-to-end CLI tests, from frame ingestion to query responses."""

from __future__ import annotations

import json

import pytest

from tapemill.cli import main
from tapemill.plans.catalog import PLANS
from tapemill.plans.common import AS_OF
from tapemill.plans.streams import FRAMES_TO_REPORT_SQL
from tapemill.sources.tables import table_path
from tests.support import Inbox, assert_rows, at, make_topic_record, fetch_sql_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, checks its exit status and returns its stdout."""

    def run_command(*args: object, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


def test_commands_run_pipeline_end_to_end(spark, run, sample_data, tmp_path):
    topic_args = ("--topic", tmp_path / "topic")
    store_args = ("--store", tmp_path / "store")
    run(
        "publish",
        "--frames",
        table_path(sample_data, "socket_frames"),
        *topic_args,
        "--progress",
        tmp_path / "publish",
    )
    run("rollups", *topic_args, *store_args, "--progress", tmp_path / "rollups")
    run("quotes", *topic_args, *store_args, "--progress", tmp_path / "quotes")
    run(
        "archive",
        *topic_args,
        "--to",
        tmp_path / "raw",
        "--progress",
        tmp_path / "archive",
    )
    run("enter", *store_args, "NEWUSD", "2025-03-12T00:00:00Z", 1.5, 2)
    assert (
        spark.read.parquet(str(tmp_path / "raw")).count()
        == spark.read.parquet(str(topic_args[1])).count()
    )
    upkeep_output = run(
        "upkeep",
        *store_args,
        "--fold-before",
        "2025-03-11",
        "--progress",
        tmp_path / "rollups",
    )
    assert "minutes/commits" in upkeep_output
    assert not [
        *tmp_path.glob("store/minutes/layers/*/day=2025-03-10"),
        *tmp_path.glob("rollups/staged/*/*.parquet"),
    ]
    assert run("preview", *store_args, "--rows", 3).count("|minute") == 3

    output = run(
        "ask",
        *store_args,
        "--as-of",
        AS_OF,
        "/total/12-hours",
        "/NEWUSD/price",
        "/ZORVIUSD/price",
    )
    totals, manual_quote, streamed_quote = map(json.loads, output.splitlines())
    expected = fetch_sql_rows(
        sample_data,
        f"SELECT total_trades FROM ({FRAMES_TO_REPORT_SQL}) ORDER BY hour_start",
    )
    assert [(row["total_trades"],) for row in totals] == expected
    assert manual_quote == {
        "Cryptocurrency": "NEWUSD",
        "Buy Price": 1.5,
        "Sell Price": 2.0,
    }
    assert streamed_quote["Buy Price"] or streamed_quote["Sell Price"]
    assert "No information" in run("ask", *store_args, "/NEVERUSD/price", status=1)


def test_stream_command_serves_all_routes_and_default_watchlist(spark, run, tmp_path):
    topic = Inbox(spark, tmp_path / "topic", "topic_messages")
    store_args = ("--store", tmp_path / "store")
    event_ts = at(minutes=59)
    topic.add(
        [
            make_topic_record(1, ("A", event_ts, 2.0), ("B", event_ts, 9.0)),
            make_topic_record(2, ("A", event_ts, 3.0), side="Sell"),
        ]
    )
    run("watch", *store_args, "A", "QUIET")
    run(
        "stream",
        "--topic",
        topic.path,
        *store_args,
        "--progress",
        tmp_path / "progress",
    )

    paths = (
        "/A/trades/5",
        "/trades/hour/4",
        "/A/price",
        "/transactions/6-hours",
        "/volume/6-hours",
        "/total/12-hours",
    )
    output = run("ask", *store_args, "--as-of", at(minutes=61), *paths)
    trade_count, top_symbols, price, trades, volumes, totals = map(
        json.loads, output.splitlines()
    )
    assert trade_count == {"symbol": "A", "total_trades": 2}
    assert [tuple(entry.values()) for entry in top_symbols.values()] == [
        ("A", 5.0),
        ("QUIET", 0.0),
    ]
    assert price == {"Cryptocurrency": "A", "Buy Price": 2.0, "Sell Price": 3.0}
    assert [(row["symbol"], row["total_trades"]) for row in trades] == [
        ("A", 2),
        ("B", 1),
    ]
    assert [(row["symbol"], row["trades_volume"]) for row in volumes] == [
        ("A", 5.0),
        ("B", 9.0),
    ]
    assert totals == [
        {
            "hour_start": "Mon, 10 Mar 2025 00:00:00 GMT",
            "total_trades": 3,
            "trades_volume": 14.0,
        }
    ]


def test_plan_accepts_parameters_as_cli_options(spark, run, sample_data, tmp_path):
    options = ("--symbol", "KELMAUSD", "--n", 0, "--as-of", "2025-03-11T10:00")
    assert "|KELMAUSD|0 " in run("run", "trades_last_n_minutes", sample_data, *options)
    run(
        "run",
        "trades_last_n_minutes_all",
        sample_data,
        "--lengths",
        5,
        7,
        "--save",
        tmp_path / "saved",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "saved")).select("n_minutes").distinct(),
        [(5,), (7,)],
    )


def test_missing_store_prints_one_line_error(spark, capsys, tmp_path):
    assert main(["preview", "--store", str(tmp_path)]) == 2
    assert capsys.readouterr().err == f"tapemill: there is no store at {tmp_path}\n"


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(PLANS) <= set(capsys.readouterr().out.split())
