"""Tests for report time range boundaries, JSON responses, partition pruning and predicate pushdown."""

from __future__ import annotations

import json
import re

import pytest

from tapemill.plans import reports
from tapemill.reports.desk import ReportService
from tapemill.reports.responses import handle_request
from tapemill.store.market_store import MarketStore
from tests.support import (
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)

NOW = at(days=5)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> MarketStore:
    """Build a store where symbol A's trade counts are distinct powers of two, so a sum identifies its rows."""
    store = MarketStore(spark, str(tmp_path_factory.mktemp("store")))
    minutes = [
        ("A", at(days=5, minutes=-age), 2**index)
        for index, age in enumerate([-1, 0, 1, 25, 26, 59, 60, 7_000])
    ]
    minutes += [(symbol, NOW, 3) for symbol in "BCDE"]
    hours = [
        ("A", at(days=5, hours=-age), 2**index)
        for index, age in enumerate([0, 1, 6, 7, 12, 13, 100])
    ]
    hours += [("B", at(days=5, hours=-1), 1)]
    for table, rows in ((store.minutes, minutes), (store.hours, hours)):
        table.upsert(
            create_df(
                spark,
                "minute_writes",
                [(1, *row, row[-1] + 0.002, NOW) for row in rows],
            )
        )
    quotes = [("A", at(), 1.0, 2.0), ("A", NOW, 1.5, None), ("OLD", at(), 3.0, 4.0)]
    store.load_quote_log(
        create_df(spark, "quote_writes", [(1, *quote, NOW) for quote in quotes])
    )
    return store


def make_ranking(*volumes: tuple[str, float]) -> dict:
    entries = [
        {"cryptocurrency": symbol, "total_volume": volume} for symbol, volume in volumes
    ]
    return {f"top{rank}": entry for rank, entry in enumerate(entries, 1)}


def hour(hour_of_day: int) -> str:
    return f"Fri, 14 Mar 2025 {hour_of_day}:00:00 GMT"


@pytest.mark.parametrize("as_of", [NOW, at(59.999999, days=5)])
@pytest.mark.parametrize(
    ("symbol", "n", "total"),
    [("A", 0, 0), ("A", 25, 12), ("A", 999_999_999, 252), ("a", 25, 0)],
)
def test_trade_counts_cover_only_completed_minutes(store, as_of, symbol, n, total):
    response = handle_request(
        ReportService(store, as_of=as_of), f"/{symbol}/trades/{n}"
    )
    assert response == (200, {"symbol": symbol, "total_trades": total})


@pytest.mark.parametrize(
    ("watchlist", "n", "expected"),
    [
        (
            ["NEVER", "B", "A", "A"],
            4,
            make_ranking(("A", 62.01), ("B", 3.0), ("NEVER", 0.0)),
        ),
        (None, 99, make_ranking(("A", 62.01), ("B", 3.0), ("C", 3.0), ("D", 3.0))),
        (["E", "C"], 1, make_ranking(("C", 3.0))),
        (None, 0, {}),
    ],
)
def test_top_volume_covers_current_minute_and_previous_59(
    store, watchlist, n, expected
):
    assert handle_request(
        ReportService(store, watchlist, NOW), f"/trades/hour/{n}"
    ) == (200, expected)


def test_price_returns_latest_quote_unchanged(store):
    service = ReportService(store)
    assert handle_request(service, "/A/price") == (
        200,
        {"Cryptocurrency": "A", "Buy Price": 1.5, "Sell Price": None},
    )
    assert handle_request(service, "/OLD/price") == (
        200,
        {"Cryptocurrency": "OLD", "Buy Price": 3.0, "Sell Price": 4.0},
    )
    assert handle_request(service, "/NEVER/price") == (
        404,
        {"Message": "No information about NEVER in the database..."},
    )


@pytest.mark.parametrize("as_of", [NOW, at(-1e-6, days=5, hours=1)])
def test_hourly_reports_cover_only_completed_hours(store, as_of):
    def fetch_rows(path: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in handle_request(ReportService(store, as_of=as_of), path).body
        ]

    assert fetch_rows("/transactions/6-hours") == [
        ("A", hour(18), 4),
        ("A", hour(23), 2),
        ("B", hour(23), 1),
    ]
    assert fetch_rows("/volume/6-hours") == [
        ("A", hour(18), 4.002),
        ("A", hour(23), 2.002),
        ("B", hour(23), 1.002),
    ]
    totals = [
        (hour(12), 16, 16.002),
        (hour(17), 8, 8.002),
        (hour(18), 4, 4.002),
        (hour(23), 3, pytest.approx(3.004)),
    ]
    assert fetch_rows("/total/12-hours") == totals


@pytest.mark.parametrize(
    "path",
    ["/", "/A/price/", "/A/trades/-1", "/A/trades/1234567890", "/Total/12-hours"],
)
def test_unknown_paths_return_404(store, path):
    assert handle_request(ReportService(store), path).status == 404


def test_report_prunes_old_day_partitions(store):
    files = ReportService(store, as_of=NOW).total_12h().inputFiles()
    assert {re.search("day=([^/]+)", file).group(1) for file in files} == {
        "2025-03-14",
        "2025-03-15",
    }


def test_opening_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        MarketStore.open(spark, str(tmp_path / "elsewhere"))


def test_ranking_json_contains_top_three_per_watchlist(spark, data):
    ranks = fetch_sql_rows(
        data, f"FROM ({reports.TOP_N_VOLUME_SQL}) WHERE rank <= 3 ORDER BY ALL"
    )
    documents = collect_sorted_rows(reports.top_n_volume_json(spark, data))
    assert [document[0] for document in documents] == sorted(
        {rank[0] for rank in ranks}
    )
    for list_name, entry_count, top_symbol, body in documents:
        expected = [
            (symbol, pytest.approx(volume, abs=0.0101))
            for name, _, symbol, volume in ranks
            if name == list_name
        ]
        assert (entry_count, top_symbol, json.loads(body)) == (
            len(expected),
            expected[0][0],
            make_ranking(*expected),
        )


@pytest.mark.parametrize(
    ("report", "options", "filters"),
    [
        (
            reports.trades_last_n_minutes,
            {},
            ["EqualTo(symbol", "GreaterThanOrEqual(bucket_ts", "LessThanOrEqual("],
        ),
        (
            reports.top_n_volume,
            {},
            ["GreaterThan(bucket_ts", "LessThanOrEqual(bucket_ts"],
        ),
        (reports.total_12h, {}, ["GreaterThanOrEqual(bucket_ts", "LessThan(bucket_ts"]),
        (reports.current_price, {"symbol": "A"}, ["EqualTo(symbol,A)"]),
    ],
)
def test_filters_are_pushed_down_to_write_log_scan(
    spark, sample_data, report, options, filters
):
    pushed = " ".join(
        re.findall(
            "PushedFilters: .*",
            get_physical_plan(report(spark, sample_data, **options)),
        )
    )
    assert all(condition in pushed for condition in filters)
