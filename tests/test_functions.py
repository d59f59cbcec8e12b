"""Tests for UTC time arithmetic and strict JSON parsing. The malformed inputs are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from random import Random

from pyspark.sql.functions import col

from tapemill.functions.json import (
    is_json_object,
    is_json_value,
    parse_iso_timestamp,
    parse_object,
)
from tapemill.functions.time import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    floor_datetime,
    floor_timestamp,
    utc_date,
    utc_moment,
)
from tests.odd_market import EDGE_CASE_BODIES
from tests.support import UNDECODABLE, assert_rows, at, parse_strict_json, create_df


def generate_mutated_json(count: int) -> set[str]:
    """Return random single-character edits (delete, insert, replace) and all prefixes of a valid JSON document."""
    valid_json = '{"a": "x\\n", "b": [1, -2.5e3, null, {"c": true}], "d": {}}'
    rng = Random(0)
    positions = (rng.randrange(len(valid_json)) for _ in range(count))
    mutations = {
        valid_json[:pos]
        + rng.choice(["", *"{}[]\",:\\'0e "])
        + valid_json[pos + rng.randrange(2) :]
        for pos in positions
    }
    return mutations | {valid_json[:length] for length in range(len(valid_json) + 1)}


def test_timestamps_are_floored_in_utc_including_before_epoch(spark):
    timestamps = [
        at(),
        at(-1e-6),
        at(59.999999, hours=23, minutes=59),
        EPOCH - timedelta(seconds=1),
    ]
    periods = (MINUTE, HOUR, DAY)
    df = create_df(spark, "ts timestamp", [(timestamp,) for timestamp in timestamps])
    expected = [
        (
            ts.replace(second=0),
            ts.replace(minute=0, second=0),
            ts.replace(hour=0, minute=0, second=0),
            ts.date(),
        )
        for ts in (timestamp.replace(microsecond=0) for timestamp in timestamps)
    ]
    assert_rows(
        df.select(
            *(floor_timestamp("ts", period) for period in periods), utc_date("ts")
        ),
        expected,
    )
    assert [floor_datetime(timestamp, HOUR) for timestamp in timestamps] == [
        row[1] for row in expected
    ]


def test_naive_datetime_is_treated_as_utc():
    assert utc_moment(datetime(2025, 3, 10)) == at()
    assert utc_moment(
        datetime(2025, 3, 9, 23, tzinfo=timezone(timedelta(hours=-1)))
    ).date() == date(2025, 3, 10)


def test_json_validation_matches_strict_parser(spark):
    texts = {
        *EDGE_CASE_BODIES,
        *generate_mutated_json(1_500),
        "NaN",
        "1 2",
        "1,2",
        "1]",
        "[1",
        " ",
        "01",
        '"\t"',
        "{},{}",
        "{}]",
    }
    text = col("text")
    result_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        text,
        is_json_value(text),
        is_json_object(text),
        parse_object(text, "a string").isNotNull(),
    )
    parsed_values = {text: parse_strict_json(text) for text in texts}
    expected = [
        (text, value is not UNDECODABLE, *[isinstance(value, dict)] * 2)
        for text, value in parsed_values.items()
    ]
    assert_rows(result_df, expected)


def test_parse_iso_timestamp_requires_date_and_time(spark):
    cases = {
        "2025-03-10T01:02:03.456Z": at(3.456, hours=1, minutes=2),
        "2025-03-10T05:30:00.000001+05:30": at(1e-6),
        "2025-03-09T16:00:00.000-08:00": at(),
        "2025-03-10 00:00:07": at(7),
        "2025-03-10": None,
        "2025": None,
        "10:15:00": None,
        "2025-02-30T00:00:00.000Z": None,
        "2025-03-10T25:00:00.000Z": None,
        "1741564800": None,
        "now": None,
        None: None,
    }
    df = create_df(spark, "text string", [(text,) for text in cases])
    assert_rows(df.select("text", parse_iso_timestamp(col("text"))), cases.items())
