"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import contextlib
import io
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapemill.sources.tables import SCHEMAS, stream_files, table_path

START = datetime(2025, 3, 10, tzinfo=timezone.utc)
UNDECODABLE = object()


def at(
    seconds: float = 0, *, minutes: float = 0, hours: float = 0, days: float = 0
) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, minutes=minutes, hours=hours, days=days)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of an archived table."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_data(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all tables to ``data_dir`` as Parquet; any missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            table_path(data_dir, table),
        )
    return str(data_dir)


class Inbox:
    """A streaming source directory that tests populate one file at a time and read through ``stream``."""

    def __init__(self, spark: SparkSession, source_dir: Path, table: str):
        source_dir.mkdir(parents=True)
        self.path = str(source_dir)
        self._spark = spark
        self._table = table
        self._files = 0

    @property
    def stream(self) -> DataFrame:
        return stream_files(self._spark, self.path, SCHEMAS[self._table])

    def add(self, rows: Iterable[Sequence]) -> DataFrame:
        """Atomically write ``rows`` as a single file and return the stream."""
        self._files += 1
        temp_file = Path(self.path, "_draft")
        pq.write_table(create_arrow_table(self._table, rows), temp_file)
        temp_file.rename(temp_file.with_name(f"{self._files}.parquet"))
        return self.stream


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def crash(*_: object, **__: object) -> None:
    raise SimulatedCrash


def make_tick(
    tick_id: int, event_ts: datetime | None, price: float | None = 1.0, **overrides
) -> tuple:
    """Build a trade tick row. Defaults to a buy of one contract of symbol A, received at its event time."""
    row = {
        "trade_id": tick_id,
        "symbol": "A",
        "side": "Buy",
        "size": 1,
        "price": price,
        "event_ts": event_ts,
    }
    return tick_id, *{**row, "received_at": event_ts, **overrides}.values()


def make_topic_record(
    msg_id: int, *trades: tuple, channel: str = "trade", side: str = "Buy"
) -> tuple:
    """Build a topic record that inserts one contract per (symbol, timestamp, price) tuple in ``trades``."""
    elements = [
        {
            "symbol": symbol,
            "side": side,
            "size": 1,
            "price": price,
            "timestamp": event_ts.isoformat(),
        }
        for symbol, event_ts, price in trades
    ]
    payload = json.dumps(
        {"tag": "a", "data": {"table": channel, "action": "insert", "data": elements}}
    )
    return msg_id, 0, msg_id, START, payload.encode()


def parse_strict_json(text: str | None) -> object:
    """Parse strict JSON (no NaN or Infinity), returning `UNDECODABLE` for invalid input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return UNDECODABLE


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written. ``df`` must already have been collected."""

    def count_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_subtree(df._jdf.queryExecution().executedPlan())


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns)),
        key=_sort_key,
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder the rows."""
    exact = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    floats = [
        (
            (1, value)
            if isinstance(value, float) and value == value
            else (0, value is None)
        )
        for value in row
    ]
    return exact, floats


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], abs_tol: float = 1e-12
) -> None:
    """Assert that the rows match ``expected`` in any order, comparing floats to nine significant digits."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, abs_tol) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(a, b, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(statement))


def fetch_sql_rows(
    data_dir: str, statement: str, **extra_dfs: DataFrame
) -> list[tuple]:
    """Run a DuckDB statement and return its rows in query order. ``extra_dfs`` are registered as named views."""
    table = run_sql(
        data_dir, statement, **{name: df.toArrow() for name, df in extra_dfs.items()}
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement: str, abs_tol: float = 1e-12
) -> None:
    """Assert that ``result`` matches the column names, types and rows returned by a DuckDB statement."""
    actual, expected = _to_arrow(result), run_sql(data_dir, statement)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_cols)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_cols:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=abs_tol, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
