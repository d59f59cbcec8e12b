"""Tests for keyed table upserts, idempotent and failed writes, compaction, and job scratch space."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tapemill.files.journal import Journal
from tapemill.files.location import Location
from tapemill.files.parquet import write_table
from tapemill.files.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tapemill.operators.keyed import sum_columns
from tapemill.store import keyed_table
from tapemill.store.keyed_table import KeyedTable, IdempotencyToken, TableSpec
from tests.support import (
    SimulatedCrash,
    assert_rows,
    at,
    crash,
    create_df,
    get_physical_plan,
)

COUNTS = TableSpec(
    "counts",
    "symbol string, ts timestamp, n bigint",
    ("symbol", "ts"),
    (sum_columns("n"),),
    dated_by="ts",
)
MONDAY, TUESDAY = at(hours=23), at(days=1)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), COUNTS)


@pytest.fixture
def ones(spark):
    """Return a function that builds a DataFrame with a count of 1 for symbol A at each given timestamp."""
    return lambda *timestamps: create_df(
        spark, COUNTS.schema, [("A", ts, 1) for ts in timestamps]
    )


def test_upsert_merges_by_key_without_rewriting_other_partitions(
    spark, tmp_path, table, ones
):
    assert table.read().dtypes == ones().dtypes
    table.upsert(ones(MONDAY, MONDAY, TUESDAY))
    monday_files = table.read(["2025-03-10"]).inputFiles()
    table.upsert(ones(TUESDAY))

    reopened = KeyedTable(spark, str(tmp_path), COUNTS)
    assert_rows(reopened.read(), [("A", MONDAY, 2), ("A", TUESDAY, 2)])
    assert reopened.read(["2025-03-10"]).inputFiles() == monday_files
    assert reopened.days(first=date(2025, 3, 11)) == ["2025-03-11"]


def test_rejects_mismatched_table_spec(spark, tmp_path, table):
    with pytest.raises(ValueError, match="not the declared table"):
        KeyedTable(spark, str(tmp_path), replace(COUNTS, key=("symbol",)))


def test_write_with_duplicate_or_stale_idempotency_token_is_noop(table, ones):
    for token in (
        IdempotencyToken("a", 1),
        IdempotencyToken("a", 1),
        IdempotencyToken("a", 0),
        IdempotencyToken("b", 1),
    ):
        table.upsert(ones(MONDAY), token)
    table.replace(None, None, IdempotencyToken("b", 1))
    assert_rows(table.read(), [("A", MONDAY, 2)])


def test_crash_before_commit_leaves_table_unchanged(table, ones, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "publish", crash)
        table.upsert(ones(MONDAY), IdempotencyToken("load"))
    assert table.is_empty()
    table.upsert(ones(MONDAY), IdempotencyToken("load"))
    assert_rows(table.read(), [("A", MONDAY, 1)])
    assert sum("/layers/" in path for path in table.unused_paths()) == 1


def test_task_retries_do_not_write_duplicates(table, ones):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    table.upsert(
        ones(MONDAY, MONDAY, TUESDAY)
        .coalesce(1)
        .mapInArrow(fail_first_attempt, COUNTS.schema)
    )
    assert_rows(table.read(), [("A", MONDAY, 2), ("A", TUESDAY, 1)])


def test_compaction_keeps_one_row_per_key_and_preserves_snapshots(table, ones):
    table.upsert(ones(MONDAY, TUESDAY))
    snapshot_df = table.read()
    table.upsert(ones(TUESDAY))
    table.compact()
    assert_rows(table.read_unmerged(), [("A", MONDAY, 1), ("A", TUESDAY, 2)])
    assert "Exchange" not in get_physical_plan(table.read())
    assert_rows(snapshot_df, [("A", MONDAY, 1), ("A", TUESDAY, 1)])
    assert [Path(path).name for path in table.unused_paths() if "/layers/" in path] == [
        "day=2025-03-11"
    ] * 2


def test_purge_removes_only_unused_layers_from_current_run(table, ones, tmp_path):
    table.upsert(ones(MONDAY, TUESDAY))
    table.replace(["2025-03-10"], ones(at()))
    other_run_path = tmp_path / "counts/layers/foreign/day=2025-03-10"
    other_run_path.mkdir(parents=True)
    table.purge()
    assert [path for path in table.unused_paths() if "/layers/" in path] == [
        str(other_run_path)
    ]
    assert_rows(table.read(), [("A", at(), 1), ("A", TUESDAY, 1)])


def test_tiered_compaction_merges_layers(table, ones, monkeypatch):
    monkeypatch.setattr(keyed_table, "LAYERS_PER_TIER", 2)
    for _ in range(5):
        table.upsert(ones(MONDAY))
    assert_rows(table.read_unmerged().select("n"), [(4,), (1,)])


def test_replace_overwrites_entire_day_partition(table, ones):
    table.upsert(ones(MONDAY, TUESDAY))
    table.replace(["2025-03-10"], ones(at()))
    assert_rows(table.read(), [("A", at(), 1), ("A", TUESDAY, 1)])


def test_journal_returns_latest_entry_and_rejects_overwrites(spark, tmp_path):
    journal_dir = Location(spark, str(tmp_path))
    writer = Journal(journal_dir)
    reader = Journal(journal_dir)
    assert reader.latest() is None
    for version in range(1, 20):
        writer.publish(version, {"number": version})
        assert Journal(journal_dir).latest() == reader.latest() == {"number": version}
    with pytest.raises(FileExistsError):
        reader.publish(19, {})


def test_materialize_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark, ones):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        df = materialize(ones(MONDAY))
        assert all(path.startswith(checkpoint_dir.as_uri()) for path in df.inputFiles())
        assert df.count() == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_write_table_does_not_overwrite_existing_table(tmp_path, ones):
    write_table(ones(MONDAY), str(tmp_path / "table"))
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_table(ones(), str(tmp_path / "table"))
