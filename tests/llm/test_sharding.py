from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from tapemill.llm.queries import balanced_shards
from tapemill.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


def assert_balanced(sharded_df, num_shards: int) -> None:
    rows = collect_sorted_rows(sharded_df.select("shard", "slot", "size"))
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size in rows:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    target_size = shard_sizes.total() / num_shards
    for n, cumulative_size in enumerate(
        accumulate(shard_sizes[shard] for shard in range(num_shards)), 1
    ):
        assert abs(cumulative_size - n * target_size) <= 1 + max(
            0.001 * target_size, max(size for *_, size in rows) / 2
        )


def test_splits_hot_key_across_shards(spark):
    rows = [
        (n, "the same text again" if n % 2 else random_text(4, n)) for n in range(6_000)
    ]
    sharded_df = assign_shards(create_documents_df(spark, rows), 7)
    assert_balanced(sharded_df, 7)
    assert sharded_df.filter("doc_id % 2 = 1").select("shard").distinct().count() >= 3


def test_slot_assignment_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sharded_df = assign_shards(
        create_documents_df(
            session, [(n, "hot" if n % 2 else random_text(4, n)) for n in range(6_000)]
        ),
        2,
    )
    assert_balanced(sharded_df, 2)
    assignments = collect_sorted_rows(
        sharded_df.select("text", spark_partition_id(), "slot")
    )
    hot_rows_per_partition = Counter(
        partition_id for text, partition_id, _ in assignments if text == "hot"
    )
    assert (
        hot_rows_per_partition.total() == 3_000
        and max(hot_rows_per_partition.values()) < 1_000
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_slot_to_every_edge_case_row(spark, tmp_path, shards):
    sharded_df = assign_shards(create_documents_df(spark, EDGE_CASE_DOCS), shards)
    assert_balanced(sharded_df, shards)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "size", "_key"
    )
    assert_rows(
        written_df,
        [
            (doc_id, text, len((text or "").encode()) + 1, "mine")
            for doc_id, text in EDGE_CASE_DOCS
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 8).isEmpty()


def test_query_colocates_duplicates_with_single_shuffle(spark, sample_data):
    result = balanced_shards(spark, sample_data)
    assert get_physical_plan(result).count(") Exchange") == 1
    assert_balanced(result, 8)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_stored_rows(sample_data, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows(result.drop("shard", "slot"), expected)
    assert result.select("text_crc32", "shard").distinct().count() == len(
        {text for _, text in texts}
    )
