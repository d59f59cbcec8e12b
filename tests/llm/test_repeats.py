from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, xxhash64

from tapemill.llm.arrays import to_flat_bytes
from tapemill.llm.queries import repeated_passages
from tapemill.llm.repeats import remove_duplicate_substrings
from tapemill.llm.run_length_index import RunLengthIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (id, size, removed starts, removed ends, retained bytes) per row. Rows must be in corpus order."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = list(re.finditer(b"x+", duplicate_mask))
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [s.start() for s in spans],
            [s.end() for s in spans],
            retained,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    docs_df = create_documents_df(spark, rows)
    ordered_rows = (
        docs_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        .select("doc_id", "text")
        .collect()
    )
    result = remove_duplicate_substrings(docs_df, length, **options).select(
        "doc_id", "n_bytes", "removed.start", "removed.end", "kept"
    )
    assert_rows(result, brute_force_dedup(list(map(tuple, ordered_rows)), length))


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=6))
def test_matches_each_suffix_with_its_lexicographic_predecessor(strings):
    index = RunLengthIndex(*to_flat_bytes(pa.array(strings)))
    text = [
        symbol
        for i, string in enumerate(strings)
        for symbol in (*string, i - len(strings))
    ]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    expected = {
        (
            start,
            prev_start,
            len(os.path.commonprefix([text[start:], text[prev_start:]])),
        )
        for prev_start, start in zip(suffix_array, suffix_array[1:])
        if text[start] >= 0
    }
    assert {
        match for step in index.matching_statistics() for match in zip(*step)
    } == expected


def test_duplicate_texts_add_only_terminator_runs():
    single_index, repeated_index = (
        RunLengthIndex(*to_flat_bytes(pa.array([random_text(200, 0)] * copies)))
        for copies in (1, 50)
    )
    assert repeated_index.runs == single_index.runs + 49


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    passage = random_text(60, "shared")
    rows = [
        *EDGE_CASE_DOCS,
        (10, f"<{passage}>"),
        (11, f"[{passage[:99]}]"),
        (12, f"({passage[5:105]})"),
        (13, passage[:100] + passage[150:250]),
        (14, "#" + passage[:50]),
        (15, passage[50:100] + "#"),
        (16, "a" * 100),
        (17, "b" * 101),
        (18, "é" * 20_000),
        (19, random_text(40_000, "very long")[-150:]),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize(
    ("length", "bucket_segments"), [(8, 8_192), (50, 8_192), (100, 8_192), (100, 20)]
)
def test_deduplicates_shared_fragments_with_and_without_anchor_skew(
    spark, length, bucket_segments
):
    rng = random.Random(length)
    fragments = [random_text(rng.randint(1, 14), n, "abé") for n in range(12)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for n in rng.sample(range(10_000), 150)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_segments=bucket_segments)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 100)


def test_query_matches_brute_force(spark, sample_data):
    deduped = brute_force_dedup(
        sorted(read_stored_rows(sample_data, "documents", "doc_id", "text")), 100
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(starts),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, starts, _, retained in deduped
    ]
    assert_rows(repeated_passages(spark, sample_data), expected)
