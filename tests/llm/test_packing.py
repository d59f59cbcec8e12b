from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tapemill.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tapemill.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_sequences,
)
from tapemill.llm.pretokens import resolve_tokenizer_path
from tapemill.llm.queries import PACKING_TOKENIZER, packed_sequences
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, read_stored_rows
from tests.llm.test_token_counts import TRICKY_DOCS
from tests.support import assert_rows, create_df, collect_sorted_rows


def expected_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def count_sequence_tokens(packed_df, capacity: int) -> Counter:
    """Count the tokens per sequence, asserting that each sequence is contiguous and within capacity."""
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return token_counts


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300, 10**10]), min_size=1, max_size=24))
def test_plan_assigns_each_chunk_exactly_once(counts):
    assigned_counts = [0] * len(counts)
    for lengths, repeats in plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and sum(lengths) <= len(counts)
        for length in lengths:
            assigned_counts[length - 1] += repeats
    assert assigned_counts == counts


def test_fitted_repeat_counts_satisfy_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 10**6, 64))
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    matrix = np.array([np.bincount(pattern, minlength=65)[1:] for pattern in patterns])
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.25
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([51, 26, 23] * 2_000 + [27, 36, 37] * 1_000, minlength=101)
    assert (
        sum(count for _, count in plan_sequences(histogram))
        == 3_000
        < sum(n for _, n in pack_best_fit_decreasing(histogram))
    )


def test_packed_sequences_preserve_all_token_ids(spark):
    rows = [*EDGE_CASE_DOCS, (8, " a" * 63), (9, " a" * 64), *TRICKY_DOCS[:1_000]]
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        64,
        2,
    )
    packed_df = pack_chunks(
        chunks_df.withColumns(
            {name: lit("mine") for name in ("offset", "_rank", "odd.name")}
        ),
        64,
    )
    assert_rows(packed_df.select(chunks_df.columns), expected_chunks(rows, 64))
    count_sequence_tokens(packed_df, 64)
    sequences = {
        sequence_id: ids
        for sequence_id, ids, _ in collect_sorted_rows(assemble_sequences(packed_df))
    }
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(
            create_df(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 8), (2, 0, length)],
            ),
            8,
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_chunks(
        tokenize_and_chunk(
            create_documents_df(spark, []),
            resolve_tokenizer_path(PACKING_TOKENIZER),
            64,
            2,
        ),
        64,
    ).isEmpty()


def test_query_packs_at_least_as_tightly_as_best_fit(spark, sample_data):
    result = packed_sequences(spark, sample_data)
    chunks = expected_chunks(
        read_stored_rows(sample_data, "documents", "doc_id", "text"), 1024
    )
    assert_rows(
        result.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks],
    )
    remaining_capacities = []
    for length in sorted((chunk[3] for chunk in chunks), reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=1024,
        )
        if remaining < 1024:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    assert len(count_sequence_tokens(result, 1024)) <= len(remaining_capacities)
