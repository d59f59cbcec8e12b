from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapemill.llm.mixing import SourceSizes, mix_sources, word_count
from tapemill.llm.queries import temperature_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows, collect_sorted_rows

SOURCES = ["web"] * 12 + ["books"] * 5 + ["code"] * 2 + [None]
ROWS = [(n, random_text(1 + n % 9, n), SOURCES[n % 20]) for n in range(4_000)]


def test_exponent_meets_target_entropy_subject_to_repetition_limit():
    sizes = SourceSizes({900: 1, 100: 1})
    three_to_one_entropy = -0.75 * math.log2(0.75) - 0.25 * math.log2(0.25)
    assert sizes.exponent_for(three_to_one_entropy, 10, 1_000) == pytest.approx(0.5)
    assert sizes.exponent_for(1, 2.5, 1_000) == pytest.approx(0.5)
    assert sizes.exponent_for(0, 10, 1_000) == pytest.approx(1)
    assert sizes.exponent_for(5, 10, 1_000) == pytest.approx(0)
    with pytest.raises(ValueError, match="cannot be drawn"):
        sizes.exponent_for(1, 2, 2_001)


def test_each_source_fills_its_token_budget_epoch_by_epoch(spark):
    mixed_df = mix_sources(
        create_documents_df(spark, ROWS, "source"),
        word_count(),
        target_entropy=1.9,
        budget=24_000,
    )
    samples = mixed_df.select(
        "doc_id",
        "source",
        word_count().alias("n"),
        "epoch",
        "weight",
        "position",
        "_block",
    ).collect()
    weights = {row.source: row.weight for row in samples}
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.9)
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples) and {
        row[-1] for row in samples
    } == {"mine"}

    sample_counts = Counter(row.doc_id for row in samples)
    for source, weight in weights.items():
        source_samples = [row for row in samples if row.source == source]
        assert sum(row.n for row in source_samples) == pytest.approx(
            weight * 24_000, abs=9
        )
        assert sum(
            row.n for row in source_samples if row.position < 0.5
        ) == pytest.approx(weight * 12_000, rel=0.1)
        counts = [
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = create_documents_df(spark, ROWS, "source")
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            mix_sources(df, word_count(), seed=seed).select("doc_id", "epoch")
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_keeps_single_source_edge_case_docs_and_drops_zero_token_source(spark):
    rows = [*((*row, None) for row in EDGE_CASE_DOCS), (20, None, "silent")]
    mixed_df = mix_sources(create_documents_df(spark, rows, "source"), word_count())
    assert_rows(
        mixed_df.select("doc_id", "text", "epoch", "weight"),
        [(*row, 0, 1.0) for row in EDGE_CASE_DOCS],
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(
        create_documents_df(spark, [], "source"), word_count(), budget=100
    ).isEmpty()


def test_query_token_total_matches_corpus_word_count(spark, sample_data):
    total_words = sum(
        len(text.encode().split())
        for (text,) in read_stored_rows(sample_data, "documents", "text")
    )
    assert temperature_mix(spark, sample_data).agg(F.sum("n_tokens")).first()[
        0
    ] == pytest.approx(total_words, rel=0.02)
