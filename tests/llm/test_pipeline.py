from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tapemill.files.scratch import materialize
from tapemill.sources.tables import table_path
from tests.llm.corpus import create_documents_df, random_text

# Alphabets for two synthetic languages.
ALPHABETS = {"north": "abcdef", "south": "uvwxyz"}


def make_clean_doc(seed: int, num_words: int = 60) -> tuple:
    language = "north" if seed % 2 else "south"
    return (
        random_text(num_words, seed, ALPHABETS[language]),
        language,
        "small" if seed % 5 == 0 else "large",
    )


def test_each_stage_produces_expected_documents(spark):
    clean_docs = [
        *((n, *make_clean_doc(n)) for n in range(200)),
        (None, *make_clean_doc(200)),
        (201, make_clean_doc(201)[0], None, None),
    ]
    unknown_lang_docs = [
        (300, None, "north", "large"),
        (301, "", None, None),
        (302, "12 34", "south", "large"),
    ]
    exact_duplicates = [(7, *make_clean_doc(7)), (310, *make_clean_doc(8))]
    near_duplicates = [(320, *make_clean_doc(9, 61)), (321, *make_clean_doc(9, 62))]
    docs_df = create_documents_df(
        spark,
        clean_docs + unknown_lang_docs + exact_duplicates + near_duplicates,
        "lang",
        "source",
    )

    results = [docs_df]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    lang_filtered, exact_deduped, near_deduped, resampled = (
        Counter(row.doc_id for row in result.collect()) for result in results[1:-1]
    )
    assert lang_filtered == Counter(
        row[0] for row in clean_docs + exact_duplicates + near_duplicates
    )
    assert exact_deduped == Counter(row[0] for row in clean_docs + near_duplicates)
    assert near_deduped == Counter(row[0] for row in clean_docs)
    assert (
        all(resampled[n] >= 1 for n in range(0, 200, 5))
        and max(resampled.values()) > 1
        and set(resampled) < set(near_deduped)
    )
    assert resampled.total() == pytest.approx(len(clean_docs), abs=2)
    assert (
        Counter(row.doc_id for row in results[-1].filter("piece = 0").collect())
        == resampled
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, [], "lang", "source").write.parquet(
        table_path(tmp_path, "documents")
    )
    assert run(spark, str(tmp_path)).isEmpty()
