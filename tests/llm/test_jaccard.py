from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapemill.llm.count_tree import (
    CountVectorRTree,
    build_count_vectors,
    merge_similar_labels,
)
from tapemill.llm.jaccard import drop_near_duplicates, find_similarity_components
from tapemill.llm.queries import JACCARD_COMPONENTS_SQL, jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    run_corpus_sql,
    create_documents_df,
    random_text,
    random_words,
)
from tests.support import assert_rows


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(sets: list[set], threshold: Fraction) -> list[int]:
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and labels[i] != labels[j]
            and overlap >= threshold * (len(left) + len(right) - overlap)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_near_duplicates(
    seed: str, num_variants: int, num_words: int, max_edits: int
) -> list[str]:
    """Generate variants of one text, each with up to ``max_edits`` words replaced."""
    rng, texts = random.Random(seed), []
    for _ in range(num_variants):
        variant = random_words(num_words, seed)
        for index in rng.sample(range(num_words), rng.randint(0, max_edits)):
            variant[index] = rng.choice("UVWXYZ")
        texts.append(" ".join(variant))
    return texts


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=60),
    st.integers(1, 10),
)
def test_merge_similar_labels_matches_brute_force(sets, threshold_tenths):
    sets, threshold, indices = (
        sorted(sets, key=len),
        Fraction(threshold_tenths, 10),
        np.arange(len(sets)),
    )
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    sizes = np.array([len(token_set) for token_set in sets])
    assert merge_similar_labels(
        tokens, sizes, indices, indices, threshold
    ).tolist() == brute_force_components(sets, threshold)


def test_rtree_search_prunes_dissimilar_sets():
    sets = np.random.default_rng(0).integers(0, 2**62, (600, 100))
    sets[-1, :95] = sets[300, :95]
    tree = CountVectorRTree(
        build_count_vectors(sets.ravel(), np.full(600, 100)), Fraction(4, 5)
    )
    assert tree.search(599, np.ones(600, bool)).tolist() == [300]


@pytest.mark.parametrize(
    ("size", "threshold", "tile"),
    [(4, "0.85", 10**6), (5, "0.8", 6_000), (1, "0.5", 3_000)],
)
def test_components_match_brute_force(spark, size, threshold, tile):
    chain_words = random_words(260, "chain")
    texts = [
        *make_near_duplicates("crowd", 120, 100, 4),
        *make_near_duplicates("short", 30, 9, 1),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 160, 5)),
        *(
            f"{random_text(90, 'boilerplate')} {random_text(n % 20, n)}"
            for n in range(80)
        ),
        *(random_text(num_words, "threshold") for num_words in (20, 23)),
        *(random_text(num_words, "just below") for num_words in (87, 103)),
        *(
            "Two words",
            "two\x0bWORDS ",
            "two\xa0words",
            "ÉA",
            "éa",
            "",
            "two words two words two",
        ),
    ]
    rows = EDGE_CASE_DOCS + list(
        zip(random.Random(0).sample(range(100, 10_000), len(texts)), texts)
    )
    shingle_sets = [shingles(text, size) for _, text in rows]
    labels = brute_force_components(shingle_sets, Fraction(threshold))
    component_ids = {
        label: min(
            (
                doc_id
                for (doc_id, _), doc_label in zip(rows, labels)
                if doc_label == label and doc_id is not None
            ),
            default=None,
        )
        for label in labels
    }

    docs_df = create_documents_df(spark, rows)
    result_df = find_similarity_components(
        docs_df, shingle_words=size, threshold=float(threshold), tile_shingles=tile
    )
    expected = [
        (doc_id, len(shingle_set), component_ids[label])
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]
    assert_rows(result_df.select("doc_id", "n_shingles", "component_id"), expected)
    assert_rows(
        result_df.filter("leads").select("doc_id"),
        [(component_id,) for component_id in component_ids.values()],
    )


def test_keeps_one_complete_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [*EDGE_CASE_DOCS, (9, random_text(61, "twice"))])
    )
    expected = [
        (*row, "mine")
        for row in dict.fromkeys(EDGE_CASE_DOCS)
        if row != (None, random_text(60, "twice"))
    ]
    assert_rows(deduplicated_df.select("doc_id", "text", "_copy"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    assert_rows(
        jaccard_components(spark, sample_data),
        run_corpus_sql(sample_data, JACCARD_COMPONENTS_SQL),
    )
