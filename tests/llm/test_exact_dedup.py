from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tapemill.llm.exact_dedup import mark_exact_duplicates
from tapemill.llm.frames import content_hash
from tapemill.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates, read_corpus
from tests.llm.corpus import EDGE_CASE_DOCS, run_corpus_sql, create_documents_df
from tests.support import assert_rows, get_physical_plan

ROWS = [
    *EDGE_CASE_DOCS,
    (8, "X"),
    (9, "x "),
    (None, "nameless"),
    (None, "nameless"),
    *((n, "hot") for n in range(100, 400)),
]


@pytest.mark.parametrize(
    ("keep", "best", "hash_of"),
    [("smallest", min, content_hash), ("largest", max, lambda text: length(text) % 2)],
)
def test_keeps_one_row_per_text_despite_hash_collisions(spark, keep, best, hash_of):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        keep_id = best((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), "mine")
            for i, doc_id in enumerate(ids)
        ]

    marked_df = mark_exact_duplicates(
        create_documents_df(spark, ROWS), keep=keep, hash_of=hash_of
    )
    assert_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept", "_salt"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, sample_data):
    result_df = exact_duplicates(spark, sample_data)
    assert_rows(result_df, run_corpus_sql(sample_data, EXACT_DUPLICATES_SQL))
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_shuffles_texts_once_when_duplicate_hashes_exceed_broadcast_limit(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr("tapemill.llm.exact_dedup.MAX_BROADCAST_HASHES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = mark_exact_duplicates(read_corpus(session, sample_data)).where("kept")
    result_df.toArrow()
    executed_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert (
        executed_plan.count("ReusedExchange") >= 3
        and executed_plan.count("Scan parquet") <= 3
    )
