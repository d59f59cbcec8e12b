from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapemill.llm.pretokens import broadcast_tokenizer, resolve_tokenizer_path
from tapemill.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from tapemill.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, read_stored_rows
from tests.support import assert_rows, get_physical_plan

# Synthetic fragments that tokenize differently if the text is naively split at their boundaries.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0    　,.;:!?'|<>-7́ΣİÉßǅ数🙂",
    *(
        "  ",
        " the",
        "The",
        "'s",
        "'ll",
        "2024",
        "<|endoftext|>",
        "<|startoftext|>",
        "a" * 15,
        "b" * 16,
        "...",
    ),
]
TRICKY_DOCS = [
    (n, "".join(random.Random(n).choices(FRAGMENTS, k=n % 40)))
    for n in range(100, 4_000)
]


def expected_token_counts(path: str, rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, _), text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize(
    ("name", "table_bits"), [(COUNTING_TOKENIZER, 18), (PACKING_TOKENIZER, 4)]
)
def test_counts_match_full_text_tokenization(spark, name, table_bits):
    path = resolve_tokenizer_path(name)
    rows = EDGE_CASE_DOCS + TRICKY_DOCS
    assert broadcast_tokenizer(spark, path).value["cuts"]
    assert_rows(
        count_tokens(create_documents_df(spark, rows), path, table_bits=table_bits),
        expected_token_counts(path, rows),
    )


def test_unrecognized_tokenizer_falls_back_to_full_text(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    rows = EDGE_CASE_DOCS + TRICKY_DOCS[:200]
    path.write_text(json.dumps(config))
    assert_rows(
        count_tokens(create_documents_df(spark, rows), str(path)),
        expected_token_counts(str(path), rows),
    )


def test_counts_match_sentencepiece_library(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rows = EDGE_CASE_DOCS + TRICKY_DOCS[:500]
    encode = SentencePieceProcessor(model_file=path).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(create_documents_df(spark, rows), path), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows(
        count_tokens(
            create_documents_df(spark, rows), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ),
        [(1, 0, 0)] * len(rows),
    )


def test_query_flags_long_documents_without_shuffle(spark, sample_data):
    result = token_counts(spark, sample_data)
    counts = expected_token_counts(
        resolve_tokenizer_path(COUNTING_TOKENIZER),
        read_stored_rows(sample_data, "documents", "doc_id", "text"),
    )
    assert_rows(result, [(*row, row[2] > 2048) for row in counts])
    assert "Exchange" not in get_physical_plan(result)
