"""Exact token counts using a two-tier map-side lookup, without a shuffle.

The first tier is a broadcast hash table of the token counts of frequent pre-tokens. Misses are encoded through the
second tier, the per-worker cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import StructType

from tapemill.llm.arrays import (
    HASH_MULTIPLIERS,
    sliding_uint64,
    to_flat_bytes,
    lengths_to_offsets,
    slice_text_batches,
)
from tapemill.llm.frames import text_or_empty
from tapemill.llm.pretokens import Encoder, broadcast_tokenizer

_SLICE_BYTES = 2**20
_SAMPLED_TEXT_BYTES = 16_384
# A key stores the pre-token's raw bytes and length, so a hash collision can never cause a false hit.
_KEY_BYTES = 15

# For each slot, the low and high halves of its key and its token count.
_LookupTable = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    table_bits: int = 18,
    sample_docs: int = 4_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes`` and ``n_tokens``, matching the tokenizer library's count for the whole text.

    No special tokens are added. Those that appear in a text count as one token each with a ``tokenizers`` JSON file,
    and as plain text with a SentencePiece ``.model``. A null or empty text has no tokens. Ids are only passed
    through, so they may be null or duplicated.

    The lookup table has ``2 ** table_bits`` slots of 17 bytes, and is filled from a sample of about ``sample_docs``
    documents of at most 16 kB. Both settings affect only performance, never the counts.
    """
    spark = docs.sparkSession
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    frequent_pretokens = _find_frequent_pretokens(texts, tokenizer, sample_docs)
    lookup_table = spark.sparkContext.broadcast(
        _build_lookup_table(frequent_pretokens, Encoder(tokenizer), table_bits)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, (table_low, table_high, table_counts) = (
            Encoder(tokenizer),
            lookup_table.value,
        )
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pretokens, offsets = encoder.split(batch["text"])
            key_low, key_high, slots = _compute_lookup_keys(pretokens, table_bits)
            counts = table_counts[slots].astype(np.int64)
            misses = np.flatnonzero(
                (table_low[slots] != key_low) | (table_high[slots] != key_high)
            )
            counts[misses] = _count_tokens_per_pretoken(encoder, pretokens.take(misses))
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = np.diff(lengths_to_offsets(counts)[offsets])
            yield pa.record_batch(
                {"id": batch["id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    schema = (
        StructType([texts.schema["id"]]).add("n_bytes", "long").add("n_tokens", "long")
    )
    return texts.mapInArrow(count_partition_tokens, schema).withColumnRenamed(
        "id", id_col
    )


def _find_frequent_pretokens(
    texts: DataFrame, tokenizer: Broadcast, sample_docs: int
) -> pa.Array:
    """Return the pre-tokens that fit in a key and occur more than once in the sample, most frequent first."""

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 * _SLICE_BYTES):
            pretokens, _ = Encoder(tokenizer).split(batch["text"])
            counts = pretokens.filter(
                pc.less_equal(pc.binary_length(pretokens), _KEY_BYTES)
            ).value_counts()
            yield pa.record_batch(counts.flatten(), ["pretoken", "n"])

    sample = texts.select("text").sample(
        min(1.0, sample_docs / max(texts.count(), 1)), seed=0
    )
    partial_counts = sample.filter(
        octet_length("text") <= _SAMPLED_TEXT_BYTES
    ).mapInArrow(count_pretokens, "pretoken binary, n long")
    totals = partial_counts.toArrow().group_by("pretoken").aggregate([("n", "sum")])
    return (
        totals.filter(pc.field("n_sum") > 1)
        .sort_by([("n_sum", "descending")])["pretoken"]
        .combine_chunks()
    )


def _build_lookup_table(
    pretokens: pa.Array, encoder: Encoder, table_bits: int
) -> _LookupTable:
    """Build a hash table where each slot keeps the first pre-token that hashes to it, so a lookup is a single probe."""
    key_low, key_high, slots = _compute_lookup_keys(pretokens, table_bits)
    occupied_slots, first_indexes = np.unique(slots, return_index=True)
    table_low, table_high, table_counts = (
        np.zeros(1 << table_bits, dtype) for dtype in (np.uint64, np.uint64, np.uint8)
    )
    table_low[occupied_slots], table_high[occupied_slots] = (
        key_low[first_indexes],
        key_high[first_indexes],
    )
    table_counts[occupied_slots] = _count_tokens_per_pretoken(
        encoder, pretokens.take(first_indexes)
    )
    return table_low, table_high, table_counts


def _compute_lookup_keys(
    pretokens: pa.Array, table_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's key halves and slot. A pre-token that is too long never matches a stored key."""
    data, offsets = to_flat_bytes(pretokens)
    words = sliding_uint64(data)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    key_low = words[starts] & masks[np.minimum(lengths, 8)]
    key_high = words[starts + 8] & masks[np.clip(lengths - 8, 0, 7)] | lengths.astype(
        np.uint64
    ) << np.uint64(56)
    slots = (key_low * HASH_MULTIPLIERS[0] + key_high) * HASH_MULTIPLIERS[
        1
    ] >> np.uint64(64 - table_bits)
    return key_low, key_high, slots.astype(np.int64)


def _count_tokens_per_pretoken(encoder: Encoder, pretokens: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.encode(pretokens)).to_numpy() // 4
