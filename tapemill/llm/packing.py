"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Spark builds a histogram of chunk lengths, `packing_plan` converts it into packing patterns, and each chunk is assigned
a slot by its rank among chunks of the same length. The packing is global, but each task only sees its own partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tapemill.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    expand_ranges,
    slice_text_batches,
)
from tapemill.llm.frames import (
    column_named,
    get_unused_column_names,
    row_hash,
    compute_salt,
    materialize_and_release_shuffles,
    text_or_empty,
)
from tapemill.llm.packing_plan import PatternCount, plan_sequences
from tapemill.llm.pretokens import Encoder, broadcast_tokenizer

_SLICE_BYTES = 2 * 2**20
_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"
_SLOT_FIELDS = (
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns the id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values as binary). Only a document's first chunk may be shorter than ``capacity``. A null or
    empty text yields one chunk containing ``eos_id``. Rows are chunked independently, even with null or duplicate ids.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pretokens, offsets = encoder.split(batch["text"])
            data, byte_offsets = to_flat_bytes(encoder.encode(pretokens))
            doc_offsets = byte_offsets[offsets] // 4
            token_ids = np.insert(data.view("<u4"), doc_offsets[1:], eos_id)
            doc_lengths = np.diff(doc_offsets) + 1

            counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            chunk_idx = expand_ranges(np.zeros_like(counts), counts)
            end = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - chunk_idx) * capacity
            length = np.minimum(end, capacity)
            columns = {
                "piece": chunk_idx.astype(np.int32),
                "start": end - length,
                "length": length,
            }
            columns["ids"] = to_binary_array(token_ids, lengths_to_offsets(length))
            yield pa.record_batch({"id": batch["id"].take(doc_idx), **columns})

    schema = StructType([texts.schema["id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    return texts.mapInArrow(chunk_partition, schema).withColumnRenamed("id", id_col)


def pack_chunks(
    chunks: DataFrame, capacity: int, *, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    The ``length`` column must be between 1 and ``capacity``; any other value, including null, raises `ValueError`.
    Chunks of equal length are assigned in a deterministic order derived from ``key``. Duplicate rows each get their
    own slot. The broadcast plan has a few rows per possible length, regardless of the number of chunks.
    """
    salt_col, count_col, rank_col, slot_col = get_unused_column_names(
        chunks, "salt", "number", "rank", "slot"
    )
    salted_df = materialize_and_release_shuffles(chunks).withColumn(
        salt_col, compute_salt(chunks, *key)
    )
    bucket_counts = materialize_and_release_shuffles(
        salted_df.groupBy("length", salt_col).agg(F.count("*").alias(count_col))
    )

    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in (
        bucket_counts.groupBy(valid_length).agg(F.sum(count_col)).collect()
    ):
        if length is None:
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        histogram[length] = count
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram))
    )

    bucket_offset = F.sum(count_col).over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - col(count_col)
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", salt_col).orderBy(*key, row_hash(chunks))
        )
        - 1
    )
    first_rank, end_rank, first_sequence, per_sequence, first_offset = (
        col(slot_col)[name] for name in _SLOT_FIELDS
    )
    relative_rank = col(rank_col) - first_rank
    return (
        salted_df.join(
            bucket_counts.select("length", salt_col, bucket_offset.alias(rank_col)),
            ["length", salt_col],
        )
        .withColumn(rank_col, col(rank_col) + rank_in_bucket)
        .join(
            broadcast(slots.select("length", struct(*_SLOT_FIELDS).alias(slot_col))),
            "length",
        )
        .filter((relative_rank >= 0) & (col(rank_col) < end_rank))
        .withColumn(
            "sequence_id",
            first_sequence + call_function("div", relative_rank, per_sequence),
        )
        .withColumn(
            "offset", first_offset + relative_rank % per_sequence * col("length")
        )
        .select(
            *map(column_named, chunks.drop("sequence_id", "offset").columns),
            "sequence_id",
            "offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' concatenated ``ids`` and their start ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), chunks["offset"].alias("offsets")
    )


def _build_slot_table(plan: list[PatternCount]) -> pa.Table:
    """Map each length in each pattern to its range of chunk ranks and the first chunk's sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, count in plan:
        offset = 0
        for length, group in groupby(lengths):
            per_seq = len(list(group))
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_seq * count,
                    sequence_id,
                    per_seq,
                    offset,
                )
            )
            next_rank[length] += per_seq * count
            offset += per_seq * length
        sequence_id += count
    column_names = ["length", *_SLOT_FIELDS]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
