"""Exact substring deduplication at the byte level.

A *window* is a substring of the minimum duplicate length. Its first occurrence is *novel*; all other occurrences are
removed. An index of a whole corpus would not fit on one machine, so the corpus is partitioned by content:

1. A window's *anchor* (minimizer) is its fixed-length substring with the smallest hash, and consecutive windows with
   the same anchor form a *segment*. Equal windows have equal anchors, so a segment whose anchor is unique is novel.
   Only hashes are shuffled to find these segments.
2. Identical segments are deduplicated to their first occurrence, both map-side and after the shuffle, and the rest
   are bucketed by anchor. Each bucket builds a `RunLengthIndex` and streams its matching statistics. Long matches
   link the occurrences of a window into a chain, and the earliest occurrence in each chain is novel.
3. The windows that are not novel are removed from each document.

Hashes are used only for partitioning: a window is never treated as a duplicate unless its bytes have been compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tapemill.llm.arrays import (
    HASH_MULTIPLIERS,
    to_binary_array,
    sliding_uint64,
    to_flat_bytes,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    expand_ranges,
    slice_text_batches,
)
from tapemill.llm.frames import (
    has_duplicate_keys,
    materialize_in_scratch_scope,
    materialize_and_release_shuffles,
    text_or_empty,
)
from tapemill.llm.run_length_index import RunLengthIndex

MIN_LENGTH = 8

_SLICE_BYTES = 2**17
_SEGMENTS_PER_BATCH = 8_192
# A document is keyed by its id and, if ids are not unique, a hash of its text.
_DOC_KEY = ["doc", "variant"]
# A span of windows (the "stretch" column) is packed into one long: start offset in the high bits, count in the low.
_HALF_BITS = 32
_LOWER_HALF_MASK = (1 << _HALF_BITS) - 1
_SPAN_SCHEMA = "doc long, variant long, stretch long"


class _Segments(NamedTuple):
    """Parallel arrays of each segment's row index, start offset within its text, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    *,
    bucket_segments: int = 8_192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier in the same text or in one with a smaller id.

    Texts are compared as UTF-8 bytes and matches never cross documents. Occurrences may overlap, and are matched
    against the original input. For every row, returns the integer id, ``n_bytes``, the maximal ``removed`` byte ranges
    as ``start`` and ``end``, and the ``kept`` bytes. ``kept`` is binary because a removal may split a character.

    A null text is treated as empty, and a text shorter than ``length`` is unchanged. Rows with the same id and text
    count as one document and each get its result. Different texts with the same id are ordered by hash, and null
    ids sort last. Each index holds about ``bucket_segments`` segments, each shorter than ``2 * length`` bytes.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"repeats must be at least {MIN_LENGTH} bytes long")
    doc_id = coalesce(col(id_col).cast("bigint"), lit(2**63 - 1))
    # The variant is shuffled twice with every anchor, so use a constant where possible, which compresses away.
    variant = (
        xxhash64(text_or_empty(text_col))
        if has_duplicate_keys(docs, doc_id)
        else lit(0).cast("bigint")
    )
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"),
        doc_id.alias("doc"),
        variant.alias("variant"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    novel_spans = materialize_in_scratch_scope(
        docs.sparkSession,
        lambda: _find_novel_spans(texts.drop("id"), length, bucket_segments),
    )
    texts_with_spans = texts.join(novel_spans, _DOC_KEY, "left").select(
        "id", "text", "stretches"
    )
    schema = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts_with_spans.mapInArrow(
        partial(_remove_duplicate_windows, length), schema
    ).withColumnRenamed("id", id_col)


def _find_novel_spans(texts: DataFrame, length: int, bucket_segments: int) -> DataFrame:
    """Return the spans of novel windows (``stretches``) for each document that has any."""
    unique_anchors = (
        texts.mapInArrow(partial(_emit_anchors, length), f"anchor long, {_SPAN_SCHEMA}")
        .groupBy("anchor")
        .agg(
            count("*").alias("n"),
            *(F.max(name).alias(name) for name in (*_DOC_KEY, "stretch")),
        )
        .filter("n = 1")
    )
    unique_spans = materialize_and_release_shuffles(
        _group_spans_by_document(unique_anchors)
    )

    num_unique_windows = aggregate(
        "stretches",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.bitwiseAND(_LOWER_HALF_MASK),
    )
    candidate_docs = texts.join(unique_spans, _DOC_KEY, "left").filter(
        coalesce(num_unique_windows, lit(0)) <= F.length("text") - length
    )
    schema = "anchor long, segment binary, doc long, variant long, start long"
    segments = materialize_and_release_shuffles(
        _get_first_occurrences(
            candidate_docs.mapInArrow(partial(_emit_segments, length), schema)
        )
    )
    segments = _split_skewed_anchors(segments, length, bucket_segments)

    num_buckets = max(
        math.ceil(segments.count() / bucket_segments),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    first_spans = segments.groupBy(
        pmod("anchor", lit(num_buckets)).alias("bucket")
    ).applyInArrow(
        lambda bucket: _find_first_window_spans(length, bucket), _SPAN_SCHEMA
    )
    novel_spans = unique_spans.unionByName(_group_spans_by_document(first_spans))
    return materialize_and_release_shuffles(
        novel_spans.groupBy(*_DOC_KEY).agg(
            flatten(collect_list("stretches")).alias("stretches")
        )
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    # A document's spans are scattered across partitions, so map-side aggregation would gain nothing.
    return (
        spans.repartition(*_DOC_KEY)
        .groupBy(*_DOC_KEY)
        .agg(collect_list("stretch").alias("stretches"))
    )


def _get_first_occurrences(segments: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct(*_DOC_KEY, "start")).alias("first")
    return (
        segments.groupBy("anchor", "segment")
        .agg(first_occurrence)
        .select("anchor", "segment", "first.*")
    )


def _split_skewed_anchors(
    segments: DataFrame, length: int, max_segments: int
) -> DataFrame:
    """Explode the segments of anchors with more than ``max_segments`` into windows, each anchored by its own hash."""
    skewed_anchors = materialize_and_release_shuffles(
        segments.groupBy("anchor")
        .count()
        .filter(col("count") > max_segments)
        .select("anchor")
    )
    if skewed_anchors.isEmpty():
        return segments
    window = col("segment").substr(col("skip") + 1, lit(length))
    windows = (
        segments.join(skewed_anchors, "anchor", "left_semi")
        .withColumn("skip", explode(sequence(lit(0), F.length("segment") - length)))
        .withColumns(
            {
                "anchor": xxhash64(window),
                "segment": window,
                "start": col("start") + col("skip"),
            }
        )
    )
    return segments.join(skewed_anchors, "anchor", "left_anti").unionByName(
        materialize_and_release_shuffles(_get_first_occurrences(windows))
    )


def _winnow_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> _Segments:
    """Segment concatenated texts by winnowing (Schleimer, Wilkerson and Aiken, 2003). Ties use the leftmost anchor."""
    if len(data) < length:
        return _Segments(*np.zeros((4, 0), np.int64))
    hashes = mix64(sliding_uint64(data)[: len(data) - 7])
    anchor_bytes = 8
    while anchor_bytes < 32 and 6 * anchor_bytes <= length:
        hashes = (
            hashes[:-anchor_bytes] * HASH_MULTIPLIERS[anchor_bytes // 8]
            + hashes[anchor_bytes:]
        )
        anchor_bytes *= 2

    minimizers = hashes & ~np.uint64(_LOWER_HALF_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_covered = 1
    num_candidates = length - anchor_bytes + 1
    while step := min(num_covered, num_candidates - num_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step

    tail_starts = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([find_run_starts(minimizers), offsets, tail_starts])
    )
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < tail_starts[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    anchors = mix64(
        hashes[(minimizers[starts] & np.uint64(_LOWER_HALF_MASK)).astype(np.int64)]
    ).view(np.int64)
    return _Segments(
        rows, starts - offsets[rows], np.diff(boundaries)[in_bounds], anchors
    )


def _take_doc_keys(
    batch: pa.RecordBatch | pa.Table, indexes: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(indexes) for name in _DOC_KEY}


def _emit_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        rows, starts, window_counts, anchors = _winnow_segments(
            *to_flat_bytes(batch["text"]), length
        )
        yield pa.record_batch(
            {
                "anchor": anchors,
                **_take_doc_keys(batch, rows),
                "stretch": starts << _HALF_BITS | window_counts,
            }
        )


def _emit_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments, with their bytes, that are not already among their document's novel spans."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        data, offsets = to_flat_bytes(batch["text"])
        rows, starts, window_counts, anchors = _winnow_segments(data, offsets, length)
        positions = offsets[rows] + starts
        candidates = np.flatnonzero(
            ~np.isin(positions, _get_span_bounds(batch, offsets)[0], assume_unique=True)
        )
        for batch_start in range(0, len(candidates), _SEGMENTS_PER_BATCH):
            indexes = candidates[batch_start : batch_start + _SEGMENTS_PER_BATCH]
            sizes = window_counts[indexes] + length - 1
            content = to_binary_array(
                data[expand_ranges(positions[indexes], sizes)],
                lengths_to_offsets(sizes),
            )
            doc_keys = _take_doc_keys(batch, rows[indexes])
            yield pa.record_batch(
                {
                    "anchor": anchors[indexes],
                    "segment": content,
                    **doc_keys,
                    "start": starts[indexes],
                }
            )


def _find_first_window_spans(length: int, bucket: pa.Table) -> pa.Table:
    """Return the spans covering the first occurrence of each distinct window in a bucket."""
    bucket = bucket.sort_by([(name, "ascending") for name in _DOC_KEY])
    segments = bucket["segment"].combine_chunks()
    starts = bucket["start"].to_numpy()
    _, group_ids, group_sizes = np.unique(
        bucket["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    # The windows within a segment are all distinct, so a segment with a unique anchor has no duplicates.
    rows = np.flatnonzero(group_sizes[group_ids] == 1)
    candidates = np.flatnonzero(group_sizes[group_ids] > 1)
    spans = (
        starts[rows] << _HALF_BITS
        | np.diff(to_flat_bytes(segments)[1])[rows] - length + 1
    )

    if len(candidates):
        doc_ids, variants = (bucket[name].to_numpy()[candidates] for name in _DOC_KEY)
        doc_ranks = lengths_to_offsets(
            (doc_ids[1:] != doc_ids[:-1]) | (variants[1:] != variants[:-1])
        )
        index = RunLengthIndex(*to_flat_bytes(segments.take(candidates)))
        # Map each index position to a packed (document rank, offset) key that sorts in corpus order.
        sort_keys = expand_ranges(
            doc_ranks << _HALF_BITS | starts[candidates], index.ends - index.starts + 1
        )
        boundaries = np.flatnonzero(
            np.diff(_mark_earliest_windows(index, sort_keys, length), prepend=False)
        )
        span_starts = boundaries[::2]
        span_ends = boundaries[1::2]
        rows = np.append(rows, candidates[np.searchsorted(index.ends, span_starts)])
        spans = np.append(
            spans,
            (sort_keys[span_starts] & _LOWER_HALF_MASK) << _HALF_BITS
            | span_ends - span_starts,
        )
    return pa.table({**_take_doc_keys(bucket, rows), "stretch": spans})


def _mark_earliest_windows(
    index: RunLengthIndex, sort_keys: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions where the first occurrence of a window starts, as ordered by ``sort_keys``."""
    parents = np.arange(index.size)
    for positions, predecessors, match_lengths in index.matching_statistics():
        is_match = match_lengths >= length
        parents[positions[is_match]] = predecessors[is_match]
    window_starts = expand_ranges(index.starts, index.ends - index.starts - length + 1)
    while not np.array_equal(
        roots := parents[parents[window_starts]], parents[window_starts]
    ):
        parents[window_starts] = roots

    min_keys = sort_keys.copy()
    is_first = np.zeros(index.size, bool)
    np.minimum.at(min_keys, roots, sort_keys[window_starts])
    is_first[window_starts] = min_keys[roots] == sort_keys[window_starts]
    return is_first


def _get_span_bounds(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the spans in ``stretches`` into start and end offsets within the concatenated texts."""
    spans = batch["stretches"].flatten().to_numpy()
    starts = np.repeat(
        offsets[:-1], batch["stretches"].value_lengths().fill_null(0)
    ) + (spans >> _HALF_BITS)
    return starts, starts + (spans & _LOWER_HALF_MASK)


def _remove_duplicate_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove from each text the bytes of all windows outside its novel spans (``stretches``)."""
    for batch in slice_text_batches(batches, 8 * _SLICE_BYTES):
        data, offsets = to_flat_bytes(batch["text"])
        span_starts, ends = _get_span_bounds(batch, offsets)
        # No window starts in a text's tail, so the duplicates are the gaps between the novel spans and the tails.
        tail_starts = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        gap_starts = np.sort(np.concatenate([ends, offsets]))[:-1]
        gap_ends = np.sort(np.concatenate([span_starts, tail_starts]))
        starts = gap_starts[gap_starts < gap_ends]
        ends = gap_ends[gap_starts < gap_ends] + length - 1

        rows = np.searchsorted(offsets, starts, "right") - 1
        is_range_start = np.ones(len(starts), bool)
        is_range_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        rows = rows[is_range_start]
        starts = starts[is_range_start]
        ends = ends[np.roll(is_range_start, -1)]

        range_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        ranges = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    range_offsets.astype(np.int32), ranges
                ),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[range_offsets],
                ),
            }
        )
