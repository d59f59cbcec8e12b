"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
)

from tapemill.llm.frames import (
    content_hash,
    get_unused_column_names,
    aggregate_with_salt,
    row_hash,
    compute_salt,
    materialize_and_release_shuffles,
    text_or_empty,
)

# Broadcast up to this many duplicate hashes (about 50 bytes each) to avoid shuffling unique texts.
MAX_BROADCAST_HASHES = 1_000_000


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Annotate each row of ``docs`` with its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Among rows with identical text, ``keep`` selects the one with the smallest or largest id. Hashes are counted
    first, without the texts. Only rows that share a hash are then grouped by their bytes, so a ``hash_of`` collision
    never merges different texts. Both steps are salted to handle skew from heavily duplicated texts.

    Null text is treated as an empty string. Fully identical rows all count toward the group size, and exactly one
    row per group is still kept. A row with a null id is kept only if all ids in its group are null.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    hash_col, salt_col, content_col, rank_col, best_rank_col, size_col = (
        get_unused_column_names(
            docs, "digest", "salt", "content", "standing", "winner", "size"
        )
    )
    doc_id = col(id_col)
    count_agg = {size_col: (F.sum, lit(1))}
    rank_agg, sort_order, null_sort_key = (
        (F.min, asc, doc_id.isNull())
        if keep == "smallest"
        else (F.max, desc, doc_id.isNotNull())
    )

    # Without a broadcast, all branches below reuse one shuffle of the texts. Nullable join keys would add a null
    # filter to only some branches, which prevents exchange reuse and makes Spark shuffle the texts for each one.
    text_hash = coalesce(hash_of(text_or_empty(text_col)), hash_of(lit("")))
    hashed = docs.withColumns(
        {hash_col: text_hash, salt_col: coalesce(compute_salt(docs, id_col), lit(0))}
    )
    duplicate_hashes = materialize_and_release_shuffles(
        aggregate_with_salt(hashed, [hash_col], salt_col, **count_agg).filter(
            col(size_col) > 1
        )
    )
    if duplicate_hashes.count() <= MAX_BROADCAST_HASHES:
        duplicate_hashes = broadcast(duplicate_hashes)
    with_counts = hashed.join(duplicate_hashes, [hash_col, salt_col], "left")
    unique_docs = with_counts.filter(col(size_col).isNull()).withColumns(
        {"keep_id": doc_id, "group_size": lit(1).cast("bigint"), "kept": lit(True)}
    )

    rank_key = struct(
        null_sort_key.alias("known"), doc_id.alias("id"), row_hash(docs).alias("row")
    )
    candidates = with_counts.filter(col(size_col).isNotNull()).drop(size_col)
    candidates = candidates.withColumns(
        {content_col: text_or_empty(text_col).cast("binary"), rank_col: rank_key}
    )
    groups = aggregate_with_salt(
        candidates,
        [hash_col, content_col],
        salt_col,
        **count_agg,
        **{best_rank_col: (rank_agg, col(rank_col))},
    )
    join_keys = [hash_col, content_col, salt_col]
    is_first_row = (
        row_number().over(Window.partitionBy(*join_keys).orderBy(sort_order(rank_col)))
        == 1
    )
    is_kept = is_first_row & (col(rank_col) == col(best_rank_col))
    marked_candidates = candidates.join(groups, join_keys).withColumns(
        {
            "keep_id": col(best_rank_col)["id"],
            "group_size": col(size_col),
            "kept": is_kept,
        }
    )
    return unique_docs.drop(hash_col, salt_col, size_col).unionByName(
        marked_candidates.drop(*join_keys, rank_col, best_rank_col, size_col)
    )
