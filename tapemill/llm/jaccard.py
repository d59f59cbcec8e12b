"""An exact Jaccard similarity self-join on word shingles, reduced to its connected components.

Spark groups candidate texts into *blocks*, and each block is joined using `count_tree`:

1. Exact duplicates are collapsed into one representative.
2. Under any fixed shingle order, two similar sets share a shingle in their prefixes (prefix filtering). Rare shingles
   sort first, so most texts have no candidates at all. The rest are assigned to a block for each prefix shingle,
   keyed by the first text containing that shingle (the ``home`` column). Near-duplicates therefore share a few
   blocks instead of hundreds.
3. A block too large for one task is first joined in random partitions, which connects a cluster of near-duplicates
   in linear time. Its remaining pairs, except those within its largest component, are then covered by task-sized
   *tiles*.

Tasks return spanning edges rather than all similar pairs. Shingles are compared by their 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapemill.llm.arrays import (
    HASH_MULTIPLIERS,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    slice_text_batches,
)
from tapemill.llm.count_tree import merge_similar_labels
from tapemill.llm.frames import (
    content_hash,
    get_unused_column_names,
    aggregate_with_salt,
    materialize_in_scratch_scope,
    compute_salt,
    materialize_and_release_shuffles,
    text_or_empty,
)
from tapemill.operators.graph import connected_components

_SLICE_BYTES = 2 * 2**20
# Corpus frequencies are counted only for a hash range that covers this multiple of a set's prefix fraction. Shingles
# in that range sort first, by frequency, and the rest follow by hash. The order does not affect the result.
_PREFIX_OVERSAMPLING_FACTOR = 1.6
# Fixed weight added to each text's shingle count, which bounds the number of texts per tile.
_TEXT_WEIGHT = 256


def find_similarity_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id``, ``text_hash`` and ``leads`` flag.

    Texts are split on ASCII whitespace, with only A to Z lowercased. Each text becomes the set of its word n-grams of
    length ``shingle_words``, or a single shingle of all its words if it is shorter. Two texts are connected if the
    Jaccard similarity of their sets is at least ``threshold``. A component is identified by its smallest id, and
    ``leads`` marks exactly one row with that id as its representative.

    A text that is null or has no words yields an empty set and matches nothing. Each row is compared by its own text,
    even if its id is null or duplicated; null ids sort last. A task joins about twice ``tile_shingles`` at a time.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    jaccard_join = _JaccardJoin(
        shingle_words, Fraction(threshold).limit_denominator(10**6), tile_shingles
    )
    text = text_or_empty(text_col)
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"),
        content_hash(text).alias("hash"),
        text.alias("text"),
    )
    components = materialize_in_scratch_scope(
        docs.sparkSession, lambda: jaccard_join.components(texts)
    )
    return components.toDF(id_col, "n_shingles", "component_id", "text_hash", "leads")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **similarity_kwargs,
) -> DataFrame:
    """Keep one row per component of `find_similarity_components`, even when rows share the same id and text."""
    id_key, hash_key, keep_id_key, keep_hash_key, row_number_col = (
        get_unused_column_names(docs, "id", "hash", "lead_id", "lead_hash", "copy")
    )
    components = find_similarity_components(
        docs, id_col=id_col, text_col=text_col, **similarity_kwargs
    )
    representatives = components.filter("leads").select(
        array(id_col).alias(keep_id_key), col("text_hash").alias(keep_hash_key)
    )
    # Wrapping the id in an array makes the join key null-safe, so the join and the window can share one shuffle.
    return (
        docs.withColumns(
            {
                id_key: array(col(id_col).cast("bigint")),
                hash_key: content_hash(text_or_empty(text_col)),
            }
        )
        .join(
            representatives,
            (col(id_key) == col(keep_id_key)) & (col(hash_key) == col(keep_hash_key)),
            "left_semi",
        )
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(id_key, hash_key).orderBy(hash_key)),
        )
        .filter(col(row_number_col) == 1)
        .drop(id_key, hash_key, row_number_col)
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as non-negative integers."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )

    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    word_hashes = np.insert(
        vocab_hashes[encoded.indices.to_numpy()[is_word]],
        np.repeat(offsets[1:], shingle_words),
        0,
    )
    shingles = np.zeros(len(word_hashes) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        shingles = (
            shingles * HASH_MULTIPLIERS[0]
            + word_hashes[position : position + len(shingles)]
        )
    shingles = (mix64(shingles) >> np.uint64(1)).view(np.int64)

    word_counts = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]


@dataclass(frozen=True)
class _JaccardJoin:
    """The stages of the similarity join. Each distinct text is a ``node``, identified by its first ``row``."""

    shingle_words: int
    threshold: Fraction
    tile_shingles: int

    def components(self, texts: DataFrame) -> DataFrame:
        sketch_schema = "id long, hash binary, size long, prefix long, counted array<long>, uncounted array<long>"
        sketches = texts.mapInArrow(
            partial(_build_sketches, self.shingle_words, self.threshold), sketch_schema
        )
        sketches = materialize_and_release_shuffles(
            sketches.withColumn("row", monotonically_increasing_id())
        )
        salted = sketches.select(
            "row", "id", "hash", "size", compute_salt(sketches, "row").alias("salt")
        )
        first_rows = aggregate_with_salt(
            salted, ["hash"], "salt", first=(F.min, col("row"))
        )
        node = when(col("size") > 0, col("first")).otherwise(col("row")).alias("node")
        rows = materialize_and_release_shuffles(
            salted.join(first_rows, ["hash", "salt"]).select(
                "row", "id", "hash", "size", node
            )
        )

        block_members = self._blocks(sketches, rows.filter("row = node"))
        node_texts = _join_node_texts(
            rows.filter("row = node").join(block_members, "node", "left_semi"), texts
        )
        labels = connected_components(
            self._links(_assign_random_tiles(block_members), node_texts)
        )
        if not block_members.filter("parts > 1").isEmpty():
            extra_edges = self._links(
                self._remaining_tiles(block_members.filter("parts > 1"), labels),
                node_texts,
            )
            if not extra_edges.isEmpty():
                labels = connected_components(labels.union(extra_edges))

        labelled = _with_labels(rows, labels).withColumn(
            "salt", compute_salt(rows, "row")
        )
        rank_key = struct(col("id").isNull().alias("nameless"), "id", "hash", "row")
        representatives = aggregate_with_salt(
            labelled, ["label"], "salt", leader=(F.min, rank_key)
        )
        is_representative = col("row") == col("leader.row")
        return labelled.join(representatives, ["label", "salt"]).select(
            "id",
            "size",
            col("leader.id").alias("component_id"),
            "hash",
            is_representative.alias("leads"),
        )

    def _blocks(self, sketches: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` and ``weight`` of every multi-node ``block``, with its partition count (``parts``)."""
        row_shingles = sketches.select("row", explode("counted").alias("shingle"))
        shared_shingles = (
            row_shingles.groupBy("shingle")
            .agg(count("*").alias("n"), F.min("row").alias("home"))
            .filter("n > 1")
        )
        keys_by_frequency = sort_array(collect_list(struct("n", "shingle", "home")))[
            "home"
        ]
        block_keys = (
            row_shingles.join(
                materialize_and_release_shuffles(shared_shingles), "shingle"
            )
            .groupBy("row")
            .agg(keys_by_frequency.alias("homes"))
        )

        # Shingles unique to one text take up the start of its prefix but produce no candidates.
        remaining_length = col("prefix") - col("n_counted") + size("homes")
        prefix_blocks = coalesce(
            F.slice("homes", 1, greatest(remaining_length, lit(0)).cast("int")), array()
        )
        block_members = materialize_and_release_shuffles(
            sketches.select(
                "row", "prefix", size("counted").alias("n_counted"), "uncounted"
            )
            .join(nodes, "row")
            .join(block_keys, "row", "left")
            .select(
                explode(array_union(prefix_blocks, "uncounted")).alias("block"),
                "node",
                (col("size") + _TEXT_WEIGHT).alias("weight"),
            )
        )
        block_stats = block_members.groupBy("block").agg(
            count("*").alias("n"), self._parts(F.sum("weight")).alias("parts")
        )
        # Materialize the stats first: Spark only splits a skewed block if the other join side is not an aggregation.
        return materialize_and_release_shuffles(
            block_members.join(
                materialize_and_release_shuffles(block_stats.filter("n > 1").drop("n")),
                "block",
            )
        )

    def _remaining_tiles(
        self, block_members: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Build tiles covering all pairs in a block with at least one node outside its largest component by weight."""
        labelled = materialize_and_release_shuffles(_with_labels(block_members, labels))
        largest_component = F.max(struct("weight", "label"))
        block_stats = (
            labelled.groupBy("block", "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("block")
            .agg(
                largest_component["label"].alias("main"),
                self._parts(largest_component["weight"]).alias("inner"),
                self._parts(F.sum("weight") - largest_component["weight"]).alias(
                    "outer"
                ),
            )
        )
        inner_parts, outer_parts, side, other_side = map(
            col, ("inner", "outer", "side", "other")
        )
        in_largest = col("label") == col("main")
        node_hash = xxhash64("node")
        return (
            labelled.join(
                materialize_and_release_shuffles(block_stats.filter(outer_parts > 0)),
                "block",
            )
            .withColumn(
                "side",
                when(in_largest, outer_parts + pmod(node_hash, inner_parts)).otherwise(
                    pmod(node_hash, outer_parts)
                ),
            )
            .withColumn(
                "other",
                explode(
                    sequence(
                        lit(0),
                        when(in_largest, outer_parts).otherwise(
                            outer_parts + inner_parts
                        )
                        - 1,
                    )
                ),
            )
            .select(
                "block",
                (
                    least(side, other_side) * (outer_parts + inner_parts)
                    + greatest(side, other_side)
                ).alias("tile"),
                "node",
                "label",
                when(side == other_side, col("node")).otherwise(side).alias("side"),
            )
        )

    def _parts(self, weight: Column) -> Column:
        return ceil(weight / self.tile_shingles)

    def _links(self, tiles: DataFrame, node_texts: DataFrame) -> DataFrame:
        """Join nodes from different sides of each tile and return edges between the merged labels."""
        words = self.shingle_words
        threshold = self.threshold
        grouped_tiles = (
            tiles.join(node_texts, "node").drop("node").groupBy("block", "tile")
        )
        return materialize_and_release_shuffles(
            grouped_tiles.applyInArrow(
                lambda tile: _join_tile(words, threshold, tile),
                "node long, component long",
            )
        )


def _build_sketches(
    words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, prefix length, shingles in the counted hash range, and any remaining prefix shingles."""
    # At most this fraction of a set's shingles can be missing from a similar set.
    max_distance = 1 - threshold
    max_counted_hash = min(
        int(_PREFIX_OVERSAMPLING_FACTOR * max_distance * 2**63), 2**63 - 1
    )
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        prefix_lengths = sizes * max_distance.numerator // max_distance.denominator + 1
        splits = [
            shingles.searchsorted(max_counted_hash, "right")
            for shingles in shingle_sets
        ]
        counted = _to_list_array(
            [shingles[:split] for shingles, split in zip(shingle_sets, splits)]
        )
        uncounted = _to_list_array(
            [
                shingles[split:end]
                for shingles, split, end in zip(shingle_sets, splits, prefix_lengths)
            ]
        )
        columns = [
            batch["id"],
            batch["hash"],
            sizes,
            prefix_lengths,
            counted,
            uncounted,
        ]
        yield pa.record_batch(
            columns, ["id", "hash", "size", "prefix", "counted", "uncounted"]
        )


def _join_tile(words: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Run the similarity join on one tile and map each changed label to the minimum label it was merged with."""
    shingle_sets = [
        shingles
        for batch in slice_text_batches(tile.to_batches(), _SLICE_BYTES)
        for shingles in build_shingle_sets(batch["text"], words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    order = np.argsort(sizes, kind="stable")
    labels = tile["label"].to_numpy()[order]
    sides = tile["side"].to_numpy()[order]
    merged_labels = merge_similar_labels(
        np.concatenate([shingle_sets[index] for index in order]),
        sizes[order],
        labels,
        sides,
        threshold,
    )
    changed_labels, first_indices = np.unique(
        labels[labels != merged_labels], return_index=True
    )
    return pa.table(
        {
            "node": changed_labels,
            "component": merged_labels[labels != merged_labels][first_indices],
        }
    )


def _assign_random_tiles(block_members: DataFrame) -> DataFrame:
    """Hash each node into up to two tiles so that the tiles of a large block overlap. Small blocks use one tile."""
    tile_ids = (
        pmod(xxhash64("node", "block", lit(seed)), col("parts")) for seed in range(2)
    )
    tile = explode(array_distinct(array(*tile_ids))).alias("tile")
    return block_members.select(
        "block", tile, "node", col("node").alias("label"), col("node").alias("side")
    )


def _join_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the text of each node. Including the id in the join key avoids skew from heavily duplicated texts."""
    node_keys = nodes.select(
        "node", col("id").alias("node_id"), col("hash").alias("node_hash")
    )
    matched = texts.join(
        node_keys,
        col("id").eqNullSafe(col("node_id")) & (col("hash") == col("node_hash")),
    )
    return materialize_and_release_shuffles(
        matched.select("node", "text").dropDuplicates(["node"])
    )


def _with_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    return (
        rows.join(components, "node", "left")
        .withColumn("label", coalesce("component", "node"))
        .drop("component")
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, arrays))).astype(np.int32),
        np.concatenate(arrays),
    )
