"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

Vectors and queries are range-partitioned together by their keys on several Hilbert curves. Each query is scored
against the vectors in a window around it on each curve, and the top matches from all windows are merged. The required
window size depends on the data, so it is estimated as the smallest that reaches the target recall on sampled queries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tapemill.llm.frames import (
    has_duplicate_keys,
    materialize_in_scratch_scope,
    materialize_and_release_shuffles,
    with_preceding_counts,
)
from tapemill.llm.hilbert import HilbertCurves

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_MATCH_SCHEMA = "query long, query_id long, entry long, vec_id long, score double"
_QUERY_BATCH_SIZE = 64
_ROW_BATCH_SIZE = 2_048

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    curves: int = 16,
    recall: float = 0.95,
    probe_queries: int = 256,
    sample_vectors: int = 4_096,
    block_rows: int = 4_096,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding those with the query's id.

    The result follows `RESULT_SCHEMA`. Scores are exact in double precision, and ties go to the smaller id. Rows are
    ignored if their integer id is null, or their vector is null, all zeros, has a null or non-finite component, or
    differs from the most common dimension in ``vectors``. Matches are deduplicated by id, keeping the best score.

    Every vector is indexed. The grids are fitted on at most ``sample_vectors`` vectors, and the windows are sized to
    reach the target ``recall`` on at most ``probe_queries`` queries. Less structured data needs wider windows, up to
    the cost of a full scan. A task holds at most ``block_rows`` vectors and ``block_rows`` queries at a time.
    """
    spark = vectors.sparkSession
    index_df, query_df = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )

    def search() -> DataFrame:
        union_df = index_df.withColumn("indexed", lit(True)).unionByName(
            query_df.withColumn("indexed", lit(False))
        )
        materialized_df = materialize_and_release_shuffles(
            union_df.withColumns(
                {"size": size("vector"), "entry": monotonically_increasing_id()}
            )
        )
        modal_dim = (
            materialized_df.filter("indexed")
            .groupBy("size")
            .count()
            .orderBy(desc("count"), "size")
            .first()
        )
        if modal_dim is None:
            return spark.createDataFrame([], RESULT_SCHEMA)
        entries = materialized_df.filter(col("size") == modal_dim.size).drop("size")
        num_vectors = modal_dim["count"]
        sample = _to_matrix(
            _sample_entries(entries.filter("indexed"), sample_vectors, seed)
        )
        positions = _compute_curve_positions(
            entries, HilbertCurves(sample, curves, seed), num_vectors
        )

        probes = _sample_entries(entries.filter("not indexed"), probe_queries, seed)
        radius = max(
            _estimate_search_radius(entries, positions, probes, k, recall), 2 * k
        )
        _log.info(
            "searching %d of %d vectors to either side on %d curves",
            radius,
            num_vectors,
            curves,
        )
        matches = _find_window_matches(
            entries, positions, k, radius, block_rows
        ).repartition("query_id")
        deduplicated_df = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return _select_top_k(deduplicated_df, "query_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )

    return materialize_in_scratch_scope(spark, search)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_float32 = df.select(vector_col).dtypes[0][1] == "array<float>"
    vector = col(vector_col) if is_float32 else col(vector_col).cast("array<double>")
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    typed_df = df.select(col(id_col).cast("bigint").alias("id"), vector.alias("vector"))
    non_null_id_df = typed_df.filter(col("id").isNotNull())
    valid_df = non_null_id_df.filter(is_finite & exists("vector", lambda x: x != 0))
    return (
        valid_df.distinct()
        if has_duplicate_keys(non_null_id_df, col("id"))
        else valid_df
    )


def _sample_entries(entries: DataFrame, sample_size: int, seed: int) -> pa.Table:
    return entries.orderBy(xxhash64("id", lit(seed))).limit(sample_size).toArrow()


def _to_matrix(entries: pa.Table) -> np.ndarray:
    return (
        entries["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(entries.num_rows, -1)
    )


def _iter_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield pa.table(batch.slice(start, _ROW_BATCH_SIZE))


def _compute_curve_positions(
    entries: DataFrame, curves: HilbertCurves, num_vectors: int
) -> DataFrame:
    """Count the indexed vectors (``place``) and queries (``queries_before``) preceding each entry on each curve."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_tables(batches):
            keys = curves.keys(_to_matrix(table), table["indexed"].to_numpy())
            row_idx, curve_idx = np.divmod(np.arange(keys.size), curves.count)
            repeated = table.select(["entry", "id", "indexed"]).take(row_idx)
            yield from repeated.append_column("curve", [curve_idx]).append_column(
                "key", [keys.ravel()]
            ).to_batches()

    keyed_df = entries.mapInArrow(
        compute_keys, "entry long, id long, indexed boolean, curve long, key long"
    )
    sort_cols = ["curve", "key", "indexed", "id", "entry"]
    is_indexed = col("indexed")
    counts_df = with_preceding_counts(
        keyed_df, sort_cols, vectors_before=is_indexed, queries_before=~is_indexed
    )
    position = (col("vectors_before") - col("curve") * num_vectors).alias("place")
    return materialize_and_release_shuffles(
        counts_df.select("entry", "indexed", "curve", position, "queries_before")
    )


def _estimate_search_radius(
    entries: DataFrame, positions: DataFrame, probes: pa.Table, k: int, recall: float
) -> int:
    """Return the ``recall`` quantile of the minimum curve distance between the probes and their true neighbours."""
    if not probes.num_rows:
        return 0

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_tables(batches):
            yield from _find_best_matches(probes, table, k).to_batches()

    ground_truth = materialize_and_release_shuffles(
        _select_top_k(
            entries.filter("indexed").mapInArrow(scan, _MATCH_SCHEMA), "query", k
        ).select("query", "entry")
    )
    # Small enough to broadcast: at most k neighbours per probe, each with one position per curve.
    neighbour_positions = positions.join(broadcast(ground_truth), "entry").select(
        "query", "entry", "curve", "place"
    )
    query_positions = positions.select(
        col("entry").alias("query"), "curve", col("place").alias("origin")
    )
    pairs = query_positions.join(
        broadcast(neighbour_positions), ["query", "curve"]
    ).groupBy("query", "entry")
    distances = pairs.agg(
        F.min(F.abs(col("place") - col("origin"))).alias("distance")
    ).toArrow()["distance"]
    return int(np.quantile(distances, recall, method="higher")) if len(distances) else 0


def _find_window_matches(
    entries: DataFrame, positions: DataFrame, k: int, radius: int, block_rows: int
) -> DataFrame:
    """Find each query's top matches in every block of consecutive vectors within ``radius`` of it.

    Each block's queries are subdivided by ``lane`` to mitigate skew, spreading many identical queries across tasks.
    """

    def get_block_id(position: Column) -> Column:
        return call_function(
            "div", greatest(position, lit(0)), lit(min(radius, block_rows))
        )

    position = col("place")
    group_cols = ["curve", "block", "lane"]
    query_blocks = positions.filter("not indexed").select(
        "entry",
        "curve",
        explode(
            sequence(get_block_id(position - radius), get_block_id(position + radius))
        ).alias("block"),
        call_function("div", col("queries_before"), lit(block_rows)).alias("lane"),
    )
    vector_blocks = positions.filter("indexed").select(
        "entry", "curve", get_block_id(position).alias("block")
    )
    replicated_blocks = vector_blocks.join(
        query_blocks.select(*group_cols).distinct(), ["curve", "block"]
    )

    def match_group(group: pa.Table) -> pa.Table:
        is_indexed = group["indexed"].to_numpy()
        return _find_best_matches(
            group.filter(~is_indexed), group.filter(is_indexed), k
        )

    return (
        query_blocks.unionByName(replicated_blocks)
        .join(entries, "entry")
        .groupBy(*group_cols)
        .applyInArrow(match_group, _MATCH_SCHEMA)
    )


def _find_best_matches(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` vectors for each query as a table with `_MATCH_SCHEMA`."""
    query_ids = queries["id"].to_numpy()
    vec_ids = vectors["id"].to_numpy()
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(query_ids) and len(vec_ids):
        query_mat = _to_matrix(queries)
        vec_mat = _to_matrix(vectors)
        for start in range(0, len(query_mat), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, columns, scores = _rerank(
                query_mat[batch], vec_mat, query_ids[batch, None] != vec_ids, vec_ids, k
            )
            results.append((rows + start, columns, scores))
    rows, columns, scores = map(np.concatenate, zip(*results))
    matches = [
        queries["entry"].take(rows),
        query_ids[rows],
        vectors["entry"].take(columns),
        vec_ids[columns],
        scores,
    ]
    return pa.table(matches, ["query", "query_id", "entry", "vec_id", "score"])


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    mask: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and scores of each query's top ``k`` vectors where ``mask`` is true.

    Rounding error in a matrix product varies by position, so the product is only used to select candidates. These
    are rescored pairwise so that identical vectors get identical scores.
    """
    approx = np.where(mask, queries @ vectors.T, -np.inf)
    kth = max(len(vectors) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * max(vectors.max(), -vectors.min())
    rows, columns = np.nonzero(
        mask
        & (approx >= (np.partition(approx, kth, axis=1)[:, kth] - tolerance)[:, None])
    )

    scores = np.empty(len(rows))
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        scores[batch] = (queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k], scores[top_k]


def _select_top_k(matches: DataFrame, query_col: str, k: int) -> DataFrame:
    rank_window = Window.partitionBy(query_col).orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
