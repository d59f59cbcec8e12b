"""Graph operators whose join count is logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, least, struct

from tapemill.files.scratch import materialize

# Each doubling is a self-join, so truncate the lineage before the query plan grows too large.
_DOUBLINGS_PER_CHECKPOINT = 2


def resolve_links(links: DataFrame) -> DataFrame:
    """Resolve ``source`` -> ``target`` links transitively. Each source must have at most one outgoing link.

    Returns ``source`` and ``final``: the terminal node or, if the path enters a cycle, the smallest node in that
    cycle.
    """
    # Pointer jumping: each row tracks the node reached after 2 ** k hops and the smallest node visited.
    paths = links.select("source", "target", col("target").alias("least"))
    for iteration in range(1, max(links.count() - 1, 0).bit_length() + 1):
        paths = _join_next_hop(paths).select(
            "source",
            coalesce("onward_target", "target").alias("target"),
            least("least", "onward_least").alias("least"),
        )
        if iteration % _DOUBLINGS_PER_CHECKPOINT == 0:
            paths = materialize(paths)
    # After as many hops as there are links, any path that has not terminated is in a cycle. The path starting
    # from its current node has visited exactly the nodes of that cycle.
    return _join_next_hop(paths).select(
        "source", coalesce("onward_least", "target").alias("final")
    )


def _join_next_hop(paths: DataFrame) -> DataFrame:
    return paths.join(
        paths.toDF("target", "onward_target", "onward_least"), "target", "left"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected ``edges`` (two columns) with the smallest node of its ``component``.

    Each iteration hooks every tree's root to the smallest adjacent label, then halves all paths, following
    Shiloach and Vishkin (1982). Minima are aggregated map-side, so no task collects all neighbours of a hub node.
    """
    src_col, dst_col = edges.columns
    both_directions = array(
        struct(col(src_col).alias("node"), col(dst_col).alias("neighbour")),
        struct(col(dst_col).alias("node"), col(src_col).alias("neighbour")),
    )
    directed_edges = materialize(edges.select(inline(both_directions)))
    labels = materialize(
        directed_edges.groupBy("node").agg(
            F.min(least("node", "neighbour")).alias("component")
        )
    )
    while True:
        grandparents = labels.join(labels.toDF("component", "ahead"), "component")
        candidate_labels = (
            directed_edges.join(
                grandparents.select(col("node").alias("neighbour"), "ahead"),
                "neighbour",
            )
            .select("node", "ahead")
            .unionByName(grandparents, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("ahead").alias("offer"), F.min("component").alias("before"))
        )
        parent_updates = candidate_labels.select(col("before").alias("node"), "offer")
        observation = Observation()
        labels = materialize(
            candidate_labels.unionByName(parent_updates, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("offer").alias("component"), F.min("before").alias("before"))
            .observe(
                observation,
                count_if(col("component") != col("before")).alias("changed"),
            )
            .drop("before")
        )
        if not observation.get.get("changed"):
            return labels
