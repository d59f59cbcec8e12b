"""As-of joins, which look up the *facts* with the same key at or before the timestamp of each *probe* row.

These avoid a range join by unioning both sides into one timeline and running a prefix scan over it. Cost depends
only on the row count, not on the length of the time ranges or how many of them overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    unix_micros,
    xxhash64,
)

from tapemill.operators.blocks import BlockPartitioner
from tapemill.operators.scan import Scan, latest, running_total, scan


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    *,
    probe_ts: str,
    fact_ts: str,
    blocks: BlockPartitioner | None = None,
) -> DataFrame:
    """Left-join each probe to the latest fact with the same key at or before its timestamp.

    ``facts`` must be unique by key and timestamp, and share no column other than ``key`` with ``probes``.
    """
    latest_fact = latest(
        [name for name in facts.columns if name != key], where=~col("_is_probe")
    )
    matched_df = _scan_timeline(
        probes, probe_ts, facts, fact_ts, key, blocks, _match=latest_fact
    )
    return matched_df.select(*probes.columns, "_match.*")


def as_of_sum(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    *,
    probe_ts: str,
    fact_ts: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each probe, sum ``measures`` over the ``facts`` with the same key at or before its timestamp.

    Subtracting the results of two probes gives the sum over a time range, which is exact for integers. If many
    facts can share a timestamp, include an id column so they can be salted across blocks.
    """
    totals = {f"_total_{name}": running_total(col(name)) for name in measures}
    return _scan_timeline(probes, probe_ts, facts, fact_ts, key, None, **totals).select(
        *probes.columns,
        *(col(total_col).alias(name) for total_col, name in zip(totals, measures)),
    )


def as_of_scan(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    *,
    probe_ts: str,
    fact_ts: str,
    blocks: BlockPartitioner,
    **scans: Scan,
) -> DataFrame:
    """For each probe, evaluate ``scans`` over the ``facts`` with the same key at or before its timestamp."""
    return _scan_timeline(
        probes, probe_ts, facts, fact_ts, key, blocks, **scans
    ).select(*probes.columns, *scans)


def fit_timeline_partitioner(
    probes: DataFrame, probe_ts: str, facts: DataFrame, fact_ts: str
) -> BlockPartitioner:
    """Fit the partitioner for an as-of join. Using stored tables avoids two passes over costlier derived inputs."""
    sort_keys_df = probes.select(_timeline_sort_key(probe_ts, True)).union(
        facts.select(_timeline_sort_key(fact_ts, False))
    )
    # Rows with equal sort keys are salted by a row hash. Any hash has the same distribution, so it works for fitting.
    return BlockPartitioner.fit(
        sort_keys_df.withColumn("_spread", xxhash64(monotonically_increasing_id()))
    )


def _timeline_sort_key(ts_col: str, is_probe: bool) -> Column:
    """Build a chronological sort key that orders facts before probes with the same timestamp."""
    return (2 * unix_micros(ts_col) + int(is_probe)).alias("_place")


def _scan_timeline(
    probes: DataFrame,
    probe_ts: str,
    facts: DataFrame,
    fact_ts: str,
    key: str,
    blocks: BlockPartitioner | None,
    **scans: Scan,
) -> DataFrame:
    """Scan both sides in time order and return the probe rows. As in SQL, null keys and timestamps never match."""

    def add_timeline_columns(df: DataFrame, ts_col: str, is_probe: bool) -> DataFrame:
        salt = xxhash64(*df.columns).alias("_spread")
        return df.select(
            "*",
            _timeline_sort_key(ts_col, is_probe),
            salt,
            lit(is_probe).alias("_is_probe"),
        )

    valid_facts_df = facts.filter(col(key).isNotNull() & col(fact_ts).isNotNull())
    timeline_df = add_timeline_columns(probes, probe_ts, True).unionByName(
        add_timeline_columns(valid_facts_df, fact_ts, False), allowMissingColumns=True
    )
    partitioned_df = (
        blocks or fit_timeline_partitioner(probes, probe_ts, facts, fact_ts)
    ).assign(timeline_df, ["_place", "_spread"])
    return scan(partitioned_df, [key], ["_place"], **scans).filter("_is_probe")
