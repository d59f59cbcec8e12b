"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    from_json,
    lit,
    md5,
    pmod,
    spark_partition_id,
    unhex,
    xxhash64,
)

from tapemill.files.parquet import write_table
from tapemill.files.scratch import materialize, create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def content_hash(text: Column) -> Column:
    """Return the 128-bit MD5 hash of ``text`` as 16 bytes."""
    return unhex(md5(text))


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(rows: DataFrame) -> Column:
    """Hash all non-map columns to produce a tiebreaker that is deterministic across task retries."""
    return xxhash64(
        *(column_named(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )


def get_unused_column_names(rows: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``rows``."""
    existing_names, prefix = {name.lower() for name in rows.columns}, "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def has_duplicate_keys(rows: DataFrame, key: Column) -> bool:
    """Check whether any ``key`` value, including null, occurs more than once. Only keys are read and shuffled."""
    return not rows.groupBy(key.alias("key")).count().filter("count > 1").isEmpty()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_salt(rows: DataFrame, *columns: str) -> Column:
    """Derive a deterministic salt from ``columns`` to spread a skewed key across shuffle partitions."""
    return pmod(
        xxhash64(*columns), lit(get_shuffle_partitions(rows.sparkSession))
    ).cast("int")


def aggregate_with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    salt: str,
    **aggs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Aggregate by ``keys`` in two stages, repeating each group's results for every ``salt`` value in the group.

    Joining back on the keys and salt attaches the results to every row without sending a whole group to one task.
    Each entry of ``aggs`` is a pair of an aggregate function and its input column. The function must be able to
    merge its own partial results, as ``sum`` and ``min`` can.
    """
    partials = rows.groupBy(*keys, salt).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    return partials.withColumns(
        {
            name: agg_fn(col(name)).over(group_window)
            for name, (agg_fn, _) in aggs.items()
        }
    )


def with_preceding_counts(
    rows: DataFrame, order_by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Add a column per named condition that counts the preceding rows, in ``order_by`` order, that satisfy it.

    The rows are range-partitioned, and only one count per partition and condition is collected to the driver.
    """
    (partition_col,) = get_unused_column_names(rows, "range")
    partitioned = materialize_and_release_shuffles(
        rows.repartitionByRange(*order_by).withColumn(
            partition_col, spark_partition_id()
        )
    )
    counts = partitioned.groupBy(partition_col).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    partition_counts = {row[partition_col]: row for row in counts.collect()}
    preceding_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_preceding(name: str) -> Column:
        match_counts = (
            partition_counts[idx][name] if idx in partition_counts else 0
            for idx in range(max(partition_counts, default=0))
        )
        return long_array_literal(accumulate(match_counts, initial=0))[
            col(partition_col)
        ] + count_if(conditions[name]).over(preceding_window)

    return partitioned.withColumns(
        {name: count_preceding(name) for name in conditions}
    ).drop(partition_col)


def long_array_literal(values: Iterable[int]) -> Column:
    """Create a constant bigint array, passed as a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Run `materialize` on ``rows`` and clean up the upstream shuffle files, which retries no longer need."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_in_scratch_scope(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return write_table(build_df(), f"{folder.path}/rows")
