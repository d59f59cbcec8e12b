"""A Parquet table with a primary key and upserts.

Parquet files are immutable, so an upsert writes its rows as a new *layer*, and layers are merged on read in a single
aggregation using the table's merge rules. The cost of an upsert depends on its input, not on the table size. A small
manifest lists the layers of each day partition. Publishing the manifest commits the write, so a failed writer leaves
the table unchanged::

    <table>/layers/<tier>-<id>/day=2025-03-10/part-*.parquet
    <table>/commits/<version>.json

A table supports one writer at a time and any number of readers. Files are never modified, so a DataFrame remains a
snapshot of the version it was read from until `KeyedTable.purge` is called.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tapemill.files.journal import Journal
from tapemill.files.location import Location
from tapemill.files.parquet import get_write_options
from tapemill.functions.time import utc_date
from tapemill.operators.keyed import MergeRule, merge_by_key

# Once a partition has this many layers in one tier, they are compacted into one layer of the next tier. This bounds
# write amplification: after n writes to a partition, each row has been rewritten only log(n) times.
LAYERS_PER_TIER = 8

# Each day is hash-bucketed by the first key column, so a medium-sized write is not limited to one task per day.
_LANES_PER_DAY = 8

_UNDATED = "all"

# Maps each day partition to a list of layer names.
_Layers = dict[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """The definition of a keyed table.

    Attributes:
        name: the table's directory name.
        schema: the schema as a DDL string.
        key: the primary key columns.
        rules: the rules for merging rows with the same key. Not needed if each key is written only once.
        dated_by: the timestamp column whose UTC date partitions the table. It must not change for a given key.
        newest_first: whether files are sorted by the last key column in descending order.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    rules: tuple[MergeRule, ...] = ()
    dated_by: str | None = None
    newest_first: bool = False


class IdempotencyToken(NamedTuple):
    """Identifies a write so that retrying it is a no-op. Each ``writer`` uses increasing sequence numbers."""

    writer: str
    number: int = 0


@dataclass
class _Manifest:
    """Metadata for one table version: schema, key, layers per partition and each writer's last sequence number."""

    schema: str
    key: list[str]
    version: int = 1
    layers: _Layers = field(default_factory=dict)
    receipts: dict[str, int] = field(default_factory=dict)

    def has(self, token: IdempotencyToken | None) -> bool:
        return token is not None and self.receipts.get(token.writer, -1) >= token.number

    def layers_of(self, days: Iterable[str] | None) -> _Layers:
        return {
            day: self.layers[day]
            for day in (self.layers if days is None else days)
            if day in self.layers
        }

    def crowded(self, at_least: int, prefix: str = "") -> _Layers:
        """Return the layers whose names start with ``prefix``, for partitions with ``at_least`` such layers."""
        matching = {
            day: [name for name in names if name.startswith(prefix)]
            for day, names in self.layers.items()
        }
        return {day: names for day, names in matching.items() if len(names) >= at_least}

    def successor(
        self, removed: _Layers, added: _Layers, token: IdempotencyToken | None
    ) -> _Manifest:
        layers = {
            day: [
                name
                for name in self.layers.get(day, [])
                if name not in removed.get(day, [])
            ]
            + added.get(day, [])
            for day in sorted({*self.layers, *added})
        }
        layers = {day: names for day, names in layers.items() if names}
        sequence_numbers = (
            self.receipts
            if token is None
            else {**self.receipts, token.writer: token.number}
        )
        return _Manifest(
            self.schema, self.key, self.version + 1, layers, sequence_numbers
        )


class KeyedTable:
    """The table defined by ``spec`` under the ``root`` directory. It is created if it does not exist."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark, self.spec = spark, spec
        self._schema = StructType.fromDDL(spec.schema)
        self._layer_folder = Location(spark, root) / f"{spec.name}/layers"
        self._commits = Journal(Location(spark, root) / f"{spec.name}/commits")

        declared = _Manifest(self._schema.simpleString(), list(spec.key))
        if self._commits.latest() is None:
            # Another job may be creating the table concurrently.
            with suppress(FileExistsError):
                self._commits.publish(declared.version, asdict(declared))
        stored = self._manifest()
        if (stored.schema, stored.key) != (declared.schema, declared.key):
            raise ValueError(
                f"{root}/{spec.name} holds {stored.schema} by {stored.key}, not the declared table"
            )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Return one row per key for ``days`` (default: all). Single-layer partitions are read without a shuffle."""
        layers = self._manifest().layers_of(days)
        single_layer_df = self._scan(
            {day: names for day, names in layers.items() if len(names) == 1}
        )
        to_merge = {day: names for day, names in layers.items() if len(names) > 1}
        return (
            self._merged(self._scan(to_merge)).unionByName(single_layer_df)
            if to_merge
            else single_layer_df
        )

    def read_unmerged(self, days: Iterable[str] | None = None) -> DataFrame:
        """Return the unmerged rows for ``days`` (default: all), for callers that aggregate them anyway."""
        return self._scan(self._manifest().layers_of(days))

    def is_empty(self) -> bool:
        """Return whether the table has no rows, without running a Spark job."""
        return not self._manifest().layers

    def days(self, first: date = date.min, last: date = date.max) -> list[str]:
        """Return the stored partitions from ``first`` to ``last`` inclusive, as ISO dates."""
        return sorted(
            day
            for day in self._manifest().layers
            if first.isoformat() <= day <= last.isoformat()
        )

    def days_of(self, rows: DataFrame) -> list[str]:
        """Return the day partitions that ``rows`` would be written to."""
        days = rows.select(self._day()).distinct().select(col("day").cast("string"))
        return sorted(row.day for row in days.collect())

    def receipts(self) -> dict[str, int]:
        """Return the last committed sequence number of each writer that has used an idempotency token."""
        return self._manifest().receipts

    def upsert(self, rows: DataFrame, token: IdempotencyToken | None = None) -> None:
        """Merge ``rows`` into the table by key. Partitions with no incoming rows are left unchanged."""
        self.upsert_distinct(self._merged(rows), token)

    def upsert_distinct(
        self, rows: DataFrame, token: IdempotencyToken | None = None
    ) -> None:
        """Like `upsert`, but skip an aggregation by assuming that ``rows`` has unique keys."""
        self._commit(self._manifest(), {}, rows, token)
        for tier in itertools.count():
            manifest = self._manifest()
            if not (to_compact := manifest.crowded(LAYERS_PER_TIER, f"{tier}-")):
                return
            self._commit(
                manifest,
                to_compact,
                self._merged(self._scan(to_compact)),
                tier=tier + 1,
            )

    def replace(
        self,
        days: Iterable[str] | None,
        rows: DataFrame | None,
        token: IdempotencyToken | None = None,
    ) -> None:
        """Atomically drop ``days`` (``None`` for all) and write ``rows``, which must have unique keys."""
        manifest = self._manifest()
        self._commit(manifest, manifest.layers_of(days), rows, token)

    def compact(self) -> None:
        """Rewrite partitions with multiple layers so that they store one row per key."""
        manifest = self._manifest()
        if to_compact := manifest.crowded(2):
            self._commit(
                manifest,
                to_compact,
                self._merged(self._scan(to_compact)),
                tier="compact",
            )

    def unused_paths(self) -> list[str]:
        """Return the paths the current version does not need. They are safe to delete while no job uses the table."""
        return self._unused_layers() + self._commits.unused_paths()

    def purge(self) -> None:
        """Delete unreferenced layers written by this run; `unused_paths` lists the rest."""
        for path in self._unused_layers():
            Location(self.spark, path).release()
        for layer in self._layer_folder.names():
            if not self._contents(layer):
                (self._layer_folder / layer).release()

    def _unused_layers(self) -> list[str]:
        referenced_paths = set(self._paths(self._manifest().layers))
        all_paths = [
            path
            for layer in self._layer_folder.names()
            for path in self._paths(self._contents(layer))
        ]
        return [path for path in all_paths if path not in referenced_paths]

    def _manifest(self) -> _Manifest:
        return _Manifest(**self._commits.latest())

    def _commit(
        self,
        manifest: _Manifest,
        removed: _Layers,
        rows: DataFrame | None,
        token: IdempotencyToken | None = None,
        tier: int | str = 0,
    ) -> None:
        """Commit the version after ``manifest``. Fails if a concurrent writer has already committed that version."""
        if manifest.has(token):
            return
        added = (
            {}
            if rows is None
            else self._write_layer(rows, f"{tier}-{uuid.uuid4().hex}")
        )
        next_manifest = manifest.successor(removed, added, token)
        self._commits.publish(next_manifest.version, asdict(next_manifest))

    def _write_layer(self, rows: DataFrame, layer: str) -> _Layers:
        *leading_keys, last_key = self.spec.key
        (self._layer_folder / layer).reserve()
        (
            self._typed(rows)
            .select("*", self._day())
            # Rebalancing coalesces a small write into one file per day and splits large buckets across tasks.
            .withColumn("lane", pmod(xxhash64(self.spec.key[0]), lit(_LANES_PER_DAY)))
            .hint("rebalance", "day", "lane")
            .drop("lane")
            .sortWithinPartitions(
                "day",
                *leading_keys,
                desc(last_key) if self.spec.newest_first else last_key,
            )
            .write.options(**get_write_options(rows))
            .partitionBy("day")
            .parquet(f"{self._layer_folder.path}/{layer}")
        )
        return self._contents(layer)

    def _contents(self, layer: str) -> _Layers:
        names = (self._layer_folder / layer).names()
        return {
            name.removeprefix("day="): [layer]
            for name in names
            if name.startswith("day=")
        }

    def _paths(self, layers: _Layers) -> list[str]:
        return [
            f"{self._layer_folder.path}/{name}/day={day}"
            for day, names in layers.items()
            for name in names
        ]

    def _scan(self, layers: _Layers) -> DataFrame:
        if not layers:
            null_cols = [lit(None).alias(name) for name in self._schema.names]
            return self._typed(self.spark.range(0).select(null_cols)).limit(0)
        return self.spark.read.schema(self._schema).parquet(*self._paths(layers))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._typed(
            merge_by_key(rows, self.spec.key, *self.spec.rules)
            if self.spec.rules
            else rows
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            [
                col(column.name).cast(column.dataType.simpleString())
                for column in self._schema
            ]
        )

    def _day(self) -> Column:
        return (
            utc_date(self.spec.dated_by) if self.spec.dated_by else lit(_UNDATED)
        ).alias("day")
