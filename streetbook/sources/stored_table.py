"""Append-only, merge-on-read Parquet tables whose write cost scales with the size of the update."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.operators.relational import join_lookup_table
from streetbook.sources.filesystem import StoragePath
from streetbook.sources.scratch import write_table

COMPACT_AFTER = 64

_SNAPSHOT, _DELTA = "snapshot", "delta"


@dataclass(frozen=True)
class StoredTable:
    """A snapshot and its subsequent deltas, stored as numbered Parquet directories under ``path``.

    Each key resolves to the rows with its highest ``version``, with ties broken by the latest
    directory, so replayed or out-of-order appends do not change the result. In addition to the
    ``schema`` columns, each row has a ``live`` flag; rows where it is false are tombstones.

    A directory is visible once it has a ``_SUCCESS`` marker and is immutable from then on. One left
    incomplete by an interrupted job is rewritten. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Return the current live rows, or an empty DataFrame if nothing has been written."""
        return self._resolved().filter("live").drop("live")

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` as its snapshot. Versions may be null."""
        self._write(df, _SNAPSHOT)

    def append(self, updates: DataFrame) -> DataFrame:
        """Append ``updates`` as a delta and read it back. Each key must have a single version."""
        if StoragePath(
            self.spark, self._folder(self._next_number(), _SNAPSHOT)
        ).exists():
            self.compact(min_deltas=0)
        return self._write(updates, _DELTA)

    def newer(self, updates: DataFrame) -> DataFrame:
        """Return the ``updates`` that are newer than any stored version of their key."""
        if not self.exists():
            return updates
        stored_version = F.struct(
            *(F.col("newest")[name].alias(name) for name in self.version)
        )
        is_stale = stored_version >= F.struct(*self.version)
        return join_lookup_table(
            updates, self._newest(), self.key, "left_anti", is_stale
        )

    def compact(self, min_deltas: int = COMPACT_AFTER) -> None:
        """Compact the table into a new snapshot if it has at least ``min_deltas`` deltas.

        Directories older than a snapshot are no longer read and can be deleted at any time.
        """
        if sum(name.endswith(_DELTA) for name in self._current_folders()) >= min_deltas:
            # Retain tombstones only in versioned tables, where an older version can still arrive.
            self.create(self._resolved().filter(F.col("live") | bool(self.version)))

    def _current_folders(self) -> list[str]:
        names = sorted(StoragePath(self.spark, self.path).complete_folders())
        snapshot_indices = [
            i for i, name in enumerate(names) if name.endswith(_SNAPSHOT)
        ]
        return names[max(snapshot_indices, default=0) :]

    def _next_number(self) -> int:
        return (
            max(
                (int(name.split("-")[0]) for name in self._current_folders()),
                default=-1,
            )
            + 1
        )

    def _folder(self, seq_no: int, kind: str) -> str:
        return f"{self.path}/{seq_no:010}-{kind}"

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        seq_no = self._next_number()
        # Snapshot rows get a null delta number, so they rank below all deltas of the same version.
        delta_no = F.lit(seq_no if kind == _DELTA else None).cast("bigint")
        written_df = write_table(
            df.withColumn("delta", delta_no), self._folder(seq_no, kind)
        )
        return written_df.drop("delta")

    def _stored(self) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in self._current_folders()]
        reader = self.spark.read.schema(f"{self.schema}, live boolean, delta bigint")
        return reader.parquet(*paths)

    def _stamp(self) -> Column:
        return F.struct(*self.version, "delta")

    def _newest(self) -> DataFrame:
        """Return the highest (version, delta) per updated key, without shuffling other keys."""
        updated_df = self._stored().filter(
            F.col([*self.version, "delta"][0]).isNotNull()
        )
        return updated_df.groupBy(*self.key).agg(F.max(self._stamp()).alias("newest"))

    def _resolved(self) -> DataFrame:
        is_stale = self._stamp() < F.col("newest")
        return join_lookup_table(
            self._stored(), self._newest(), self.key, "left_anti", is_stale
        ).drop("delta")
