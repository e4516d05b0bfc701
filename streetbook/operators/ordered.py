"""Window functions for groups too large for one task.

A window moves each of its groups into a single task. Here the rows are range-partitioned instead,
which splits even one huge group into evenly sized partitions. The window runs within each
partition, and a summary with one row per partition propagates results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetbook.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


class RangePartitionedRows:
    """A DataFrame range-partitioned by the ``order`` columns, which must uniquely identify a row.

    The partitions are materialized once, because their bounds come from a sample and would differ
    between evaluations. Each method adds columns to :attr:`rows` and can build on earlier ones.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]) -> None:
        self._order = list(order)
        self._rows = self._slices = materialize(
            df.repartitionByRange(*order).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def add_previous(
        self, aliases: Mapping[str, str], within: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Add columns from the previous row under the given ``aliases``, like ``lag``.

        ``within`` lists the leading order columns that define a group; its first row gets nulls.
        """
        return self._add_neighbour(aliases, within, offset=-1)

    def add_next(
        self, aliases: Mapping[str, str], within: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Add columns from the next row, like ``lead``. See :meth:`add_previous`."""
        return self._add_neighbour(aliases, within, offset=1)

    def add_running_totals(self, amounts: Mapping[str, Column]) -> RangePartitionedRows:
        """Add the cumulative sum of each amount, up to and including the current row."""
        totals = self._rows.groupBy(_SLICE_COLUMN).agg(
            *(F.sum(a).alias(n) for n, a in amounts.items())
        )
        preceding_window = Window.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_over = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
        )
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            name: F.sum(amount).over(running_window)
            + F.coalesce(F.col("_carried")[name], F.lit(0))
            for name, amount in amounts.items()
        }
        self._rows = (
            self._with_carried(totals, carry_over)
            .withColumns(running_totals)
            .drop("_carried")
        )
        return self

    def add_nearest(
        self, column: str, ffill_col: str, bfill_col: str, within: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Forward-fill ``column`` into ``ffill_col`` and backward-fill it into ``bfill_col``.

        ``within`` lists the leading order columns that define a group; fills never cross groups.
        """
        non_null_entry = F.when(
            F.col(column).isNotNull(), F.struct(*self._order, column)
        )
        for name, agg_fn, direction in (
            (ffill_col, F.max, F.asc),
            (bfill_col, F.min, F.desc),
        ):
            boundaries = self._slices.groupBy(_SLICE_COLUMN).agg(
                agg_fn(non_null_entry).alias("edge")
            )
            preceding_window = Window.orderBy(direction(_SLICE_COLUMN)).rowsBetween(
                Window.unboundedPreceding, -1
            )
            running_window = Window.partitionBy(_SLICE_COLUMN).orderBy(
                *map(direction, self._order)
            )
            df = self._with_carried(boundaries, agg_fn("edge").over(preceding_window))
            nearest = F.coalesce(
                agg_fn(non_null_entry).over(running_window), "_carried"
            )
            self._copy_from(df, nearest, {column: name}, within)
        return self

    def _add_neighbour(
        self, aliases: Mapping[str, str], within: Sequence[str], offset: int
    ) -> RangePartitionedRows:
        payload = F.struct(*dict.fromkeys([*within, *aliases]))
        boundary_agg = F.min_by if offset > 0 else F.max_by
        boundaries = self._rows.groupBy(_SLICE_COLUMN).agg(
            boundary_agg(payload, F.struct(*self._order)).alias("edge")
        )
        df = self._with_carried(
            boundaries, F.lead("edge", offset).over(Window.orderBy(_SLICE_COLUMN))
        )
        neighbour = F.coalesce(
            F.lead(payload, offset).over(self._in_slice(*within)), "_carried"
        )
        self._copy_from(df, neighbour, aliases, within)
        return self

    def _copy_from(
        self,
        df: DataFrame,
        neighbour: Column,
        aliases: Mapping[str, str],
        within: Sequence[str],
    ) -> None:
        same_group = F.lit(True)
        for key in within:
            same_group &= F.col("_neighbour")[key].eqNullSafe(F.col(key))
        new_columns = {
            new: F.when(same_group, F.col("_neighbour")[old])
            for old, new in aliases.items()
        }
        df = df.withColumn("_neighbour", neighbour).withColumns(new_columns)
        self._rows = df.drop("_neighbour", "_carried")

    def _in_slice(self, *keys: str):
        return Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*self._order)

    def _with_carried(self, summary: DataFrame, carry_over: Column) -> DataFrame:
        # Safe to broadcast: the summary has one row per shuffle partition, regardless of data size.
        per_partition = F.broadcast(
            summary.select(_SLICE_COLUMN, carry_over.alias("_carried"))
        )
        return self._rows.join(per_partition, _SLICE_COLUMN, "left")
