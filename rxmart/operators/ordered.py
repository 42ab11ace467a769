"""Running aggregates and lag/lead values within groups of any size.

A window function shuffles all rows of a group to one task. If a group is too large for that, the
rows are range-partitioned into slices of similar size. The window runs within each slice, and the
result is combined with one summary row for the preceding or following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from rxmart.functions.measures import or_zero
from rxmart.functions.text import ColumnOrName
from rxmart.operators.aggregation import row_count
from rxmart.operators.skew import find_hot_buckets
from rxmart.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row within its group."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    looks_back: bool

    def over(self, value: ColumnOrName, keys: Sequence[str], order: str) -> Column:
        """Aggregate ``value`` over a window that excludes the current row.

        Following rows use a preceding frame in reverse order, which Spark evaluates in one pass.
        """
        window = Window.partitionBy(*keys).orderBy(
            order if self.looks_back else desc(order)
        )
        result = self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return or_zero(result) if self.aggregate is F.sum else result


def _add(left: Column, right: Column) -> Column:
    return left + or_zero(right)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, looks_back=True)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Sum over the following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, looks_back=False)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the preceding rows.

    For a struct whose first field is the order column, this is the previous row, like ``lag``.
    """
    return RunningAggregate(value, F.max, greatest, looks_back=True)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum over the preceding rows.

    For a struct whose first field is the order column, this is the group's first row.
    """
    return RunningAggregate(value, F.min, least, looks_back=True)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum over the following rows. On the order column, this acts like ``lead``."""
    return RunningAggregate(value, F.min, least, looks_back=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by a column that is unique within each group."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: str
    is_sliced: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: str) -> OrderedGroups:
        """Materialize ``df``, and slice it if any group is too large for a single task."""
        rows = materialize(df.withColumn("_slice", lit(0)))
        if find_hot_buckets(rows, keys):
            return cls.sliced(rows, keys, order)
        return cls(rows, tuple(keys), order, is_sliced=False)

    @classmethod
    def sliced(cls, df: DataFrame, keys: Sequence[str], order: str) -> OrderedGroups:
        """Range-partition ``df`` into slices, for groups known to be large. Reads ``df`` twice."""
        # Range boundaries vary between runs, so materialize to keep the slice IDs stable.
        partitioned_df = df.repartitionByRange(*keys, order)
        rows = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
        return cls(rows, tuple(keys), order, is_sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The rows, including any running aggregates added so far."""
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent aggregates use only the rows that match."""
        return replace(self, _rows=self._rows.where(condition))

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add the named running aggregates."""
        slice_keys = [*self.keys, "_slice"]
        rows = self._rows.withColumns(
            {
                name: agg.over(agg.value, slice_keys, self.order)
                for name, agg in columns.items()
            }
        )
        if self.is_sliced:
            # Only a slice's first and last groups can span slices: at most two rows per slice.
            carry_df = broadcast(self._from_other_slices(columns))
            rows = rows.join(carry_df, struct(*slice_keys) == col("_part"), "left")
            combined_cols = {
                name: agg.combine(col(name), col(f"_carried.{name}"))
                for name, agg in columns.items()
            }
            rows = rows.withColumns(combined_cols).drop("_part", "_carried")
        return replace(self, _rows=rows)

    def _from_other_slices(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a multi-slice group, aggregate its preceding or following slices."""
        partial_df = self._rows.groupBy(*self.keys, "_slice").agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()]
        )
        carried = [
            agg.over(name, self.keys, "_slice").alias(name)
            for name, agg in columns.items()
        ]
        summaries = partial_df.select(
            struct(*self.keys, "_slice").alias("_part"),
            struct(*carried).alias("_carried"),
            count("*").over(Window.partitionBy(*self.keys)).alias("_parts"),
        )
        return summaries.where("_parts > 1").drop("_parts")


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for an even count."""
    histogram = row_count(df.where(col(column).isNotNull()), [*keys, column], "copies")
    ordered = OrderedGroups.of(histogram, keys, column).with_running(
        below=sum_before("copies"), above=sum_after("copies")
    )
    middle_df = ordered.rows.where(F.abs(col("below") - col("above")) <= col("copies"))
    return middle_df.groupBy(*keys).agg(
        ((F.min(column) + F.max(column)) / 2).alias(output_col)
    )


def rank_descending(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Rank rows from 1 by ``column`` descending, nulls last. Ties share a rank and leave gaps."""
    histogram = row_count(df.select(col(column).alias("_value")), ["_value"], "copies")
    ordered = OrderedGroups.of(histogram, [], "_value").with_running(
        above=sum_after("copies")
    )
    ranks = ordered.rows.select(
        "_value", (col("above") + 1).cast("int").alias(output_col)
    )
    return df.join(ranks, col(column).eqNullSafe(col("_value"))).drop("_value")


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global zero-based row number, ascending by ``order``, which must have no ties."""
    ordered = OrderedGroups.of(df.withColumn("_place", struct(*order)), [], "_place")
    return ordered.with_running(**{output_col: sum_before(lit(1))}).rows.drop("_place")
