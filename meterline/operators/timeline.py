"""Ordered window functions per key that stay balanced under key skew.

`Window.partitionBy(key)` sorts all rows of a key in one task. A `Timeline` splits each skewed key
into slices of consecutive rows, runs the window within each slice, and merges in what the earlier
(or later) slices contribute from a table with one row per slice. The results are identical to those
of a plain window. Unskewed keys are a single slice and need no such correction.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterline.operators.busy_keys import get_rows_per_task
from meterline.operators.frames import join_null_safe
from meterline.sources.folders import materialize

# A key is sliced if its row count exceeds both `get_rows_per_task` and one slice's share of all
# rows. The slice limit is `MAX_SLICES` or two per shuffle partition, whichever is greater, so an
# unsliced key is at most half a task's work and the lists of skewed keys and splits stay bounded.
MAX_SLICES = 10_000

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class _Aggregator:
    """An associative aggregation in the three forms slicing needs: running, per-slice and merge."""

    running: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    join: Callable[[Column, Column], Column]


def _make_fill_aggregator(select_by: Callable[[Column, Column], Column]) -> _Aggregator:
    return _Aggregator(
        running=lambda value: F.last(value, ignorenulls=True),
        of_slice=lambda value, order: select_by(
            value, F.when(value.isNotNull(), order)
        ),
        join=F.coalesce,
    )


_SUM = _Aggregator(
    F.sum,
    lambda value, _: F.sum(value),
    lambda local, carry: local + F.zeroifnull(carry),
)
_MAX = _Aggregator(F.max, lambda value, _: F.max(value), F.greatest)
_LAST = _make_fill_aggregator(F.max_by)
_FIRST = _make_fill_aggregator(F.min_by)


class _WindowFrame(Enum):
    """The rows of a key to aggregate, relative to the current row."""

    PREVIOUS = auto()
    BEFORE = auto()
    UP_TO = auto()
    NEXT = auto()
    FROM = auto()
    ALL = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """A column that `Timeline.annotate` computes from other rows of the same key."""

    value: Column
    fold: _Aggregator
    reach: _WindowFrame
    fields: tuple[str, ...] = ()

    def within_slice(self, window: WindowSpec, order: Sequence[str]) -> Column:
        """Compute the aggregate over the current row's slice only."""
        ordered_window = window.orderBy(*order)
        aggregate = self.fold.running(self.value)
        match self.reach:
            case _WindowFrame.PREVIOUS:
                return self._neighbour(F.lag, ordered_window)
            case _WindowFrame.BEFORE:
                return aggregate.over(_preceding_rows_window(ordered_window))
            case _WindowFrame.UP_TO:
                return aggregate.over(ordered_window)
            case _WindowFrame.NEXT:
                return self._neighbour(F.lead, ordered_window)
            case _WindowFrame.FROM:
                # Spark would rescan an unbounded following frame for each row, so sort in reverse.
                return aggregate.over(window.orderBy(*map(F.desc, order)))
            case _WindowFrame.ALL:
                return aggregate.over(window)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        """Compute the contribution of the key's other slices from one `summary` row per slice."""
        aggregate = self.fold.running(summary)
        if self.reach is _WindowFrame.ALL:
            return aggregate.over(window) - summary
        looks_ahead = self.reach in (_WindowFrame.NEXT, _WindowFrame.FROM)
        return aggregate.over(
            _preceding_rows_window(
                window.orderBy(F.desc(_SLICE_COLUMN) if looks_ahead else _SLICE_COLUMN)
            )
        )

    def _neighbour(
        self, shift: Callable[[Column], Column], ordered_window: WindowSpec
    ) -> Column:
        # Spark would build a shifted struct before the shuffle, and so sort its fields twice.
        fields = (
            shift(F.col(name)).over(ordered_window).alias(name) for name in self.fields
        )
        return F.when(shift(F.lit(True)).over(ordered_window), F.struct(*fields))


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column) -> RunningAggregate:
    """Return the running sum of a non-null value, including the current row and its ties."""
    return RunningAggregate(value, _SUM, _WindowFrame.UP_TO)


def grand_total(value: Column) -> RunningAggregate:
    """Return the sum of a non-null value over all rows of the key."""
    return RunningAggregate(value, _SUM, _WindowFrame.ALL)


def position() -> RunningAggregate:
    """Return the 1-based row number within the key. Tied rows all get their highest number."""
    return total(F.lit(1))


def max_preceding(value: Column) -> RunningAggregate:
    """Return the maximum value over the preceding rows."""
    return RunningAggregate(value, _MAX, _WindowFrame.BEFORE)


def forward_fill(value: Column) -> RunningAggregate:
    """Return the nearest non-null value at or before the current row."""
    return RunningAggregate(value, _LAST, _WindowFrame.UP_TO)


def backward_fill(value: Column) -> RunningAggregate:
    """Return the nearest non-null value at or after the current row."""
    return RunningAggregate(value, _FIRST, _WindowFrame.FROM)


def previous_row(*columns: str) -> RunningAggregate:
    """Return a struct of the previous row's columns, or null for a key's first row."""
    return RunningAggregate(F.struct(*columns), _LAST, _WindowFrame.PREVIOUS, columns)


def next_row(*columns: str) -> RunningAggregate:
    """Return a struct of the next row's columns, or null for a key's last row."""
    return RunningAggregate(F.struct(*columns), _FIRST, _WindowFrame.NEXT, columns)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Chained steps share one slicing and one shuffle."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_large_keys: bool
    is_annotated: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        expand: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Timeline":
        """Materialize `df`, detect its skewed keys and split them into slices.

        Null is a valid key. The `order` columns must be non-null numbers, booleans or timestamps.
        `expand` may explode each row into a few with the same key, which are not materialized.
        """
        df = materialize(df)
        is_skewed, num_slices = _find_skewed_keys(df, keys)
        df = expand(df) if expand else df
        if not num_slices:
            return cls(
                df.withColumn(_SLICE_COLUMN, F.lit(0)), tuple(keys), tuple(order), False
            )
        return cls(
            _assign_slices(df, is_skewed, order, num_slices),
            tuple(keys),
            tuple(order),
            True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by `condition`; later steps see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def annotate(self, **columns: RunningAggregate) -> "Timeline":
        """Add columns that depend on the rows before or after each row."""
        if self.is_annotated:
            # Sliced rows are read twice below, so materialize to avoid recomputing earlier windows.
            materialized = replace(
                self, sliced=materialize(self.sliced), is_annotated=False
            )
            return materialized.annotate(**columns)
        window = Window.partitionBy(*self.keys, _SLICE_COLUMN)
        local_values = {
            name: agg.within_slice(window, self.order) for name, agg in columns.items()
        }
        annotated = self.sliced.withColumns(local_values)
        if not self.has_large_keys:
            return replace(self, sliced=annotated)
        carried = materialize(self._from_other_slices(columns))
        merged_values = {
            name: agg.fold.join(F.col(name), F.col("_carried")[name])
            for name, agg in columns.items()
        }
        joined = join_null_safe(annotated, carried, (*self.keys, _SLICE_COLUMN), "left")
        return replace(
            self,
            sliced=joined.withColumns(merged_values).drop("_carried"),
            is_annotated=True,
        )

    def _from_other_slices(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Return, for each slice of a skewed key, the contribution of the key's other slices."""
        order = F.struct(*self.order)
        window = Window.partitionBy(*self.keys)
        summaries, carried = [], []
        for name, agg in columns.items():
            summaries.append(agg.fold.of_slice(agg.value, order).alias(name))
            carried.append(agg.from_other_slices(F.col(name), window).alias(name))
        return (
            self.sliced.where(F.col(_SLICE_COLUMN) > 0)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*summaries)
            .select(*self.keys, _SLICE_COLUMN, F.struct(*carried).alias("_carried"))
        )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return a predicate matching skewed keys and the number of slices they need (0 if none).

    Keys are identified by hash. A collision only causes a key to be sliced unnecessarily.
    """
    spark = df.sparkSession
    rows_per_slice = get_rows_per_task(df)
    max_slices = max(
        MAX_SLICES, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    key_hash = F.xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key_hash")).agg(F.count("*").alias("size"))
    skewed_keys = (
        key_counts.where(F.col("size") > rows_per_slice)
        .orderBy(F.desc("size"))
        .take(max_slices)
    )
    if skewed_keys:
        rows_per_slice = max(rows_per_slice, df.count() / max_slices)
        skewed_keys = [key for key in skewed_keys if key.size > rows_per_slice]
    if not skewed_keys:
        return F.lit(False), 0
    required_slices = math.ceil(sum(key.size for key in skewed_keys) / rows_per_slice)
    num_slices = min(
        max(required_slices, 4 * spark.sparkContext.defaultParallelism), max_slices
    )
    return key_hash.isin([key.key_hash for key in skewed_keys]), num_slices


def _assign_slices(
    df: DataFrame, is_skewed: Column, order: Sequence[str], num_slices: int
) -> DataFrame:
    """Add slice numbers: 0 for unskewed keys, otherwise positive and increasing in sort order.

    Slice boundaries are quantiles of the first order column. A value that fills more than one slice
    gets its own bucket, which is split further by the next order column.
    """
    df = df.withColumns(
        {_SLICE_COLUMN: is_skewed.cast("bigint"), "_crowded": is_skewed}
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    for name in order:
        value = (
            F.unix_micros(name) if dict(df.dtypes)[name] == "timestamp" else F.col(name)
        )
        df = df.withColumn("_value", value.cast("double"))
        quantiles = Counter(
            df.where("_crowded").approxQuantile(
                "_value", probabilities, 0.1 / num_slices
            )
        )
        # From 2**53 upward, distinct integers can map to the same double.
        ties = [
            quantile
            for quantile, count in quantiles.items()
            if count > 1 and abs(quantile) < 2**53
        ]
        splits = {
            -math.inf,
            *quantiles,
            *(math.nextafter(tie, math.inf) for tie in ties),
            math.inf,
        }
        bucketizer = Bucketizer(
            splits=sorted(splits), inputCol="_value", outputCol="_bucket"
        )
        bucket = F.when(F.col("_crowded"), F.col("_bucket").cast("bigint")).otherwise(0)
        refined_cols = {
            _SLICE_COLUMN: F.col(_SLICE_COLUMN) * len(splits) + bucket,
            "_crowded": F.col("_crowded") & F.col("_value").isin(ties),
        }
        df = (
            bucketizer.transform(df).withColumns(refined_cols).drop("_value", "_bucket")
        )
        if not ties:
            break
    return df.drop("_crowded")
