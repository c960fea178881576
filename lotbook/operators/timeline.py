"""Skew-tolerant running aggregates over ordered histories.

A window partitioned by ticker sends a ticker's entire history to one task. Salting does not
help, because order matters. A :class:`Timeline` instead splits long histories into consecutive
*blocks* at sampled boundaries. Each block is processed by its own task, then combined with the
carry-over from preceding blocks. Normal-sized histories stay in one block, and without skew the
plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lag,
    last,
    least,
    lit,
    max_by,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from lotbook.operators.relational import join_null_safe
from lotbook.operators.skew import SAMPLES_PER_BLOCK, detect_skew
from lotbook.session import materialize

BLOCK = "_block"
SPLIT = "_split"


@dataclass(frozen=True)
class RunningMeasure:
    """A running aggregate that can be computed per block and merged across blocks.

    Attributes:
        within: Computes the block-local value, given the block's ordered window.
        summary: Aggregates a block to a single value, given each row's sort key.
        carry: Aggregates the named summary column over the frame of all preceding blocks.
        combine: Merges the carry-over (null in the first block) with the block-local value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column) -> RunningMeasure:
    """Return the running sum of a non-null column."""
    return RunningMeasure(
        within=lambda window: F.sum(value).over(cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda name, frame: F.sum(name).over(frame),
        combine=lambda carried, local: coalesce(carried + local, local),
    )


def strict_running_sum(value: Column) -> RunningMeasure:
    """Return a running sum that is null from the first null input onward."""

    def build_state(amount: Column, has_no_nulls: Column) -> Column:
        return struct(amount.alias("sum"), has_no_nulls.alias("is_whole"))

    def within(window: WindowSpec) -> Column:
        frame = cumulative_frame(window)
        return when(F.min(value.isNotNull()).over(frame), F.sum(value).over(frame))

    def carry(name: str, frame: WindowSpec) -> Column:
        return build_state(
            F.sum(f"{name}.sum").over(frame), F.min(f"{name}.is_whole").over(frame)
        )

    def combine(carried: Column, local: Column) -> Column:
        has_no_nulls = carried["is_whole"]
        return when(has_no_nulls.isNull(), local).when(
            has_no_nulls, carried["sum"] + local
        )

    return RunningMeasure(
        within,
        lambda _: build_state(F.sum(value), F.min(value.isNotNull())),
        carry,
        combine,
    )


def running_row_number() -> RunningMeasure:
    """Return the 1-based row number within each history."""
    return total(lit(1))


def running_min(value: Column) -> RunningMeasure:
    """Return the running minimum."""
    return RunningMeasure(
        within=lambda window: F.min(value).over(cumulative_frame(window)),
        summary=lambda sort_key: F.min(value),
        carry=lambda name, frame: F.min(name).over(frame),
        combine=least,
    )


def previous_value(value: Column) -> RunningMeasure:
    """Return the previous row's value (null on the first row). Wrap nullable values in a struct."""
    return RunningMeasure(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda name, frame: last(name).over(frame),
        combine=lambda carried, local: coalesce(local, carried),
    )


@dataclass(frozen=True)
class Timeline:
    """The sort order and block boundaries of histories partitioned by ``keys``.

    ``order`` must be unique within a key. Results do not depend on the block boundaries, so a
    timeline planned on a base table can be reused for DataFrames derived from it.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Sample the key and order columns of ``rows`` to choose block boundaries for hot keys."""
        keys, order = tuple(keys), tuple(order)
        skew = detect_skew(rows, keys)
        if skew is None:
            return cls(keys, order)
        stride = min(SAMPLES_PER_BLOCK, skew.block_rows)
        # Halve the threshold to allow for variance between this sample and the one in detect_skew.
        min_boundaries = skew.hot_rows // skew.block_rows // 2
        boundaries = materialize(
            rows.select(*keys, *order)
            .sample(stride / skew.block_rows, seed=1)
            .withColumn(
                "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            .filter(col("rank") % stride == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
            .filter(size("_cuts") >= min_boundaries)
        )
        max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0]
        return (
            cls(keys, order, boundaries, max_boundaries)
            if max_boundaries
            else cls(keys, order)
        )

    @property
    def is_split(self) -> bool:
        """Whether any history has more than one block."""
        return self.cuts is not None

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, SPLIT, BLOCK] if self.is_split else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the rows of one block."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """The ordered window over a history's blocks, for DataFrames with one row per block."""
        return Window.partitionBy(*self.keys, SPLIT).orderBy(BLOCK)

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add the block columns that the other methods expect. This does not shuffle."""
        if not self.is_split:
            return rows
        if self.keys:
            joined = join_null_safe(rows, broadcast(self.cuts), self.keys, "left")
        else:
            joined = rows.withColumn("_cuts", self.cuts.scalar())
        joined = joined.withColumns(
            {
                SPLIT: col("_cuts").isNotNull(),
                BLOCK: lit(0),
                "_place": struct(*self.order),
            }
        )
        # Binary search for the block index: the number of boundaries at or before the row.
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached = get("_cuts", col(BLOCK) + (2**bit - 1)) <= col("_place")
            joined = joined.withColumn(
                BLOCK, col(BLOCK) + when(reached, 2**bit).otherwise(0)
            )
        # The explode stops the optimizer from inlining the steps, which takes exponential time.
        return joined.drop("_cuts", "_place").withColumn(BLOCK, explode(array(BLOCK)))

    def join_blocks(
        self, rows: DataFrame, per_block: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Left join ``rows`` to block-level data for the split histories.

        The number of these blocks is capped regardless of input size, so it is safe to broadcast.
        """
        return join_null_safe(
            rows, broadcast(per_block), self.block_keys, "left", where
        )

    def running(
        self, rows: DataFrame, by_range: bool = False, **measures: RunningMeasure
    ) -> DataFrame:
        """Add each measure, computed over full histories, to the output of :meth:`cut`.

        With ``by_range``, blocks are range partitioned instead of hash partitioned.
        """
        blocks = (
            rows.repartitionByRange(*self.block_keys)
            if by_range and self.block_keys
            else rows
        )
        local_df = blocks.withColumns(
            {name: measure.within(self.window) for name, measure in measures.items()}
        )
        return self.carry_over(local_df, rows, **measures)

    def carry_over(
        self, local_df: DataFrame, rows: DataFrame, **measures: RunningMeasure
    ) -> DataFrame:
        """Merge the block-local measures in ``local_df`` with the carry-over from earlier blocks.

        The carry-over is computed from ``rows``, which only needs to contain the split histories.
        """
        if not (self.is_split and measures):
            return local_df
        sort_key = struct(*self.order)
        frame = preceding_frame(self.across_blocks)
        carry_specs = {
            f"_carried_{name}": measure for name, measure in measures.items()
        }
        carry_df = (
            rows.filter(SPLIT)
            .groupBy(*self.block_keys)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in carry_specs.items()
                )
            )
            .withColumns(
                {
                    name: measure.carry(name, frame)
                    for name, measure in carry_specs.items()
                }
            )
        )
        merged_cols = {
            name: measure.combine(col(f"_carried_{name}"), col(name))
            for name, measure in measures.items()
        }
        return (
            self.join_blocks(local_df, carry_df)
            .withColumns(merged_cols)
            .drop(*carry_specs)
        )

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if :meth:`running` will read it twice."""
        return materialize(rows) if self.is_split else rows

    def line(self, index_in_block: Column) -> Column:
        """Convert a block-local index into one that increases monotonically across the history."""
        index = index_in_block.cast("long")
        return (
            shiftleft(col(BLOCK).cast("long"), 40) + index if self.is_split else index
        )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningMeasure,
) -> DataFrame:
    """Add running measures per key in ``order``. Without keys, all rows form one history."""
    timeline = Timeline.plan(rows, keys, order)
    return timeline.running(timeline.cut(rows), **measures).drop(SPLIT, BLOCK)


def sort_and_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort rows globally and add the row number within each key as ``position``.

    Blocks are range partitioned, so sorting and numbering share one shuffle.
    """
    timeline = Timeline.plan(rows, keys, order)
    numbered = timeline.running(
        timeline.cut(rows), by_range=True, position=running_row_number()
    )
    return numbered.sortWithinPartitions(*timeline.block_keys, *order).drop(
        SPLIT, BLOCK
    )
