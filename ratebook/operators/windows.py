"""Window functions that stay parallel when the partition keys are skewed."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from ratebook.operators.skew import find_hot_groups, is_hot_key, join_lookup
from ratebook.session import parallelism
from ratebook.sources.scratch import materialize

_BLOCKS_PER_CORE = 4
_PRECEDING_ROWS = "({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows before or after the current row; null if they have no values.

    ``window_function`` is a SQL template that computes it from ``value``. ``summarize``
    reduces a block's values, given their sort positions, to a partial aggregate. ``combine``
    merges the result from a row's own block with the result from the other blocks.
    """

    value: str
    window_function: str
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(
        self, keys: Sequence[str], order: Sequence[str], value: str | None = None
    ) -> Column:
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
        return expr(
            self.window_function.format(value=value or self.value, window=window)
        )


def previous(value: str) -> RunningAggregate:
    """Build an aggregate for the nearest preceding non-null value."""
    return RunningAggregate(
        value, "lag({value}) IGNORE NULLS OVER ({window})", max_by, coalesce
    )


def following(value: str) -> RunningAggregate:
    """Build an aggregate for the nearest following non-null value."""
    return RunningAggregate(
        value, "lead({value}) IGNORE NULLS OVER ({window})", min_by, coalesce
    )


def sum_before(value: str) -> RunningAggregate:
    """Build a running sum that excludes the current row."""
    return RunningAggregate(
        value,
        "sum({value}) OVER " + _PRECEDING_ROWS,
        lambda values, _: F.sum(values),
        lambda local_sum, offset: coalesce(local_sum + offset, local_sum, offset),
    )


def max_before(value: str) -> RunningAggregate:
    """Build a running maximum that excludes the current row."""
    return RunningAggregate(
        value,
        "max({value}) OVER " + _PRECEDING_ROWS,
        lambda values, _: F.max(values),
        greatest,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """An ordered window that splits hot groups across tasks.

    Without ``hot`` groups, ``scan`` is a plain window. Otherwise the rows are range-partitioned,
    which splits each hot group into blocks of consecutive rows. The window then runs per block and
    is combined with partial aggregates from the other blocks. Block boundaries affect only how the
    work is distributed, never the result.

    Null is treated as a regular key value. ``order`` must be unique within each scanned group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: Collection[int]

    @classmethod
    def of(
        cls, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Detect hot groups from a cheap-to-read DataFrame with the same keys as the scan input."""
        return cls(keys, order, find_hot_groups(reference_df, keys))

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column for each named running aggregate."""
        if not self.hot:
            return rows.withColumns(
                {
                    name: agg.over(self.keys, self.order)
                    for name, agg in aggregates.items()
                }
            )

        blocks = self._cut_into_blocks(rows)
        block_keys = [*self.keys, "_block"]
        # Safe to broadcast: only groups spanning blocks appear, at most two rows per partition.
        cross_block_aggs = broadcast(self._from_other_blocks(blocks, aggregates))
        combined = {
            name: agg.combine(agg.over(block_keys, self.order), col(f"_carried.{name}"))
            for name, agg in aggregates.items()
        }
        return (
            join_lookup(blocks, cross_block_aggs, block_keys, match_nulls=True)
            .withColumns(combined)
            .drop("_block", "_carried")
        )

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        counted = self.scan(rows, **{output_col: sum_before("1")})
        return counted.withColumn(output_col, expr(f"zeroifnull({output_col}) + 1"))

    def _cut_into_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign block ids within hot groups, materializing so every consumer sees the same ids."""
        spark = rows.sparkSession
        n_blocks = max(
            parallelism(spark), _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        is_hot = expr(is_hot_key(self.keys, self.hot))
        partitioned = rows.repartitionByRange(n_blocks, *self.keys, *self.order)
        return materialize(
            partitioned.withColumn("_block", when(is_hot, spark_partition_id()))
        )

    def _from_other_blocks(
        self, blocks: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        def summarize_block(agg: RunningAggregate) -> Column:
            value = expr(agg.value)
            return agg.summarize(value, when(value.isNotNull(), struct(*self.order)))

        block_summaries = (
            blocks.filter("_block IS NOT NULL")
            .groupBy(*self.keys, "_block")
            .agg(
                *(summarize_block(agg).alias(name) for name, agg in aggregates.items())
            )
        )
        cross_block_cols = [
            agg.over(self.keys, ["_block"], name).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            block_summaries.withColumn("_carried", struct(*cross_block_cols))
            .withColumn("n_blocks", count("*").over(Window.partitionBy(*self.keys)))
            .filter("n_blocks > 1")
            .select(*self.keys, "_block", "_carried")
        )
