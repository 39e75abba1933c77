"""Row numbering and window functions that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapledger.storage.workspace import materialize

RANGE_ID_COLUMN = "_range"


def with_global_row_number(
    df: DataFrame, order_columns: Sequence[str], name: str
) -> DataFrame:
    """Sort all rows by `order_columns`, which must form a unique key, and number them from 1.

    Each range partition numbers its own rows. Only one summary row per partition is collected to compute offsets.
    """
    partitioned = df.repartitionByRange(*order_columns).sortWithinPartitions(
        *order_columns
    )
    partitioned = materialize(
        partitioned.withColumns(
            {
                RANGE_ID_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    range_stats = sorted(
        partitioned.groupBy(RANGE_ID_COLUMN).agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (range_stats[-1][RANGE_ID_COLUMN] + 1 if range_stats else 1)
    for (range_id, min_id, _), start in zip(
        range_stats, accumulate((size for *_, size in range_stats), initial=1)
    ):
        offsets[range_id] = start - min_id
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{RANGE_ID_COLUMN}]"
    )
    return partitioned.withColumn(name, F.expr(f"{name} + {offset_sql}")).drop(
        RANGE_ID_COLUMN
    )


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Window functions over ordered groups of any size.

    Rows are range-partitioned about evenly by the group and order columns, so a large group spans many
    ranges. Each function runs as a local window per group and range, then combines the result with a
    carry value from the group's other ranges. A carry exists only where a range boundary splits a group,
    so there are fewer carries than ranges and they are safe to broadcast.

    Attributes:
        rows: The rows, each with its range partition ID in `RANGE_ID_COLUMN`.
    """

    rows: DataFrame
    group: tuple[str, ...]
    order: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_columns: Sequence[str],
        order_column: str,
        n_ranges: int | None = None,
    ) -> RangePartitionedWindow:
        """Range-partition and materialize `df`. `order_column` must be non-null and unique within a group.

        If `n_ranges` is omitted, Spark chooses the partition count from the data size.
        """
        keys = [*group_columns, order_column]
        partitioned = (
            df.repartitionByRange(n_ranges, *keys)
            if n_ranges
            else df.repartitionByRange(*keys)
        )
        return cls(
            materialize(
                partitioned.withColumn(RANGE_ID_COLUMN, F.spark_partition_id())
            ),
            tuple(group_columns),
            order_column,
        )

    def where(self, condition: Column) -> RangePartitionedWindow:
        """Filter the rows and materialize the result so that subsequent window functions reuse it."""
        return replace(self, rows=materialize(self.rows.where(condition)))

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the range ID to each row of `df`, whose group and order values must match a row of this window.

        Only each range's lower bound is collected. Each row binary-searches those bounds, which avoids a shuffle.
        """
        key = F.struct(*self.group, self.order)
        min_keys = self.rows.groupBy(RANGE_ID_COLUMN).agg(F.min(key).alias("key"))
        bounds = sorted(min_keys.collect())
        if len(bounds) < 2:
            return df.withColumn(
                RANGE_ID_COLUMN, F.lit(bounds[0][RANGE_ID_COLUMN] if bounds else 0)
            )
        key_type = min_keys.schema["key"].dataType.toNullable()
        bound_keys = F.array(
            *(F.struct(*map(F.lit, min_key)).cast(key_type) for _, min_key in bounds)
        )
        df = df.withColumns({"_key": key, RANGE_ID_COLUMN: F.lit(0)})
        index = F.col(RANGE_ID_COLUMN)
        for power in reversed(range((len(bounds) - 1).bit_length())):
            probe = index + 2**power
            df = df.withColumn(
                RANGE_ID_COLUMN,
                F.when(F.col("_key") >= F.get(bound_keys, probe), probe).otherwise(
                    index
                ),
            )
        return df.withColumn(
            RANGE_ID_COLUMN, F.get(F.lit([range_id for range_id, _ in bounds]), index)
        ).drop("_key")

    def with_sum_before(self, name: str, column: str) -> RangePartitionedWindow:
        """Add the running sum of `column` over the group's preceding rows, or 0 for the first row."""
        preceding = (Window.unboundedPreceding, -1)
        carry = F.sum(F.sum(column)).over(self._across().rowsBetween(*preceding))
        local = F.sum(column).over(self._within().rowsBetween(*preceding))
        return self._with(
            name, local, carry, "coalesce(_local, 0) + coalesce(_carry, 0)"
        )

    def with_previous(self, name: str, column: str) -> RangePartitionedWindow:
        """Add the lag of `column` within the group, or null for the first row. `column` must be non-null."""
        carry = F.lag(F.max_by(column, self.order)).over(self._across())
        return self._with(
            name, F.lag(column).over(self._within()), carry, "coalesce(_local, _carry)"
        )

    def with_next(self, name: str, column: str) -> RangePartitionedWindow:
        """Add the lead of `column` within the group, or null for the last row. `column` must be non-null."""
        carry = F.lead(F.min_by(column, self.order)).over(self._across())
        return self._with(
            name, F.lead(column).over(self._within()), carry, "coalesce(_local, _carry)"
        )

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.group, RANGE_ID_COLUMN).orderBy(self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(RANGE_ID_COLUMN)

    def _with(
        self, name: str, local: Column, carry: Column, combine_sql: str
    ) -> RangePartitionedWindow:
        join_keys = [*self.group, RANGE_ID_COLUMN]
        carries = (
            self.rows.groupBy(*join_keys)
            .agg(carry.alias("_carry"))
            .where("_carry IS NOT NULL")
        )
        rows = self.rows.withColumn("_local", local).join(
            F.broadcast(carries), join_keys, "left"
        )
        return replace(
            self,
            rows=rows.withColumn(name, F.expr(combine_sql)).drop("_local", "_carry"),
        )
