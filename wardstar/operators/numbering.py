"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition id above.
_PARTITION_SHIFT = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers beginning at ``start``.

    Equivalent to ``row_number() OVER (ORDER BY order_by)``. Rows are range-partitioned and numbered
    in parallel, and only partition sizes are collected. Range boundaries are sampled, so a
    checkpoint keeps the partitions stable between counting and reading.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _PARTITION_SHIFT).cast("int")
    row_index = F.col("_slot").bitwiseAND((1 << _PARTITION_SHIFT) - 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )
    return sorted_df.select(
        (partition_offsets[partition_id] + row_index).alias(output_col), *df.columns
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each partition emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), *df.columns)
    )
