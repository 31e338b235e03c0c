"""Global, gap-free row numbering, equivalent to `row_number` but without a single-task sort.

The table is range-partitioned and sorted, and each task numbers its own rows. The result is
materialized so that the partition boundaries can no longer change, then each partition is offset
by the row count of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from stayline.sources.scratch import materialize

_RANGE_COL = "_range"
_ROW_COL = "_row"


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1, ordered by `order_cols`, which must have no ties."""
    return assign_row_numbers(
        materialize(sort_into_ranges(df, order_cols), "sorted-ranges"), output_col
    )


def with_decile(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Add the exact `decile`, where 1 has the highest `value_col`. Ties rank by ascending id."""
    sorted_df = materialize(
        sort_into_ranges(df, [desc(value_col), id_col]), "sorted-ranges"
    )
    decile = expr(f"int((_place - 1) * 10 div {max(sorted_df.count(), 1)} + 1)")
    return assign_row_numbers(sorted_df, "_place").select(
        *df.columns, decile.alias("decile")
    )


def sort_into_ranges(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding partition and row ids.

    This is the first step of `with_global_row_number`.
    """
    return (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {_RANGE_COL: spark_partition_id(), _ROW_COL: monotonically_increasing_id()}
        )
    )


def assign_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Assign global row numbers to `sort_into_ranges` output that was read back from files.

    This is the second step of `with_global_row_number`.
    """
    cumulative_count = F.sum("size").over(Window.orderBy(_RANGE_COL))
    offsets = (
        sorted_df.groupBy(_RANGE_COL)
        .agg(count(_ROW_COL).alias("size"), F.max(_ROW_COL).alias("last_row"))
        .select(_RANGE_COL, (cumulative_count - col("last_row")).alias("_shift"))
    )
    # Safe to broadcast: there is one offset per shuffle partition.
    joined_df = sorted_df.join(broadcast(offsets), _RANGE_COL)
    return joined_df.withColumn(output_col, col(_ROW_COL) + col("_shift")).drop(
        _RANGE_COL, _ROW_COL, "_shift"
    )
