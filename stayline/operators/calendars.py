"""Operators that expand periods into one row per date and merge overlapping periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from stayline.functions.dates import monthly_date_count, add_months_iteratively


def expand_monthly(
    df: DataFrame, start: Column, stop: Column, date_col: str
) -> DataFrame:
    """Explode each row into one row per monthly date from `start` through `stop`, with no shuffle.

    Dates advance as in `add_months_iteratively`, and the added `step` is their zero-based index.
    Rows whose `start` is after their `stop` are dropped.
    """
    steps = when(start <= stop, sequence(lit(0), monthly_date_count(start, stop) - 1))
    exploded_df = df.withColumn("step", explode(steps))
    return exploded_df.withColumn(date_col, add_months_iteratively(start, col("step")))


def merge_periods_into_runs(
    periods: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
) -> DataFrame:
    """Add a `run` id shared by periods that overlap or are at most `max_gap` apart, and `reached`.

    `reached` is the latest end among the group's earlier periods. Each group runs in one task, so
    pre-aggregate to about one period per group and day; the date range then bounds the group size.
    """
    window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_new_run = col(start_col) > col("reached") + max_gap
    return periods.withColumn(
        "reached", F.max(end_col).over(preceding_window)
    ).withColumn("run", count_if(is_new_run).over(running_window))
