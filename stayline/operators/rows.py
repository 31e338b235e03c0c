"""DataFrame helpers for unions, unpivoting, condition labels and range filters."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, stack, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def unpivot_values(
    values: Mapping[object, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator expression that emits one (label, value) row per entry."""
    stack_args = (arg for label, value in values.items() for arg in (lit(label), value))
    return stack(lit(len(values)), *stack_args).alias(label_col, value_col)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true.

    Rows that match no condition skip the concatenation and get a constant empty array.
    """
    empty_array = expr("CAST(array() AS array<string>)")
    label_arrays = (
        when(condition, lit([label])).otherwise(empty_array)
        for label, condition in conditions.items()
    )
    return when(reduce(or_, conditions.values()), concat(*label_arrays)).otherwise(
        empty_array
    )


def filter_to_range_of(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter `df` to rows where `column` is between its min and max in `reference_df`.

    The bounds are collected as literals so that the predicate is pushed down to the Parquet scan,
    which lets a small batch skip years of history.
    """
    min_value, max_value = reference_df.agg(F.min(column), F.max(column)).first()
    return df.filter(col(column).between(min_value, max_value))
