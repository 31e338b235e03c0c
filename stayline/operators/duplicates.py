"""Duplicate key detection. Keys that contain a null are never treated as duplicates.

Keys are counted with an aggregation, so even hot keys are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull

from stayline.operators.rows import filter_to_range_of
from stayline.operators.skew import salted_join
from stayline.sources.scratch import materialize


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return the duplicate keys, with their `occurrences` and their lowest `id_col` as `first_id`.

    Duplicate keys are usually few. Materializing them gives Spark their size, so that a later join
    can broadcast them instead of shuffling the rows a second time.
    """
    duplicate_keys = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.min(id_col).alias("first_id"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return materialize(duplicate_keys, "repeated-keys")


def find_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return the rows that have a duplicate key, with the columns from `find_duplicate_keys`."""
    non_null_df = df.dropna(subset=list(key_cols))
    return salted_join(
        non_null_df,
        find_duplicate_keys(non_null_df, key_cols, id_col),
        key_cols,
        "inner",
        row_id=[id_col],
    )


def prune_by_key_dates(
    existing_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter `existing_df` to rows whose date key columns fall within the incoming date ranges."""
    for name, dtype in existing_df.select(*key_cols).dtypes:
        if dtype == "date":
            existing_df = filter_to_range_of(
                existing_df, incoming_df.select(col(name).cast("date")), name
            )
    return existing_df


def first_id_per_new_key(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return the lowest `id_col` as `first_id` for each key in `df` but not in `existing_df`."""
    return (
        df.select(*key_cols, id_col)
        .unionByName(existing_df.select(*key_cols), allowMissingColumns=True)
        .dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.min(id_col).alias("first_id"), bool_or(isnull(id_col)).alias("is_stored")
        )
        .filter(~col("is_stored"))
        .select("first_id")
    )
