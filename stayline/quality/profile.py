"""Completeness and consistency profiling for the stored tables."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    timestamp_diff,
    unix_date,
    when,
)

from stayline.functions.numbers import to_hundredths, zero_if_null
from stayline.operators.rows import unpivot_values, matching_labels, union_all
from stayline.schema import Field, TableSpec
from stayline.sources.inline import create_arrow_dataframe


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `record_count` of each table."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("record_count"))
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct counts for each column of the stored tables.

    Values are unpivoted into one string column and one numeric column, each counted by a single
    aggregation on narrow keys. A `count_distinct` per column would shuffle full-width rows.
    """
    columns = dict(enumerate((spec, field) for spec in tables for field in spec.fields))
    string_cols = {
        index: column for index, column in columns.items() if column[1].type == "string"
    }
    numeric_cols = {
        index: column for index, column in columns.items() if index not in string_cols
    }
    stats_df = union_all(
        _aggregate_column_stats(_unpivot_columns(tables, cols))
        for cols in (string_cols, numeric_cols)
        if cols
    )
    names_df = create_arrow_dataframe(
        stats_df.sparkSession,
        [(index, spec.name, field.name) for index, (spec, field) in columns.items()],
        "place int, table_name string, column_name string",
    )
    return names_df.join(stats_df, "place", "left").select(
        "table_name",
        "column_name",
        zero_if_null("cells").alias("row_count"),
        zero_if_null("nulls").alias("null_count"),
        zero_if_null("values").alias("distinct_count"),
    )


def _unpivot_columns(
    tables: Mapping[TableSpec, DataFrame],
    columns: Mapping[int, tuple[TableSpec, Field]],
) -> DataFrame:
    """Unpivot the given columns into one row per `value`, with the column index as `place`."""
    cols_by_spec = defaultdict(dict)
    for index, (spec, field) in columns.items():
        cols_by_spec[spec][index] = _to_comparable(field)
    return union_all(
        tables[s].select(unpivot_values(cols_by_spec[s], "place", "value"))
        for s in cols_by_spec
    )


def _to_comparable(field: Field) -> Column:
    """Convert non-string columns to bigint, leaving strings unchanged."""
    value = col(field.name)
    if field.type == "date":
        return unix_date(value).cast("bigint")
    if field.type == "timestamp_ntz":
        return timestamp_diff("MICROSECOND", expr("TIMESTAMP_NTZ'1970-01-01'"), value)
    if field.type.startswith("decimal"):
        return to_hundredths(field.name)
    return value if field.type == "string" else value.cast("bigint")


def _aggregate_column_stats(unpivoted_df: DataFrame) -> DataFrame:
    frequency = col("count")
    return (
        unpivoted_df.groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum(frequency).alias("cells"),
            F.sum(when(isnull("value"), frequency).otherwise(0)).alias("nulls"),
            count("value").alias("values"),
        )
    )


def find_churn_signal_conflicts(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per conflict between a subscription's active flag, churn date and reason."""
    churn_date = col("churn_date")
    is_active = col("is_active")
    has_churned = coalesce(churn_date <= as_of, lit(False))
    has_reason = col("churn_reason").isNotNull()
    conflicts = {
        "active_after_churn": is_active & has_churned,
        "inactive_without_churn": ~is_active & ~has_churned,
        "reason_without_churn": has_reason & churn_date.isNull(),
        "churn_without_reason": ~has_reason & churn_date.isNotNull(),
        "churn_before_start": churn_date < col("start_date"),
    }
    conflict = explode(matching_labels(conflicts)).alias("conflict")
    return subscriptions.select("subscription_id", conflict, "customer_id")
