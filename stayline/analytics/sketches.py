"""Approximate aggregations using mergeable sketches, which shuffle only a few KB per group."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from stayline.functions.dates import month_number, month_start
from stayline.operators.skew import salted_join
from stayline.schema import SUCCESS

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_gb": 0.5, "p90_gb": 0.9, "p99_gb": 0.99}

# With this many counters, a payer's count error is under 0.03% of all payments, so a 0.45%
# threshold includes every payer with at least 0.5% and excludes every payer below 0.4%.
MAX_TRACKED_PAYERS = 12_000
HEAVY_HITTER_MIN_SHARE = 0.0045
SKETCH_MERGE_GROUPS = 64


def estimate_distinct_payers(payments_df: DataFrame) -> DataFrame:
    """Estimate monthly, trailing-quarter and cumulative distinct payers from monthly HLL sketches."""
    month_window = Window.orderBy(month_number("month"))

    def estimate_payers_over(window: WindowSpec) -> Column:
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return (
        payments_df.filter(
            (col("payment_status") == SUCCESS) & col("customer_id").isNotNull()
        )
        .groupBy(month_start("payment_date").alias("month"))
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .select(
            "month",
            "payments",
            hll_sketch_estimate("sketch").alias("monthly_payers"),
            estimate_payers_over(month_window.rangeBetween(-2, 0)).alias(
                "quarter_payers"
            ),
            estimate_payers_over(month_window).alias("cumulative_payers"),
        )
    )


def estimate_usage_quantiles(customers_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 data usage per segment and month."""
    non_null_usage_df = usage_df.filter(col("data_usage_gb").isNotNull())
    segments_df = customers_df.select("customer_id", "customer_segment")
    quantiles = percentile_approx(
        "data_usage_gb", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        salted_join(
            non_null_usage_df,
            segments_df,
            ["customer_id"],
            "inner",
            row_id=["metric_id"],
        )
        .groupBy("customer_segment", month_start("record_date").alias("month"))
        .agg(
            count("*").alias("readings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_heavy_payers(payments_df: DataFrame) -> DataFrame:
    """Find accounts that make at least 0.5% of all payments, using a frequent-items sketch.

    Per-task sketches are merged in two stages so that no single task has to merge them all.
    """
    max_tracked = lit(MAX_TRACKED_PAYERS)
    top_k = lit(int(2 / HEAVY_HITTER_MIN_SHARE))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("customer_id"), max_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_payers = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        payments_df.filter(col("customer_id").isNotNull())
        .withColumn("merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("payments"))
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("payments").alias("total_payments"))
        .select(
            inline(top_payers).alias("customer_id", "estimated_payments"),
            "total_payments",
        )
        .filter(
            col("estimated_payments") >= col("total_payments") * HEAVY_HITTER_MIN_SHARE
        )
    )
