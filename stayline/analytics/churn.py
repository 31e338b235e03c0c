"""Churn breakdowns by plan, stated reason, customer attribute and recent usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    lit,
    try_divide,
    when,
)

from stayline.analytics.value import with_contract_totals
from stayline.functions.numbers import (
    to_hundredths,
    sum_money,
    zero_if_null,
    percentage,
    rounded_ratio,
)
from stayline.functions.text import plain_phrase
from stayline.operators.rows import unpivot_values
from stayline.operators.skew import salted_join
from stayline.schema import MONEY
from stayline.sources.scratch import materialize

TOP_BUCKET_MIN_COUNT = 5
PERIOD_DAYS = 30


def summarize_by_plan(services: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Summarize churn and charges per plan, grouping unmatched contracts under a null plan."""
    plan_ids = services.select("service_id", col("service_id").alias("plan_id"))
    joined = salted_join(
        subscriptions, plan_ids, ["service_id"], "left", row_id=["subscription_id"]
    )
    is_churned = col("churn_date").isNotNull()
    plan_stats = joined.groupBy(col("plan_id").alias("service_id")).agg(
        F.count("*").alias("subscriptions"),
        count_distinct("customer_id").alias("customers"),
        count_if(is_churned).alias("churned"),
        sum_money(when(is_churned, col("monthly_charges"))).alias(
            "lost_monthly_charges"
        ),
        F.sum("monthly_charges").alias("charges"),
    )
    total_cols = ("subscriptions", "customers", "churned", "lost_monthly_charges")
    count = col("subscriptions")
    return services.join(plan_stats, "service_id", "full").select(
        "service_id",
        "service_name",
        "service_type",
        "monthly_price",
        *(zero_if_null(name).alias(name) for name in total_cols),
        percentage(col("churned"), count).alias("churn_rate_pct"),
        rounded_ratio(col("charges"), count, 2)
        .cast(MONEY)
        .alias("avg_monthly_charges"),
    )


def summarize_by_reason(subscriptions: DataFrame) -> DataFrame:
    """Rank churn reasons by contract count, after normalizing case and whitespace."""
    reason = coalesce(plain_phrase("churn_reason"), lit("unknown"))
    reasons = (
        subscriptions.filter(col("churn_date").isNotNull())
        .groupBy(reason.alias("reason"))
        .agg(
            F.count("*").alias("subscriptions"),
            sum_money("monthly_charges").alias("lost_monthly_charges"),
        )
    )
    reasons = materialize(reasons, "churn-reasons")
    # Free-text reasons have unbounded cardinality, but n contracts yield fewer than sqrt(2n)
    # distinct counts, so rank the counts to keep the unpartitioned window small.
    by_count_desc = Window.orderBy(desc("subscriptions"))
    higher_ranked = F.sum("count").over(
        by_count_desc.rowsBetween(Window.unboundedPreceding, -1)
    )
    total_churned = F.sum(col("count") * col("subscriptions")).over(
        by_count_desc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = (
        reasons.groupBy("subscriptions")
        .count()
        .select(
            "subscriptions",
            percentage(col("subscriptions"), total_churned).alias("share_pct"),
            (zero_if_null(higher_ranked) + 1).alias("reason_rank"),
        )
    )
    ranked = salted_join(reasons, ranks, ["subscriptions"], "inner", row_id=["reason"])
    return ranked.select(*reasons.columns, "share_pct", "reason_rank")


def summarize_by_factor(features: DataFrame) -> DataFrame:
    """Compute the churn rate at each level of six factors, and its lift over the overall rate."""
    levels = {
        "satisfaction": floor("avg_satisfaction"),
        "tickets": _bucket_count("total_support_tickets"),
        "failed_payments": _bucket_count("failed_payments_count"),
        "age": floor(col("age") / 10) * 10,
        "gender": col("gender"),
        "paperless": col("has_paperless_billing"),
    }
    profiles = features.groupBy(
        *(level.alias(name) for name, level in levels.items())
    ).agg(F.count("*").alias("customers"), F.sum("has_churned").alias("churned"))
    string_levels = {name: col(name).cast("string") for name in levels}
    customers = col("customers")
    churned = col("churned_customers")
    factor_window = Window.partitionBy("factor")
    overall_rate = F.sum(churned).over(factor_window) / F.sum(customers).over(
        factor_window
    )
    return (
        profiles.select(
            "customers", "churned", unpivot_values(string_levels, "factor", "level")
        )
        .groupBy("factor", "level")
        .agg(
            F.sum(customers).alias("customers"),
            F.sum("churned").alias("churned_customers"),
        )
        .withColumn("churn_rate", churned / customers)
        .withColumn("lift", try_divide("churn_rate", overall_rate))
    )


def _bucket_count(col_name: str) -> Column:
    in_top_bucket = col(col_name) >= TOP_BUCKET_MIN_COUNT
    return when(in_top_bucket, f"{TOP_BUCKET_MIN_COUNT}+").otherwise(
        col(col_name).cast("string")
    )


def summarize_usage_before_churn(
    customers: DataFrame, subscriptions: DataFrame, usage: DataFrame
) -> DataFrame:
    """Average usage by 30-day period before first churn. Retained customers get a null period."""
    metrics = {
        "avg_satisfaction": "satisfaction_score",
        "avg_support_tickets": "support_tickets",
        "avg_data_usage": "data_usage_gb",
    }
    churn_dates = with_contract_totals(customers, subscriptions).select(
        "customer_id", "first_churn_date"
    )
    days_before = datediff("first_churn_date", "record_date")
    period = floor(days_before / PERIOD_DAYS).cast("int")
    per_customer = (
        salted_join(usage, churn_dates, ["customer_id"], "inner", row_id=["metric_id"])
        .filter(zero_if_null(days_before) >= 0)
        .groupBy("customer_id", period.alias("periods_before"))
        .agg(
            F.count("*").alias("readings"),
            *(
                F.sum(to_hundredths(m).cast("double")).alias(f"{n}_sum")
                for n, m in metrics.items()
            ),
            *(
                F.count(metric).alias(f"{name}_count")
                for name, metric in metrics.items()
            ),
        )
    )
    return per_customer.groupBy("periods_before").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("customers"),
        *(
            try_divide(F.sum(f"{n}_sum"), F.sum(f"{n}_count") * 100).alias(n)
            for n in metrics
        ),
    )
