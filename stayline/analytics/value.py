"""Customer lifetime value (LTV), with breakdowns by segment and revenue decile.

A customer counts as churned if any of their subscriptions has a churn date, even a future one. The
`is_active` flag is ignored for this purpose because it often disagrees with the churn date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from stayline.functions.numbers import (
    cumulative_share,
    from_hundredths,
    zero_if_null,
    percentage,
    rounded_mean,
    sum_fixed_point,
    unrounded_mean,
)
from stayline.operators.numbering import with_decile
from stayline.schema import MONEY_TOTAL

ACTIVE, CHURNED = "Active", "Churned"

LIFETIME_VALUE_DDL = (
    "customer_id bigint, customer_name string, customer_segment string, signup_date date, "
    f"total_subscriptions bigint, total_revenue {MONEY_TOTAL}, avg_monthly_charges double, "
    "last_churn_date date, current_status string, customer_tenure_days int"
)


def with_contract_totals(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add per-customer subscription aggregates (null if there are none) and `has_churned`.

    Subscriptions are aggregated before the join, so resellers with many of them do not skew it.
    Spark prunes any aggregates that are not used downstream.
    """
    totals = subscriptions.groupBy("customer_id").agg(
        count("*").alias("contracts"),
        count_if("is_active").alias("active_contracts"),
        sum_fixed_point("total_charges").alias("total_revenue"),
        sum_fixed_point("monthly_charges").alias("monthly_charges"),
        unrounded_mean("monthly_charges").alias("avg_monthly_charges"),
        bool_or("paperless_billing").alias("any_paperless"),
        F.min("start_date").alias("first_start_date"),
        F.min("churn_date").alias("first_churn_date"),
        F.max("churn_date").alias("last_churn_date"),
    )
    has_churned = col("last_churn_date").isNotNull().cast("int")
    return customers.join(totals, "customer_id", "left").withColumn(
        "has_churned", has_churned
    )


def current_status() -> Column:
    return when(col("has_churned") == 1, CHURNED).otherwise(ACTIVE)


def calculate_lifetime_value(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return revenue, status and tenure per customer.

    Tenure runs from signup to the latest churn date, or to `as_of` if there is none.
    """
    tenure_days = datediff(coalesce("last_churn_date", lit(as_of)), "signup_date")
    return with_contract_totals(customers, subscriptions).select(
        "customer_id",
        "customer_name",
        "customer_segment",
        "signup_date",
        zero_if_null("contracts").alias("total_subscriptions"),
        "total_revenue",
        "avg_monthly_charges",
        "last_churn_date",
        current_status().alias("current_status"),
        tenure_days.alias("customer_tenure_days"),
    )


def summarize_churn_by_segment(lifetime_values: DataFrame) -> DataFrame:
    """Return the churn rate, average LTV and average tenure per segment.

    Expects the output of `calculate_lifetime_value`. Customers with null revenue are included in
    the churn rate but excluded from the average LTV.
    """
    total_count = count("*")
    churned_count = count_if(col("current_status") == CHURNED)
    return lifetime_values.groupBy("customer_segment").agg(
        total_count.alias("total_customers"),
        churned_count.alias("churned_customers"),
        percentage(churned_count, total_count).alias("churn_rate_pct"),
        rounded_mean("total_revenue", 2).cast(MONEY_TOTAL).alias("avg_ltv"),
        rounded_mean("customer_tenure_days", 0).cast("bigint").alias("avg_tenure_days"),
    )


def revenue_deciles(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Summarize customers by revenue decile, highest first, with the cumulative revenue share."""
    customer_revenue = with_contract_totals(customers, subscriptions).select(
        "customer_id",
        "has_churned",
        (zero_if_null("total_revenue") * 100).cast("bigint").alias("cents"),
    )
    return (
        with_decile(customer_revenue, "cents", "customer_id")
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            F.sum("has_churned").alias("churned_customers"),
            from_hundredths(F.min("cents")).alias("min_revenue"),
            from_hundredths(F.max("cents")).alias("max_revenue"),
            from_hundredths(F.sum("cents")).alias("total_revenue"),
        )
        .withColumn("cumulative_share", cumulative_share("total_revenue", "decile"))
    )
