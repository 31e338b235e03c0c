"""Contract, revenue, retention and survival trends over time.

Each report pre-aggregates its input to monthly or daily deltas before computing running totals,
so window partition sizes are bounded by the number of calendar periods.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    negative,
    posexplode,
    product,
    sequence,
    struct,
    when,
)

from stayline.analytics.value import with_contract_totals
from stayline.functions.dates import month_number, month_start
from stayline.functions.numbers import from_hundredths, to_hundredths, percentage
from stayline.operators.skew import salted_join


def calculate_contract_movements(subscriptions_df: DataFrame, as_of: date) -> DataFrame:
    """Count opening, started, churned and closing contracts per month through the `as_of` month."""
    start_date = col("start_date")
    churn_date = col("churn_date")
    period_counts_df = (
        subscriptions_df.filter(churn_date.isNull() | (churn_date >= start_date))
        .groupBy(
            month_start(start_date).alias("start_month"),
            month_start(churn_date).alias("churn_month"),
        )
        .count()
    )
    events = posexplode(array("start_month", "churn_month")).alias("event", "month")
    is_churn = col("event") == 1
    started_before_month = col("start_month") < col("month")

    def count_contracts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    movements_df = (
        period_counts_df.select("*", events)
        .groupBy("month")
        .agg(
            count_contracts_if(~is_churn).alias("started"),
            count_contracts_if(is_churn).alias("churned"),
            count_contracts_if(is_churn & started_before_month).alias(
                "opening_churned"
            ),
        )
    )
    net_change = col("started") - col("churned")
    closing_count = F.sum(net_change).over(Window.orderBy("month"))
    return (
        _fill_missing_months(movements_df, [], as_of)
        .withColumns({"opening": closing_count - net_change, "closing": closing_count})
        .withColumn(
            "churn_rate_pct", percentage(col("opening_churned"), col("opening"))
        )
        .select("month", "opening", "started", "churned", "closing", "churn_rate_pct")
    )


def calculate_revenue_movements(subscriptions_df: DataFrame, as_of: date) -> DataFrame:
    """Split monthly recurring revenue (MRR) changes by customer-level movement type."""
    start_month = month_start("start_date")
    churn_month = month_start("churn_date")
    charge_cents = to_hundredths("monthly_charges")
    # A contract cancelled before its first month end has its charge reversed in its start month.
    end_month = when(churn_month.isNotNull(), greatest(start_month, churn_month))
    events = array(
        struct(start_month.alias("month"), charge_cents.alias("change")),
        struct(end_month.alias("month"), negative(charge_cents).alias("change")),
    )
    mrr_change = col("change")
    customer_mrr = col("after")
    movement_type = (
        when(customer_mrr == mrr_change, "gained")
        .when(customer_mrr == 0, "lost")
        .when(mrr_change > 0, "expansion")
        .otherwise("contraction")
    )
    movement_types = ("gained", "expansion", "contraction", "lost")
    movements_df = (
        subscriptions_df.filter(col("customer_id").isNotNull())
        .select("customer_id", inline(events))
        .filter(col("month") <= as_of)
        .groupBy("customer_id", "month")
        .agg(F.sum(mrr_change).alias("change"))
        .withColumn(
            "after",
            F.sum(mrr_change).over(Window.partitionBy("customer_id").orderBy("month")),
        )
        .withColumns(
            {
                name: when(movement_type == name, mrr_change).otherwise(0)
                for name in movement_types
            }
        )
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in ("change", *movement_types)))
    )
    closing_mrr = F.sum(mrr_change).over(Window.orderBy("month"))
    return _fill_missing_months(movements_df, [], as_of).select(
        "month",
        from_hundredths(closing_mrr - mrr_change).alias("opening"),
        *(from_hundredths(col(name)).alias(name) for name in movement_types),
        from_hundredths(closing_mrr).alias("closing"),
    )


def calculate_cohort_retention(
    customers_df: DataFrame, subscriptions_df: DataFrame, as_of: date
) -> DataFrame:
    """Calculate month-end retention for each sign-up cohort, starting with its sign-up month."""
    cohort_month = month_start("signup_date")
    last_churn_month = month_start("last_churn_date")
    churn_month = when(
        last_churn_month.isNotNull(), greatest(cohort_month, last_churn_month)
    )
    is_churn = col("event") == 1
    movements_df = (
        with_contract_totals(customers_df, subscriptions_df)
        .groupBy(cohort_month.alias("cohort_month"), churn_month.alias("leaves"))
        .count()
        .select(
            "*", posexplode(array("cohort_month", "leaves")).alias("event", "month")
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.sum(when(is_churn, 0).otherwise(col("count"))).alias("joined"),
            F.sum(when(is_churn, col("count")).otherwise(0)).alias("gone"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = F.sum("joined").over(cumulative_window)
    return (
        _fill_missing_months(movements_df, ["cohort_month"], as_of)
        .select(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
            cohort_size.alias("cohort_size"),
            (cohort_size - F.sum("gone").over(cumulative_window)).alias("retained"),
        )
        .withColumn("retention_pct", percentage(col("retained"), col("cohort_size")))
    )


def survival_curve(
    customers_df: DataFrame, subscriptions_df: DataFrame, as_of: date
) -> DataFrame:
    """Estimate Kaplan-Meier contract survival per segment, censoring active contracts at `as_of`."""
    durations_df = subscriptions_df.select(
        "subscription_id",
        "customer_id",
        datediff(least("churn_date", lit(as_of)), "start_date").alias("duration_days"),
        (col("churn_date") <= as_of).alias("has_churned"),
    ).filter(col("duration_days") >= 0)
    segments_df = customers_df.select("customer_id", "customer_segment")
    segment_window = Window.partitionBy("customer_segment")
    conditional_survival = (col("at_risk") - col("churned")) / col("at_risk")
    return (
        salted_join(
            durations_df,
            segments_df,
            ["customer_id"],
            "inner",
            row_id=["subscription_id"],
        )
        .groupBy("customer_segment", "duration_days")
        .agg(count("*").alias("ending"), count_if("has_churned").alias("churned"))
        .withColumn(
            "at_risk",
            F.sum("ending").over(segment_window.orderBy(desc("duration_days"))),
        )
        .filter(col("churned") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(segment_window.orderBy("duration_days")),
        )
        .select("customer_segment", "duration_days", "at_risk", "churned", "survival")
    )


def _fill_missing_months(
    movements_df: DataFrame, group_columns: list[str], as_of: date
) -> DataFrame:
    """Return movements from each group's first month through the `as_of` month, zero-filling gaps."""
    next_month = lead("month").over(Window.partitionBy(*group_columns).orderBy("month"))
    fill_end_month = coalesce(month_number(next_month) - 1, month_number(lit(as_of)))
    metric_columns = [
        name for name in movements_df.columns if name not in (*group_columns, "month")
    ]
    return (
        movements_df.filter(col("month") <= as_of)
        .withColumn("quiet_months", fill_end_month - month_number("month"))
        .withColumn("later", explode(sequence(lit(0), "quiet_months")))
        .select(
            *group_columns,
            add_months("month", "later").alias("month"),
            *(
                when(col("later") == 0, col(name)).otherwise(0).alias(name)
                for name in metric_columns
            ),
        )
    )
