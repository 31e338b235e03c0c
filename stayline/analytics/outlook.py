"""Revenue forecast for active contracts: the forward-looking part of customer lifetime value."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from stayline.analytics.billing import bill_count_through
from stayline.functions.dates import shift_months, whole_months
from stayline.functions.numbers import from_hundredths, to_hundredths
from stayline.operators.skew import salted_join
from stayline.sources.scratch import materialize


def forecast_revenue(
    customers: DataFrame, subscriptions: DataFrame, as_of: date, months_ahead: int
) -> DataFrame:
    """Forecast revenue over the next `months_ahead` months per customer with an active contract.

    Each month's charge is weighted by the contract's survival probability, estimated from contracts
    of the same age in the customer's segment. A contract with a future churn date contributes
    exactly its remaining bills. `expected_loss` is the revenue expected to be lost to churn.
    """
    start = col("start_date")
    observed_until = least("churn_date", lit(as_of))
    has_ended = (col("churn_date") <= as_of).eqNullSafe(True)
    is_open = col("churn_date").isNull()
    is_ending = col("churn_date") > as_of
    charge = to_hundredths("monthly_charges")
    remaining_bills = bill_count_through(
        shift_months(as_of, months_ahead)
    ) - bill_count_through(as_of)
    lost_bills = greatest(months_ahead - remaining_bills, lit(0))
    # Wrap the segment in an array to make the join key null-safe.
    segments = customers.select(
        "customer_id", array("customer_segment").alias("segment")
    )
    contract_stats = materialize(
        subscriptions.filter(start <= observed_until)
        .groupBy("customer_id", whole_months(start, observed_until).alias("age"))
        .agg(
            count_if(has_ended).alias("ended"),
            count_if(~has_ended).alias("running"),
            F.sum(when(~has_ended, charge)).alias("cents"),
            F.sum(when(is_open, charge).otherwise(0)).alias("open_cents"),
            F.sum(when(is_ending, charge * remaining_bills).otherwise(0)).alias(
                "sure_revenue"
            ),
            F.sum(when(is_ending, charge * lost_bills).otherwise(0)).alias("sure_loss"),
        )
        .join(segments, "customer_id"),
        "holdings",
    )
    life_table = materialize(
        _build_life_table(contract_stats, months_ahead), "life-table"
    )
    active = contract_stats.filter(col("running") > 0)
    revenue = col("sure_revenue") + col("open_cents") * col("months")
    loss = col("sure_loss") + col("open_cents") * (months_ahead - col("months"))
    return (
        salted_join(
            active, life_table, ["segment", "age"], "inner", row_id=["customer_id"]
        )
        .groupBy("customer_id", col("segment")[0].alias("customer_segment"))
        .agg(
            F.sum("running").alias("running_subscriptions"),
            from_hundredths(F.sum("cents")).alias("monthly_charges"),
            (F.sum(revenue) / 100).alias("expected_revenue"),
            (F.sum(loss) / 100).alias("expected_loss"),
        )
    )


def _build_life_table(contract_stats: DataFrame, months_ahead: int) -> DataFrame:
    """Build a life table of expected `months` survived within the horizon, by segment and age."""
    segment_window = Window.partitionBy("segment")
    at_risk = F.sum("contracts").over(segment_window.orderBy(desc("age")))
    horizon_window = segment_window.orderBy("age").rangeBetween(0, months_ahead - 1)
    hazards = map_from_entries(
        collect_list(struct("age", "hazard")).over(horizon_window)
    )

    def accumulate_survival(acc: Column, age: Column) -> Column:
        return (1 - coalesce(try_element_at("hazards", age), lit(0.0))) * (1 + acc)

    ages_desc = sequence(col("age") + (months_ahead - 1), "age")
    expected_months = aggregate(ages_desc, lit(0.0), accumulate_survival)
    return (
        contract_stats.groupBy("segment", "age")
        .agg(
            F.sum("ended").alias("ended"),
            F.sum(col("ended") + col("running")).alias("contracts"),
        )
        .withColumn("hazard", col("ended") / at_risk)
        .withColumn("hazards", hazards)
        .select("segment", "age", expected_months.alias("months"))
    )
