"""Usage reading analytics: expected readings, coverage gaps, usage drops and sampling."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    datediff,
    greatest,
    least,
    length,
    lit,
    min_by,
    split,
    when,
)

from stayline.functions.dates import (
    month_end,
    month_number,
    monthly_date_count,
    month_number_to_date,
    shift_months,
)
from stayline.functions.draws import HashRandom
from stayline.functions.numbers import from_hundredths, to_hundredths, zero_if_null
from stayline.operators.calendars import expand_monthly
from stayline.operators.sizes import num_expansion_partitions
from stayline.operators.skew import salted_join
from stayline.schema import DATA_SERVICE_TYPES

LOOKBACK_MONTHS = 12
NEAR_CHURN_DAYS = 30
BASELINE_MONTHS = 3
MIN_BASELINE_MONTHS = 2


def build_reading_calendar(
    customers_df: DataFrame,
    subscriptions_df: DataFrame,
    services_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the past year's expected readings, one per customer and date, from the lowest contract ID.

    Contracts with identical dates are deduplicated first, which bounds a reseller's row count by
    the number of date combinations. They are then repartitioned by customer and expanded within
    each partition, so the expanded rows are never shuffled.
    """
    lowest_contract_aggs = (
        F.min("subscription_id").alias("subscription_id"),
        min_by("data_plan", "subscription_id").alias("data_plan"),
    )
    periods_df = (
        _get_metered_periods(subscriptions_df, services_df, as_of)
        .groupBy("customer_id", "first_day", "last_day", "churn_date")
        .agg(*lowest_contract_aggs)
        .repartition(num_expansion_partitions(subscriptions_df), "customer_id")
        .join(customers_df.select("customer_id"), "customer_id")
    )
    is_near_churn = (
        datediff("churn_date", "record_date") < NEAR_CHURN_DAYS
    ).eqNullSafe(True)
    return (
        expand_monthly(periods_df, col("first_day"), col("last_day"), "record_date")
        .groupBy("customer_id", "record_date")
        .agg(
            *lowest_contract_aggs,
            min_by(is_near_churn, "subscription_id").alias("near_churn")
        )
    )


def find_coverage_gaps(
    customers_df: DataFrame,
    subscriptions_df: DataFrame,
    services_df: DataFrame,
    usage_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize, per customer, the months in `build_reading_calendar` with no recorded reading.

    Expected and recorded months are aggregated into bitmasks with one bit per month, so each side
    of the join shuffles only one integer per customer.
    """
    first_month = shift_months(as_of, -LOOKBACK_MONTHS).replace(day=1)

    def aggregate_month_mask(start_column: str, num_months: Column) -> Column:
        offset = month_number(start_column) - month_number(lit(first_month))
        range_mask = call_function("shiftleft", lit(1), num_months) - 1
        return bit_or(call_function("shiftleft", range_mask, offset))

    num_expected_months = monthly_date_count(col("first_day"), col("last_day"))
    expected_df = (
        _get_metered_periods(subscriptions_df, services_df, as_of)
        .groupBy("customer_id")
        .agg(aggregate_month_mask("first_day", num_expected_months).alias("expected"))
        .join(customers_df.select("customer_id"), "customer_id")
    )
    recorded_df = (
        usage_df.filter(col("record_date").between(first_month, month_end(as_of)))
        .groupBy("customer_id")
        .agg(aggregate_month_mask("record_date", lit(1)).alias("recorded"))
    )
    missing_mask = col("expected").bitwiseAND(bitwise_not(zero_if_null("recorded")))
    last_missing_month = add_months(lit(first_month), length(F.bin(missing_mask)) - 1)
    return expected_df.join(recorded_df, "customer_id", "left").select(
        "customer_id",
        bit_count("expected").alias("expected_months"),
        bit_count(missing_mask).alias("missing_months"),
        _longest_run_of_ones(missing_mask).alias("longest_gap"),
        when(missing_mask != 0, last_missing_month).alias("last_missing_month"),
    )


def detect_usage_drops(usage_df: DataFrame) -> DataFrame:
    """Find months in which a customer's data usage was below half their prior three-month average."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    baseline_window = customer_window.rangeBetween(-BASELINE_MONTHS, -1)
    monthly_usage = col("used")
    num_months = col("baseline_months")
    baseline_total = col("baseline_total")
    is_drop = (
        (num_months >= MIN_BASELINE_MONTHS)
        & (baseline_total > 0)
        & (monthly_usage * num_months * 2 < baseline_total)
    )
    return (
        usage_df.dropna(subset=["customer_id", "data_usage_gb"])
        .groupBy("customer_id", month_number("record_date").alias("month"))
        .agg(F.sum(to_hundredths("data_usage_gb")).alias("used"))
        .withColumns(
            {
                "baseline_months": count("*").over(baseline_window).cast("int"),
                "baseline_total": F.sum(monthly_usage).over(baseline_window),
            }
        )
        .filter(is_drop)
        .select(
            "customer_id",
            month_number_to_date(col("month")).alias("month"),
            from_hundredths(monthly_usage).alias("month_gb"),
            num_months,
            (baseline_total / (num_months * 100)).alias("baseline_gb"),
        )
    )


def sample_readings(usage_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each reading with probability `fraction`, determined only by its ID and the seed."""
    return usage_df.filter(HashRandom(["metric_id"], seed).chance("sample", fraction))


def _get_metered_periods(
    subscriptions_df: DataFrame, services_df: DataFrame, as_of: date
) -> DataFrame:
    """Return contracts on a known plan, with `first_day` and `last_day` clipped to the past year."""
    is_data_plan = col("service_type").isin(*DATA_SERVICE_TYPES).eqNullSafe(True)
    plans_df = services_df.select("service_id", is_data_plan.alias("data_plan"))
    period_bounds = {
        "first_day": greatest("start_date", lit(shift_months(as_of, -LOOKBACK_MONTHS))),
        "last_day": least("churn_date", lit(as_of)),
    }
    periods_df = subscriptions_df.withColumns(period_bounds).filter(
        col("first_day") <= col("last_day")
    )
    return salted_join(
        periods_df, plans_df, ["service_id"], "inner", row_id=["subscription_id"]
    )


def _longest_run_of_ones(bitmask: Column) -> Column:
    return length(array_max(split(F.bin(bitmask), "0")))
