"""Per-customer risk features and rule-based risk labels.

The legacy risk view joins contracts, readings and payments to customers before aggregating, which
causes join fan-out: each contract is counted once per reading-payment pair, and so on. Reports
depend on those inflated totals, while models need the correct ones. Both are derived from the same
three per-customer aggregates. The fan-out is reproduced by multiplying by row counts, so the join
itself, whose size is cubic in a reseller's activity, is never executed.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    grouping_id,
    lit,
    try_multiply,
    when,
)

from stayline.analytics.value import with_contract_totals
from stayline.functions.dates import shift_months
from stayline.functions.numbers import (
    sum_money,
    zero_if_null,
    percentage,
    rounded_mean,
    rounded_ratio,
    unrounded_mean,
)
from stayline.schema import FAILED, MONEY, MONEY_TOTAL
from stayline.sources.dataset import CustomerRecords
from stayline.sources.inline import create_arrow_dataframe
from stayline.sources.layout import filter_date_range

RISK_LEVELS = ("Low Risk", "Medium Risk", "High Risk")
LOW_RISK, MEDIUM_RISK, HIGH_RISK = RISK_LEVELS
RULE_INPUT_COLUMNS = (
    "avg_satisfaction",
    "total_support_tickets",
    "failed_payments_count",
)

# Risk label thresholds, the default score for unrated customers, and the usage lookback period.
LOW_SATISFACTION_THRESHOLD = 5
MEDIUM_SATISFACTION_THRESHOLD = 7
SUPPORT_TICKET_THRESHOLD = 2
FAILED_PAYMENT_THRESHOLD = 1
DEFAULT_SATISFACTION = 7.0
USAGE_LOOKBACK_MONTHS = 3

FEATURE_COLUMNS = (
    "customer_id",
    "age",
    "customer_segment",
    "gender",
    "account_age_days",
    "num_subscriptions",
    "active_subscriptions",
    "avg_monthly_charges",
    "total_spent",
    "has_churned",
    "avg_data_usage",
    "avg_call_minutes",
    "total_support_tickets",
    "avg_satisfaction",
    "failed_payments_count",
    "avg_late_fees",
    "has_paperless_billing",
    "risk_category",
)

_FANOUT_COUNT_COLUMNS = (
    "active_subscriptions",
    "total_support_tickets",
    "failed_payments_count",
)

# Default values for null features.
_FILL_VALUES = {
    "avg_monthly_charges": 0,
    "total_spent": 0,
    "avg_data_usage": 0,
    "avg_call_minutes": 0,
    "total_support_tickets": 0,
    "avg_satisfaction": DEFAULT_SATISFACTION,
    "avg_late_fees": 0,
    "has_paperless_billing": False,
}

# Decimal places and data type of each column's mean in the subscriber view.
_ROUNDING_SPECS = {
    "data_usage_gb": (2, "decimal(10,2)"),
    "call_minutes": (0, "bigint"),
    "satisfaction_score": (1, "decimal(11,1)"),
    "late_fee": (2, MONEY),
}


def risk_category() -> Column:
    """Derive the label from satisfaction, tickets and failed payments; nulls never increase risk."""
    satisfaction = col("avg_satisfaction")
    exceeds_ticket_threshold = col("total_support_tickets") > SUPPORT_TICKET_THRESHOLD
    exceeds_failure_threshold = col("failed_payments_count") > FAILED_PAYMENT_THRESHOLD
    return (
        when(
            (satisfaction < LOW_SATISFACTION_THRESHOLD) & exceeds_ticket_threshold,
            HIGH_RISK,
        )
        .when(
            (satisfaction < MEDIUM_SATISFACTION_THRESHOLD) | exceeds_failure_threshold,
            MEDIUM_RISK,
        )
        .otherwise(LOW_RISK)
    )


def recent_usage_start(as_of: date) -> date:
    """Return the first date of the usage lookback period."""
    return shift_months(as_of, -USAGE_LOOKBACK_MONTHS)


def satisfaction_or_default(mean_score: Column | str) -> Column:
    return coalesce(mean_score, lit(DEFAULT_SATISFACTION))


def is_failed_payment() -> Column:
    """Return a predicate that is true for failed payments and null when the status is null."""
    return col("payment_status") == FAILED


def is_current_subscriber() -> Column:
    """Return a predicate for feature rows of customers with a contract and no cancellations."""
    return (col("num_subscriptions") > 0) & (col("has_churned") == 0)


def build_features(
    records: CustomerRecords, as_of: date, *extra_columns: str
) -> DataFrame:
    """Build risk features without join fan-out, filling missing values with defaults.

    `extra_columns` names additional customer or `with_contract_totals` columns to return.
    """
    return _with_risk_category(_aggregate_filled_totals(records, as_of)).select(
        *FEATURE_COLUMNS, *extra_columns
    )


def build_risk_profiles(
    records: CustomerRecords, as_of: date, *extra_columns: str
) -> DataFrame:
    """Return `build_features` without late fees, so that only failed payments need shuffling."""
    filtered_records = records._replace(
        payments=records.payments.filter(is_failed_payment())
    )
    return build_features(filtered_records, as_of, *extra_columns).drop("avg_late_fees")


def build_fanout_features(
    records: CustomerRecords, as_of: date, exact_counts: bool = False
) -> DataFrame:
    """Build the legacy risk view: `build_features` with four totals inflated by join fan-out.

    An inflated count that overflows bigint, as a very large reseller's may, becomes null. With
    `exact_counts` the three counts are decimal(38,0) instead. The label is exact either way.
    """
    return _to_view_schema(
        _apply_fanout(_aggregate_filled_totals(records, as_of)), exact_counts
    )


def build_subscriber_features(
    records: CustomerRecords, as_of: date, exact_counts: bool = False
) -> DataFrame:
    """Build the subscriber-only fan-out view, rounding means before labelling and keeping nulls."""

    def typed_mean(column_name: str) -> Column:
        scale, data_type = _ROUNDING_SPECS[column_name]
        return rounded_mean(column_name, scale).cast(data_type)

    avg_charge = rounded_ratio(col("monthly_charges"), col("contracts"), 2).cast(MONEY)
    subscribers_df = _aggregate_customer_totals(records, as_of, typed_mean).filter(
        col("contracts") > 0
    )
    return _to_view_schema(
        _apply_fanout(subscribers_df.withColumn("avg_monthly_charges", avg_charge)),
        exact_counts,
    )


def preview_features(
    records: CustomerRecords, as_of: date, num_rows: int = 5
) -> DataFrame:
    """Return the risk view rows for the lowest customer IDs, each with the view's total row count."""
    lowest_id_rows = (
        records.customers.select("customer_id").orderBy("customer_id").take(num_rows)
    )
    # Literal IDs are pushed down to the Parquet scans, which can then skip most files.
    id_filter = col("customer_id").isin([row.customer_id for row in lowest_id_rows])
    preview_df = build_fanout_features(
        CustomerRecords(*(df.filter(id_filter) for df in records)), as_of
    )
    return preview_df.withColumn(
        "risk_features_count", records.customers.agg(count("*")).scalar()
    )


def summarize_fanout_impact(records: CustomerRecords, as_of: date) -> DataFrame:
    """Aggregate customers, joined rows and spending by fan-out label and corrected label."""
    corrected_df = _aggregate_filled_totals(records, as_of).withColumns(
        {"corrected_category": risk_category(), "true_spent": col("total_spent")}
    )
    contract_factor, reading_factor, payment_factor = _join_factors()
    return (
        _apply_fanout(corrected_df)
        .groupBy(risk_category().alias("view_category"), "corrected_category")
        .agg(
            count("*").alias("customers"),
            F.sum(contract_factor * reading_factor * payment_factor).alias(
                "joined_rows"
            ),
            sum_money("total_spent").alias("view_total_spent"),
            sum_money("true_spent").alias("corrected_total_spent"),
        )
    )


def compare_churned_and_retained(subscribers_df: DataFrame) -> DataFrame:
    """Return count, mean spending and mean satisfaction by `has_churned`.

    `subscribers_df` is the output of `build_subscriber_features`.
    """
    return subscribers_df.groupBy("has_churned").agg(
        count("*").alias("count"),
        rounded_mean("total_spent", 2).cast(MONEY_TOTAL).alias("avg_revenue"),
        rounded_mean("avg_satisfaction", 2)
        .cast("decimal(12,2)")
        .alias("avg_satisfaction"),
    )


def build_segment_report(features_df: DataFrame) -> DataFrame:
    """Roll up customers, churn and spending by segment and label, with subtotals and a grand total."""
    group_columns = ("customer_segment", "risk_category")
    rollup_level = get(
        lit(["detail", "segment", None, "total"]), grouping_id().cast("int")
    )
    # A rollup duplicates its input once per level, so pre-aggregate the customer rows first.
    detail_df = features_df.groupBy(*group_columns).agg(
        count("*").alias("customers"),
        F.sum("has_churned").alias("churned"),
        F.sum("total_spent").alias("spent"),
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("customers", "churned", "spent"))
    # A rollup of empty input returns no rows, but the report must still include the grand total.
    total_row_df = create_arrow_dataframe(
        features_df.sparkSession, [("total",)], "level string"
    )
    return (
        detail_df.rollup(*group_columns)
        .agg(rollup_level.alias("level"), *sum_exprs)
        .join(total_row_df, "level", "full")
        .select(
            "level",
            *group_columns,
            zero_if_null("customers").alias("customers"),
            zero_if_null("churned").alias("churned_customers"),
            percentage(col("churned"), col("customers")).alias("churn_rate_pct"),
            zero_if_null("spent").alias("total_spent"),
        )
    )


def _aggregate_customer_totals(
    records: CustomerRecords, as_of: date, mean_fn: Callable[[str], Column]
) -> DataFrame:
    """Aggregate totals and means per customer without fan-out; they are null if there is no data."""
    usage_agg_df = (
        filter_date_range(records.usage, "record_date", recent_usage_start(as_of))
        .groupBy("customer_id")
        .agg(
            count("*").alias("readings"),
            F.sum("support_tickets").alias("total_support_tickets"),
            mean_fn("data_usage_gb").alias("avg_data_usage"),
            mean_fn("call_minutes").alias("avg_call_minutes"),
            mean_fn("satisfaction_score").alias("avg_satisfaction"),
        )
    )
    payments_agg_df = records.payments.groupBy("customer_id").agg(
        count("*").alias("payments"),
        count_if(is_failed_payment()).alias("failures"),
        mean_fn("late_fee").alias("avg_late_fees"),
    )
    return (
        with_contract_totals(records.customers, records.subscriptions)
        .join(usage_agg_df, "customer_id", "left")
        .join(payments_agg_df, "customer_id", "left")
        .withColumns(
            {
                "account_age_days": datediff(lit(as_of), "signup_date"),
                "num_subscriptions": zero_if_null("contracts"),
                "active_subscriptions": zero_if_null("active_contracts"),
                "total_spent": col("total_revenue"),
                "failed_payments_count": zero_if_null("failures"),
                "has_paperless_billing": col("any_paperless"),
            }
        )
    )


def _aggregate_filled_totals(records: CustomerRecords, as_of: date) -> DataFrame:
    return _aggregate_customer_totals(records, as_of, unrounded_mean).fillna(
        _FILL_VALUES
    )


def _join_factors() -> list[Column]:
    """Return each customer's left-join fan-out factors for contracts, readings and payments."""
    count_columns = ("contracts", "readings", "payments")
    return [coalesce(name, lit(1)).cast("decimal(19,0)") for name in count_columns]


def _apply_fanout(totals_df: DataFrame) -> DataFrame:
    contract_factor, reading_factor, payment_factor = _join_factors()
    multipliers = {
        "active_subscriptions": reading_factor * payment_factor,
        "total_spent": reading_factor * payment_factor,
        "total_support_tickets": contract_factor * payment_factor,
        "failed_payments_count": contract_factor * reading_factor,
    }
    return totals_df.withColumns(
        {name: try_multiply(name, factor) for name, factor in multipliers.items()}
    )


def _with_risk_category(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("risk_category", risk_category())


def _to_view_schema(fanout_df: DataFrame, exact_counts: bool) -> DataFrame:
    count_type = "decimal(38,0)" if exact_counts else "bigint"
    count_casts = {
        name: col(name).try_cast(count_type) for name in _FANOUT_COUNT_COLUMNS
    }
    return (
        _with_risk_category(fanout_df).withColumns(count_casts).select(*FEATURE_COLUMNS)
    )
