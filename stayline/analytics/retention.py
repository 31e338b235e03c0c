"""Call lists, offer assignments and upcoming renewals for the retention team."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    datediff,
    desc,
    floor,
    get,
    lit,
    row_number,
    when,
)

from stayline.analytics import risk
from stayline.functions.dates import month_number, shift_months
from stayline.functions.draws import portable_uniform
from stayline.operators.skew import salted_join
from stayline.schema import OFFERS
from stayline.sources.dataset import CustomerRecords

CALLS_PER_STATE = 20
RENEWAL_HORIZON_MONTHS = 3


def build_call_list(
    records: CustomerRecords, as_of: date, calls_per_state: int = CALLS_PER_STATE
) -> DataFrame:
    """Return the top at-risk subscribers per state, ranked by risk and then monthly charges.

    Spark applies the per-state limit in each task before the shuffle, so large states stay cheap.
    """
    extra_columns = ("state", "monthly_charges", "customer_name", "email")
    features_df = risk.build_risk_profiles(records, as_of, *extra_columns)
    priority_window = Window.partitionBy("state").orderBy(
        col("risk_category") != risk.HIGH_RISK, desc("monthly_charges"), "customer_id"
    )
    return (
        _filter_at_risk_subscribers(features_df)
        .select(
            "customer_id",
            "state",
            row_number().over(priority_window).alias("call_rank"),
            "risk_category",
            "monthly_charges",
            concat("customer_name", lit(" <"), "email", lit(">")).alias("contact"),
        )
        .filter(col("call_rank") <= calls_per_state)
    )


def assign_offers(features_df: DataFrame, seed: int, *extra_columns: str) -> DataFrame:
    """Randomly assign each at-risk subscriber one of `OFFERS`, reproducibly across systems."""
    offer_index = floor(col("draw") * len(OFFERS)).cast("int")
    return (
        _filter_at_risk_subscribers(features_df)
        .select("customer_id", "risk_category", *extra_columns)
        .withColumn("draw", portable_uniform("customer_id", seed, "offer"))
        .withColumn("offer", get(lit(list(OFFERS)), offer_index))
    )


def find_renewals_due(
    records: CustomerRecords, services_df: DataFrame, as_of: date
) -> DataFrame:
    """Find active contracts whose end date (or current term end, if null) is within three months."""
    horizon_end = shift_months(as_of, RENEWAL_HORIZON_MONTHS)
    active_df = records.subscriptions.filter(
        col("churn_date").isNull() & (col("start_date") <= as_of)
    )
    terms_df = services_df.select("service_id", "contract_length_months")
    renewal_date = col("renewal_date")
    with_terms_df = salted_join(
        active_df, terms_df, ["service_id"], "left", row_id=["subscription_id"]
    )
    due_df = (
        _with_term_end(with_terms_df, as_of)
        .withColumn("renewal_date", coalesce("end_date", "term_end"))
        .filter((renewal_date > as_of) & (renewal_date <= horizon_end))
    )
    labels_df = risk.build_risk_profiles(records, as_of).select(
        "customer_id", "risk_category"
    )
    return salted_join(
        due_df, labels_df, ["customer_id"], "inner", row_id=["subscription_id"]
    ).select(
        "subscription_id",
        "customer_id",
        renewal_date,
        datediff(renewal_date, lit(as_of)).alias("days_left"),
        "monthly_charges",
        "risk_category",
    )


def _filter_at_risk_subscribers(features_df: DataFrame) -> DataFrame:
    return features_df.filter(
        risk.is_current_subscriber() & (col("risk_category") != risk.LOW_RISK)
    )


def _with_term_end(contracts_df: DataFrame, as_of: date) -> DataFrame:
    """Add the first `term_end` after `as_of`.

    It is null if the contract length is missing, not positive, or too long for the first term to
    end within the renewal horizon.
    """
    months_elapsed, term, contract_length = map(
        col, ("months_run", "term", "contract_length_months")
    )
    current_term_end = add_months("start_date", months_elapsed - months_elapsed % term)
    next_term_end = add_months(
        "start_date", months_elapsed - months_elapsed % term + term
    )
    term_end = when(current_term_end > as_of, current_term_end).otherwise(next_term_end)
    return (
        contracts_df.withColumn(
            "months_run", month_number(lit(as_of)) - month_number("start_date")
        )
        .withColumn(
            "term",
            when(
                contract_length.between(1, months_elapsed + RENEWAL_HORIZON_MONTHS),
                contract_length,
            ),
        )
        .withColumn("term_end", term_end)
    )
