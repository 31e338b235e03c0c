"""Service spells (periods of continuous contract coverage) and payments that fall outside them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    exists,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from stayline.functions.dates import month_start
from stayline.functions.numbers import percentage
from stayline.operators.calendars import merge_periods_into_runs
from stayline.operators.skew import salted_join

QUICK_WIN_BACK_DAYS = 90

# Sentinel epoch day for open-ended contracts, later than any valid date.
_OPEN_END_DAY = 2**31


def build_service_spells(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's continuous coverage through `as_of`, with the gap before each spell."""
    spells = _merge_contract_intervals(
        subscriptions, unix_date(least("churn_date", lit(as_of)))
    )
    return spells.select(
        "customer_id",
        date_from_unix_date("first_day").alias("spell_start"),
        date_from_unix_date("last_day").alias("spell_end"),
        "subscriptions",
        "days_away",
    )


def summarize_win_backs(spells: DataFrame, as_of: date) -> DataFrame:
    """Summarize win-backs by the month in which each spell from `build_service_spells` ended."""
    days_away = lead("days_away").over(
        Window.partitionBy("customer_id").orderBy("spell_start")
    )
    departures = count("*")
    returns = count("days_away")
    return (
        spells.select("spell_end", days_away.alias("days_away"))
        .filter(col("spell_end") < as_of)
        .groupBy(month_start("spell_end").alias("month"))
        .agg(
            departures.alias("departures"),
            returns.alias("returns"),
            count_if(col("days_away") <= QUICK_WIN_BACK_DAYS).alias("quick_returns"),
            percentage(returns, departures).alias("win_back_pct"),
            avg("days_away").alias("avg_days_away"),
        )
    )


def find_uncovered_payments(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payments dated outside all their customer's contracts, with the reason in `finding`.

    Contracts are merged into spells first, and each payment is checked against the gaps between
    them. Most customers have no gaps, and the date range bounds the gap count even for a reseller.
    """
    days_away = col("days_away")
    spell_start = col("first_day")
    gap_before = struct(
        (spell_start - days_away).alias("first"), (spell_start - 1).alias("last")
    )
    coverage = (
        _merge_contract_intervals(
            subscriptions, coalesce(unix_date("churn_date"), lit(_OPEN_END_DAY))
        )
        .groupBy("customer_id")
        .agg(
            F.min("first_day").alias("earliest"),
            F.max("last_day").alias("latest"),
            collect_list(when(days_away > 0, gap_before)).alias("gaps"),
        )
    )
    payment_day = unix_date("payment_date")
    in_gap = exists("gaps", lambda gap: payment_day.between(gap["first"], gap["last"]))
    finding = (
        when(col("customer_id").isNull(), "no_customer")
        .when(col("earliest").isNull(), "no_contract")
        .when(payment_day < col("earliest"), "before_start")
        .when(payment_day > col("latest"), "after_churn")
        .when(in_gap, "between_contracts")
    )
    return (
        salted_join(payments, coverage, ["customer_id"], "left", row_id=["payment_id"])
        .select(
            "payment_id",
            "customer_id",
            "payment_date",
            "amount",
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )


def _merge_contract_intervals(subscriptions: DataFrame, last_day: Column) -> DataFrame:
    """Merge each customer's overlapping and adjacent contracts into intervals of epoch days."""
    first_day = unix_date("start_date")
    by_start_day = (
        subscriptions.filter(col("customer_id").isNotNull() & (first_day <= last_day))
        .groupBy("customer_id", first_day.alias("first_day"))
        .agg(F.max(last_day).alias("last_day"), count("*").alias("subscriptions"))
    )
    gap = col("first_day") - col("reached") - 1
    return (
        merge_periods_into_runs(
            by_start_day, ["customer_id"], "first_day", "last_day", lit(1)
        )
        .groupBy("customer_id", "run")
        .agg(
            F.max(when(gap > 0, gap)).alias("days_away"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("subscriptions").alias("subscriptions"),
        )
    )
