"""Contract billing, payment reconciliation and receivables aging."""

from datetime import date, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from stayline.functions.dates import (
    month_number,
    monthly_date_count,
    month_number_to_date,
    whole_months,
)
from stayline.functions.numbers import from_hundredths, to_hundredths, zero_if_null
from stayline.operators.calendars import expand_monthly
from stayline.operators.sizes import repartition_if_small
from stayline.schema import MONEY, SUCCESS
from stayline.sources.layout import filter_date_range

# Aging buckets for unpaid bills, mapped to their minimum age in days.
AGING_BUCKETS = {
    "owed_0_to_30": 0,
    "owed_31_to_60": 31,
    "owed_61_to_90": 61,
    "owed_over_90": 91,
}


def billing_end_date(as_of: date) -> Column:
    """Return a contract's last billable day: its churn date (even a future one), else `as_of`."""
    return coalesce("churn_date", lit(as_of))


def elapsed_months(as_of: date) -> Column:
    return whole_months(col("start_date"), billing_end_date(as_of))


def billed_months(as_of: date) -> Column:
    """Return the months in a stored total, at least 1. The billing rule excludes whole years."""
    return greatest(elapsed_months(as_of) % 12, lit(1))


def total_charges(as_of: date) -> Column:
    """Return a contract's total under the billing rule, or null if it overflows the column type."""
    return (col("monthly_charges") * billed_months(as_of)).try_cast(MONEY)


def with_total_charges(subscriptions: DataFrame, as_of: date) -> DataFrame:
    return subscriptions.withColumn("total_charges", total_charges(as_of))


def calculate_unbilled_charges(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compare each contract's charges for all elapsed months with its billing-rule total."""
    charge = col("monthly_charges")
    elapsed = charge * greatest(elapsed_months(as_of), lit(1))
    billed = charge * billed_months(as_of)
    totals = {
        "elapsed_total": elapsed,
        "component_total": billed,
        "shortfall": elapsed - billed,
    }
    return subscriptions.select(
        "subscription_id",
        elapsed_months(as_of).alias("whole_months"),
        *(total.cast("decimal(18,2)").alias(name) for name, total in totals.items()),
    )


def generate_monthly_bills(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Generate one bill per contract and month, from its start date through `billing_end_date`."""
    contracts = repartition_if_small(subscriptions)
    bills = expand_monthly(
        contracts, col("start_date"), billing_end_date(as_of), "billing_date"
    )
    return bills.select(
        "subscription_id",
        "billing_date",
        (col("step") + 1).alias("bill_number"),
        "customer_id",
        col("monthly_charges").alias("amount"),
    )


def bill_count_through(cutoff: date | Column) -> Column:
    """Count a contract's bills (see `generate_monthly_bills`) dated on or before `cutoff`."""
    return monthly_date_count(col("start_date"), least("churn_date", lit(cutoff)))


def filter_successful_payments(payments: DataFrame, cutoff: date) -> DataFrame:
    """Return the successful payments dated on or before `cutoff`."""
    return filter_date_range(payments, "payment_date", last=cutoff).filter(
        col("payment_status") == SUCCESS
    )


def reconcile_payments(
    subscriptions: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return bills, receipts and the outstanding balance per customer and month through `as_of`.

    The running balance uses monthly totals, so high-volume resellers do not skew the window.
    """
    receipts = filter_successful_payments(payments, as_of).select(
        "customer_id",
        month_number("payment_date").alias("month"),
        lit(1).alias("receipts"),
        to_hundredths("amount").alias("collected"),
    )
    measures = ("bills", "billed", "receipts", "collected")
    running_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        _aggregate_bills_by_month(subscriptions, as_of)
        .unionByName(receipts, allowMissingColumns=True)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "month")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in measures))
        .withColumn(
            "balance", F.sum(col("billed") - col("collected")).over(running_window)
        )
        .withColumn("month", month_number_to_date(col("month")))
        .withColumns(
            {n: from_hundredths(col(n)) for n in ("billed", "collected", "balance")}
        )
    )


def calculate_receivables_aging(
    subscriptions: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Split each debtor's balance into `AGING_BUCKETS`, applying receipts to bills oldest first.

    The debt older than a date is the amount billed by then minus the total collected, so five sums
    per customer are enough and individual bills never need to be joined to payments.
    """
    charge = to_hundredths("monthly_charges")
    billed = subscriptions.groupBy("customer_id").agg(
        *(
            F.sum(charge * bill_count_through(as_of - timedelta(age))).alias(name)
            for name, age in AGING_BUCKETS.items()
        )
    )
    collected = (
        filter_successful_payments(payments, as_of)
        .groupBy("customer_id")
        .agg(F.sum(to_hundredths("amount")).alias("collected"))
    )
    unpaid = (
        greatest(zero_if_null(name) - zero_if_null("collected"), lit(0))
        for name in AGING_BUCKETS
    )
    # A recent credit also settles old bills, so older debt is capped at the total balance.
    cumulative_owed = [*accumulate(unpaid, least), lit(0)]
    balance = cumulative_owed[0]
    buckets = zip(AGING_BUCKETS, pairwise(cumulative_owed))
    return (
        billed.join(collected, "customer_id", "full")
        .filter(col("customer_id").isNotNull() & (balance > 0))
        .select(
            "customer_id",
            from_hundredths(balance).alias("balance"),
            *(
                from_hundredths(owed - older).alias(name)
                for name, (owed, older) in buckets
            ),
        )
    )


def _aggregate_bills_by_month(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return bills in cents by month number, grouping same-period contracts before the explode."""
    first_month = col("first_month")
    months = col("months")
    billing_months = when(months > 0, sequence(first_month, first_month + months - 1))
    return (
        subscriptions.groupBy(
            "customer_id",
            month_number("start_date").alias("first_month"),
            bill_count_through(as_of).alias("months"),
        )
        .agg(
            count("*").alias("bills"),
            F.sum(to_hundredths("monthly_charges")).alias("billed"),
        )
        .select(
            "customer_id", explode(billing_months).alias("month"), "bills", "billed"
        )
    )
