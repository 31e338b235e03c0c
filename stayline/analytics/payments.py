"""Payment analytics. This is the largest table and is skewed: one reseller may own a third of it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, min_by, struct, when

from stayline.functions.numbers import sum_fixed_point
from stayline.operators.duplicates import find_duplicate_rows
from stayline.operators.ordered import NextNonNull, with_window_columns
from stayline.schema import FAILED, SUCCESS

PAYMENT_ORDER = ("payment_date", "payment_id")
MIN_STREAK_LENGTH = 2
RECOVERY_WINDOW_DAYS = 21

_DETAIL_COLUMNS = ("payment_id", "customer_id", "payment_date", "amount")


def summarize_by_status(payments: DataFrame) -> DataFrame:
    """Return the payment count and total amount per status, excluding late fees."""
    return payments.groupBy("payment_status").agg(
        count("*").alias("count"), sum_fixed_point("amount").alias("total_amount")
    )


def find_top_payer(payments: DataFrame) -> int | None:
    """Return the id of the customer with the most payments (lowest id on ties), or None if none."""
    counts = (
        payments.filter(col("customer_id").isNotNull()).groupBy("customer_id").count()
    )
    top = counts.orderBy(desc("count"), "customer_id").first()
    return top.customer_id if top else None


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find successful payments that duplicate the customer, date and amount of a lower-id one."""
    successful = payments.filter(col("payment_status") == SUCCESS)
    return (
        find_duplicate_rows(
            successful, ["customer_id", "payment_date", "amount"], "payment_id"
        )
        .filter(col("payment_id") != col("first_id"))
        .select(
            *_DETAIL_COLUMNS,
            col("first_id").alias("original_payment_id"),
            col("occurrences").alias("group_size"),
        )
    )


def find_failure_streaks(payments: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed payments per customer.

    Failures are grouped by the id of the next non-failed payment, which is null for an open streak.
    """
    failed = col("failed")
    attempts = payments.filter(col("customer_id").isNotNull()).select(
        *_DETAIL_COLUMNS, col("payment_status").eqNullSafe(FAILED).alias("failed")
    )
    ended_by = NextNonNull(when(~failed, col("payment_id")))
    with_streak_end = with_window_columns(
        attempts, ["customer_id"], PAYMENT_ORDER, ended_by=ended_by
    )
    return (
        with_streak_end.filter(failed)
        .groupBy("customer_id", "ended_by")
        .agg(
            min_by("payment_id", struct(*PAYMENT_ORDER)).alias("first_payment_id"),
            F.min("payment_date").alias("first_date"),
            F.max("payment_date").alias("last_date"),
            count("*").alias("failures"),
            sum_fixed_point("amount").alias("failed_amount"),
        )
        .filter(col("failures") >= MIN_STREAK_LENGTH)
        .select(
            "first_payment_id",
            "customer_id",
            "first_date",
            "last_date",
            "failures",
            "failed_amount",
            col("ended_by").isNull().alias("still_open"),
        )
    )


def find_failure_recoveries(payments: DataFrame) -> DataFrame:
    """Match each failed payment to the customer's next successful payment of the same amount.

    The recovery columns are null if there is no match within `RECOVERY_WINDOW_DAYS`.
    """
    succeeded = col("succeeded")
    attempts = payments.filter(col("payment_status").isin(SUCCESS, FAILED)).select(
        *_DETAIL_COLUMNS, (col("payment_status") == SUCCESS).alias("succeeded")
    )
    success_key = when(
        succeeded & col("customer_id").isNotNull(), struct(*PAYMENT_ORDER)
    )
    with_retry = with_window_columns(
        attempts,
        ["customer_id", "amount"],
        PAYMENT_ORDER,
        retry=NextNonNull(success_key),
    )
    days_to_retry = datediff("retry.payment_date", "payment_date")
    return with_retry.filter(~succeeded).select(
        *_DETAIL_COLUMNS,
        when(days_to_retry <= RECOVERY_WINDOW_DAYS, col("retry.payment_id")).alias(
            "recovery_payment_id"
        ),
        when(days_to_retry <= RECOVERY_WINDOW_DAYS, days_to_retry).alias(
            "days_to_recover"
        ),
    )
