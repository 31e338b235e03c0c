"""Streaming jobs that aggregate payment attempts into daily totals and collection cases."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stayline.functions.numbers import zero_if_null
from stayline.operators.calendars import merge_periods_into_runs
from stayline.operators.conform import cast_columns
from stayline.quality.rules import is_valid, validate
from stayline.schema import FAILED, MONEY_TOTAL, PAYMENT_INTAKE, PAYMENTS
from stayline.session import run_concurrently
from stayline.sources.versions import VersionedTable
from stayline.streaming.job import FeedJob, add_to_totals

EPISODE_GAP = timedelta(hours=72)


class PaymentTotalsStream(FeedJob):
    """Maintains the count, total amount and late fees of valid attempts per day and status."""

    name = "payment_totals"
    inputs = (PAYMENT_INTAKE,)

    @property
    def table(self) -> VersionedTable:
        ddl = (
            "payment_day date, payment_status string, payments bigint, "
            f"total_amount {MONEY_TOTAL}, total_late_fees {MONEY_TOTAL}"
        )
        return self.warehouse.output(
            "daily_payments", ddl, ["payment_day", "payment_status"]
        )

    def news(self, attempts_df: DataFrame) -> DataFrame:
        return attempts_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        validated_df = validate(
            batch_df, PAYMENT_INTAKE, self.warehouse.parents_of(PAYMENT_INTAKE)
        )
        increments_df = cast_columns(validated_df.filter(is_valid()), PAYMENTS).select(
            col("payment_date").alias("payment_day"),
            "payment_status",
            lit(1).alias("payments"),
            col("amount").alias("total_amount"),
            col("late_fee").alias("total_late_fees"),
        )
        quarantine = self.warehouse.quarantine(PAYMENT_INTAKE)
        writes = [
            partial(add_to_totals, self.table, increments_df, label),
            partial(quarantine.upsert, validated_df.filter(~is_valid()), label),
        ]
        run_concurrently(self.spark, writes)


class FailureEpisodeStream(FeedJob):
    """Sessionizes each customer's failed attempts into episodes with gaps of at most `EPISODE_GAP`.

    Spark's session windows drop rows older than the watermark, but a late-arriving failure may
    bridge two old episodes. Each micro-batch is therefore merged into the stored episodes of the
    affected customers.
    """

    name = "failure_episodes"
    inputs = (PAYMENT_INTAKE,)

    @property
    def table(self) -> VersionedTable:
        ddl = (
            "customer_id bigint, first_failure timestamp_ntz, last_failure timestamp_ntz, "
            "failures bigint, failed_amount decimal(38,4)"
        )
        return self.warehouse.output("failure_episodes", ddl, ["customer_id"])

    def news(self, attempts_df: DataFrame) -> DataFrame:
        return (
            attempts_df.filter(col("payment_status") == FAILED)
            .dropna(subset=["customer_id", "payment_date"])
            .select("intake_id", "customer_id", "payment_date", "amount")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Same-day failures always share an episode, so pre-aggregate by day. This reduces a hot
        # key, such as a reseller, to one row per day.
        daily_df = batch_df.groupBy(
            "customer_id", col("payment_date").cast("date").alias("day")
        ).agg(
            F.min("payment_date").alias("first_failure"),
            F.max("payment_date").alias("last_failure"),
            count("*").alias("failures"),
            F.sum("amount").alias("failed_amount"),
        )
        affected_customers_df = batch_df.select("customer_id").distinct()
        existing_episodes_df = self.table.read().join(
            affected_customers_df, "customer_id", "left_semi"
        )
        periods_df = existing_episodes_df.unionByName(daily_df.drop("day"))
        max_gap = lit(EPISODE_GAP)
        merged_df = (
            merge_periods_into_runs(
                periods_df, ["customer_id"], "first_failure", "last_failure", max_gap
            )
            .groupBy("customer_id", "run")
            .agg(
                F.min("first_failure").alias("first_failure"),
                F.max("last_failure").alias("last_failure"),
                F.sum("failures").alias("failures"),
                zero_if_null(F.sum("failed_amount")).alias("failed_amount"),
            )
        )
        self.table.upsert(merged_df, label)
