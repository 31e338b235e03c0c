"""Risk labels for a fixed as-of date, updated as usage readings and payments arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from stayline.analytics import risk
from stayline.functions.numbers import zero_if_null
from stayline.plans.warehouse import Warehouse
from stayline.schema import PAYMENTS, USAGE_METRICS
from stayline.sources.versions import VersionedTable
from stayline.streaming.job import StreamJob


class RiskStream(StreamJob):
    """Maintains the risk rule's inputs as running totals, with one state row per customer.

    Expired readings cannot be removed from a running total, so each `as_of` has its own state and
    output table. Use `RollingRiskStream` for a job whose date advances daily.
    """

    name = "risk_labels"
    inputs = (USAGE_METRICS, PAYMENTS)

    def __init__(self, warehouse: Warehouse, as_of: date) -> None:
        super().__init__(warehouse)
        self.as_of = as_of
        self.checkpoint += f"/{as_of}"

    @property
    def table(self) -> VersionedTable:
        ddl = (
            "customer_id bigint, avg_satisfaction double, total_support_tickets bigint, "
            "failed_payments_count bigint, risk_category string"
        )
        return self.warehouse.output(
            f"customer_risk/{self.as_of}", ddl, ["customer_id"]
        )

    def news(self, usage_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        readings_df = usage_df.filter(
            col("record_date") >= risk.recent_usage_start(self.as_of)
        ).select("customer_id", "satisfaction_score", "support_tickets")
        attempts_df = payments_df.select("customer_id", "payment_status")
        return (
            readings_df.unionByName(attempts_df, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.sum("satisfaction_score").alias("score_total"),
                count("satisfaction_score").alias("scores"),
                zero_if_null(F.sum("support_tickets")).alias("total_support_tickets"),
                count_if(risk.is_failed_payment()).alias("failed_payments_count"),
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        avg_satisfaction = risk.satisfaction_or_default(
            try_divide("score_total", "scores")
        )
        classified_df = (
            batch_df.join(self.warehouse.customers.select("customer_id"), "customer_id")
            .withColumn("avg_satisfaction", avg_satisfaction)
            .withColumn("risk_category", risk.risk_category())
        )
        self.table.upsert(classified_df, label)
