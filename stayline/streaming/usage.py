"""Streaming aggregation of satisfaction and tickets per segment over seven-day sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    sequence,
    try_divide,
    when,
)

from stayline.analytics.risk import LOW_SATISFACTION_THRESHOLD
from stayline.operators.skew import salted_join
from stayline.schema import SCORE_BOUNDS, USAGE_INTAKE
from stayline.sources.versions import VersionedTable
from stayline.streaming.job import FeedJob, add_to_totals

WINDOW_DAYS = 7


class UsageWindowStream(FeedJob):
    """Maintains totals over sliding windows of `WINDOW_DAYS` days, starting daily at midnight."""

    name = "usage_windows"
    inputs = (USAGE_INTAKE,)

    @property
    def table(self) -> VersionedTable:
        ddl = (
            "window_start date, customer_segment string, readings bigint, support_tickets bigint, "
            "score_total bigint, scores bigint, unhappy_readings bigint"
        )
        return self.warehouse.output(
            "usage_windows", ddl, ["window_start", "customer_segment"]
        )

    def news(self, readings_df: DataFrame) -> DataFrame:
        score = col("satisfaction_score")
        return readings_df.dropna(subset=["customer_id", "record_date"]).select(
            "intake_id",
            "customer_id",
            col("record_date").cast("date").alias("day"),
            "support_tickets",
            when(score.between(*SCORE_BOUNDS), score).alias("score"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        segments_df = self.warehouse.customers.select("customer_id", "customer_segment")
        daily_totals_df = (
            salted_join(
                batch_df, segments_df, ["customer_id"], "inner", row_id=["intake_id"]
            )
            .groupBy("day", "customer_segment")
            .agg(
                count("*").alias("readings"),
                F.sum("support_tickets").alias("support_tickets"),
                F.sum("score").alias("score_total"),
                count("score").alias("scores"),
                count_if(col("score") < LOW_SATISFACTION_THRESHOLD).alias(
                    "unhappy_readings"
                ),
            )
        )
        # Explode the daily totals into their windows; `F.window` would replicate every reading.
        window_starts = explode(sequence(date_sub("day", WINDOW_DAYS - 1), "day"))
        add_to_totals(
            self.table,
            daily_totals_df.withColumn("window_start", window_starts).drop("day"),
            label,
        )

    def current(self) -> DataFrame:
        return self.table.read().select(
            "window_start",
            "customer_segment",
            "readings",
            "support_tickets",
            try_divide("score_total", "scores").alias("avg_satisfaction"),
            "unhappy_readings",
        )
