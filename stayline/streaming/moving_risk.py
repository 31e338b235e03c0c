"""Risk labels over a rolling lookback window: usage readings expire as the date advances."""

from collections.abc import Callable
from datetime import date
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from stayline.analytics import risk
from stayline.functions.numbers import zero_if_null
from stayline.plans.warehouse import Warehouse
from stayline.schema import PAYMENTS, USAGE_METRICS
from stayline.sources.layout import filter_date_range
from stayline.sources.versions import VersionedTable
from stayline.streaming.job import StreamJob

OUTPUT_COLUMNS = (
    "customer_id",
    "recent_readings",
    *risk.RULE_INPUT_COLUMNS,
    "risk_category",
)

_TOTAL_COLUMNS = (
    "recent_readings",
    "score_total",
    "scores",
    "total_support_tickets",
    "failed_payments_count",
)
_TOTALS_DDL = ", ".join(f"{name} bigint" for name in ("customer_id", *_TOTAL_COLUMNS))
_DAILY_TABLES = "daily_risk"


class RollingRiskStream(StreamJob):
    """Maintains a snapshot table of every customer's risk for each date returned by `clock`.

    Each micro-batch appends its daily totals to an activity log and upserts its per-customer totals
    into the current snapshot. When the date advances, a new snapshot is built from the log and the
    previous one is left unchanged. The new snapshot is committed with the label of the last batch
    it includes, so a replayed batch is not counted twice.

    The date never moves backwards. With `after_stored`, the log is backfilled from the stored usage
    readings and payments, which must not be streamed again.
    """

    name = "risk_labels"
    inputs = (USAGE_METRICS, PAYMENTS)

    def __init__(
        self,
        warehouse: Warehouse,
        clock: Callable[[], date] = date.today,
        after_stored: bool = False,
    ) -> None:
        super().__init__(warehouse)
        self.clock = clock
        self.after_stored = after_stored
        self.checkpoint += "/moving"
        self._writing = RLock()

    @property
    def table(self) -> VersionedTable:
        """The activity log. Failed payments never expire, so their `record_date` is null."""
        return self.warehouse.output(
            "risk_activity", f"record_date date, {_TOTALS_DDL}"
        )

    def table_on(self, snapshot_date: date) -> VersionedTable:
        ddl = f"{_TOTALS_DDL}, avg_satisfaction double, risk_category string"
        return self.warehouse.output(
            f"{_DAILY_TABLES}/{snapshot_date}", ddl, ["customer_id"]
        )

    def prepare(self) -> None:
        if self.after_stored and not self.table.exists():
            stored_tables = self.warehouse.records
            usage_df = filter_date_range(
                stored_tables.usage,
                "record_date",
                risk.recent_usage_start(self._today()),
            )
            self._log(
                self.news(usage_df, stored_tables.payments), self._today(), "stored"
            )

    def news(self, usage_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        readings_df = usage_df.dropna(subset="record_date").select(
            "customer_id", "record_date", "satisfaction_score", "support_tickets"
        )
        failed_payments_df = payments_df.filter(risk.is_failed_payment()).select(
            "customer_id"
        )
        return readings_df.unionByName(failed_payments_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with self._writing:
            today = self._today()
            self._log(batch_df, today, label)
            snapshot = self._opened(today)
            batch_totals_df = self.table.read_written(label)
            affected_customers_df = self.warehouse.customers.join(
                batch_totals_df, "customer_id", "left_semi"
            )
            existing_totals_df = snapshot.read().join(
                batch_totals_df, "customer_id", "left_semi"
            )
            combined_df = existing_totals_df.unionByName(
                batch_totals_df, allowMissingColumns=True
            )
            snapshot.upsert(_classify_risk(affected_customers_df, combined_df), label)

    def tick(self) -> None:
        with self._writing:
            self._opened(self._today())

    def current(self) -> DataFrame:
        with self._writing:
            return self._opened(self._today()).read().select(*OUTPUT_COLUMNS)

    def _today(self) -> date:
        snapshot_dates = self.table.files.names(
            f"{self.warehouse.folder}/{_DAILY_TABLES}", "????-??-??"
        )
        return max(
            self.clock(), next(map(date.fromisoformat, snapshot_dates), date.min)
        )

    def _log(self, activity_df: DataFrame, today: date, label: str) -> None:
        daily_totals_df = (
            _filter_to_lookback_window(today, activity_df)
            .groupBy("customer_id", "record_date")
            .agg(
                count("record_date").alias("recent_readings"),
                F.sum("satisfaction_score").alias("score_total"),
                count("satisfaction_score").alias("scores"),
                F.sum("support_tickets").alias("total_support_tickets"),
                count_if(col("record_date").isNull()).alias("failed_payments_count"),
            )
        )
        # Sort by date so later snapshots can skip expired readings using Parquet statistics.
        self.table.append(daily_totals_df.sortWithinPartitions("record_date"), label)

    def _opened(self, snapshot_date: date) -> VersionedTable:
        """Return the snapshot for `snapshot_date`, building it from the activity log if missing."""
        snapshot = self.table_on(snapshot_date)
        if not snapshot.exists():
            last_label = next(
                (version.label for version in reversed(self.table.live())), ""
            )
            lookback_df = _filter_to_lookback_window(snapshot_date, self.table.read())
            snapshot.replace(
                _classify_risk(self.warehouse.customers, lookback_df), last_label
            )
        return snapshot


def _filter_to_lookback_window(as_of: date, df: DataFrame) -> DataFrame:
    record_date = col("record_date")
    return df.filter(
        record_date.isNull() | (record_date >= risk.recent_usage_start(as_of))
    )


def _classify_risk(customers_df: DataFrame, subtotals_df: DataFrame) -> DataFrame:
    totals_df = subtotals_df.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    avg_satisfaction = risk.satisfaction_or_default(try_divide("score_total", "scores"))
    return (
        customers_df.select("customer_id")
        .join(totals_df, "customer_id", "left")
        .withColumns({name: zero_if_null(name) for name in _TOTAL_COLUMNS})
        .withColumn("avg_satisfaction", avg_satisfaction)
        .withColumn("risk_category", risk.risk_category())
    )
