"""Maintain the churn rate per segment as contracts are cancelled, reinstated and repriced."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stayline.analytics.changes import get_updated_contracts, get_latest_changes
from stayline.functions.numbers import zero_if_null, percentage
from stayline.schema import MONEY_TOTAL, SUBSCRIPTION_CHANGES, SUBSCRIPTIONS
from stayline.session import run_concurrently
from stayline.sources.scratch import materialized
from stayline.sources.versions import VersionedTable
from stayline.streaming.job import StreamJob, add_to_totals

_INITIAL_LABEL = "opening"


class ChurnRateStream(StreamJob):
    """Upserts change events into a copy of the contracts and propagates only the deltas.

    Each micro-batch updates the state of the affected customers and adds their deltas to the
    segment totals, which avoids re-aggregating all contracts. The job tracks the customers and
    contracts that existed at its first start, and assumes every change is newer than that snapshot.
    """

    name = "churn_rates"
    inputs = (SUBSCRIPTION_CHANGES,)

    @property
    def contracts(self) -> VersionedTable:
        """A private copy of the contracts, so other jobs cannot put it out of sync with `standings`."""
        return self.warehouse.output(
            "live_subscriptions", SUBSCRIPTIONS.ddl, [SUBSCRIPTIONS.key]
        )

    @property
    def standings(self) -> VersionedTable:
        """Per-customer state: cancelled contract count and the latest deltas to segment totals."""
        ddl = (
            "customer_id bigint, customer_segment string, cancelled bigint, "
            f"churned_change int, charges_change {MONEY_TOTAL}"
        )
        return self.warehouse.output("customer_standings", ddl, ["customer_id"])

    @property
    def table(self) -> VersionedTable:
        ddl = (
            "customer_segment string, total_customers bigint, churned_customers bigint, "
            f"open_monthly_charges {MONEY_TOTAL}"
        )
        return self.warehouse.output("segment_churn", ddl, ["customer_segment"])

    def prepare(self) -> None:
        """On the first run, snapshot the contracts and apply them as one delta to a zero state."""
        self.contracts.replace(self.warehouse.subscriptions, _INITIAL_LABEL)
        initial_state_df = self.warehouse.customers.withColumn("cancelled", lit(0))
        deltas_df = _net_customer_deltas(
            self.contracts.read_written(_INITIAL_LABEL).withColumn("sign", lit(1))
        )
        self._record(
            initial_state_df.join(deltas_df, "customer_id", "left"), _INITIAL_LABEL
        )

    def news(self, changes_df: DataFrame) -> DataFrame:
        return get_latest_changes(changes_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        contracts = self.contracts
        affected_df = contracts.read(before=label).join(
            batch_df, "subscription_id", "left_semi"
        )
        with materialized(self.spark, affected_df) as old_df:
            new_df = get_updated_contracts(old_df, batch_df)
            signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
                new_df.withColumn("sign", lit(1))
            )
            customer_ids_df = old_df.select("customer_id").distinct()
            state_df = self.standings.read(before=label).join(
                customer_ids_df, "customer_id", "left_semi"
            )
            state_with_deltas_df = state_df.join(
                _net_customer_deltas(signed_df), "customer_id"
            )
            writes = [
                partial(contracts.upsert, new_df, label),
                partial(self._record, state_with_deltas_df, label),
            ]
            run_concurrently(self.spark, writes)

    def current(self) -> DataFrame:
        churn_rate = percentage(col("churned_customers"), col("total_customers"))
        return self.table.read().select(
            "customer_segment",
            "total_customers",
            "churned_customers",
            churn_rate.alias("churn_rate_pct"),
            "open_monthly_charges",
        )

    def _record(self, state_with_deltas_df: DataFrame, label: str) -> None:
        """Apply the joined `_net_customer_deltas` to the customer state and the segment totals."""
        old_cancelled = col("cancelled")
        new_cancelled = old_cancelled + zero_if_null("more_cancelled")
        state_cols = {
            "cancelled": new_cancelled,
            "churned_change": (new_cancelled > 0).cast("int")
            - (old_cancelled > 0).cast("int"),
            "charges_change": col("more_charges"),
        }
        self.standings.upsert(state_with_deltas_df.withColumns(state_cols), label)
        segment_deltas_df = self.standings.read_written(label).select(
            "customer_segment",
            lit(int(label == _INITIAL_LABEL)).alias("total_customers"),
            col("churned_change").alias("churned_customers"),
            col("charges_change").alias("open_monthly_charges"),
        )
        add_to_totals(self.table, segment_deltas_df, label)


def _net_customer_deltas(signed_df: DataFrame) -> DataFrame:
    """Sum added (`sign` 1) and retracted (`sign` -1) contracts into net deltas per customer."""
    sign = col("sign")
    is_open = col("churn_date").isNull()
    return signed_df.groupBy("customer_id").agg(
        F.sum(when(~is_open, sign)).alias("more_cancelled"),
        F.sum(when(is_open, sign * col("monthly_charges"))).alias("more_charges"),
    )
