"""Nightly job: load the feeds, merge the change log, recompute charges and publish atomically."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline import schema
from stayline.analytics import risk, views
from stayline.analytics.billing import with_total_charges
from stayline.analytics.value import current_status
from stayline.plans.loads import IngestBatch, FeedLoad
from stayline.plans.updates import merged_contracts
from stayline.plans.warehouse import Warehouse
from stayline.schema import SUBSCRIPTION_CHANGES, SUBSCRIPTION_INTAKE, SUBSCRIPTIONS
from stayline.session import run_concurrently
from stayline.sources.dataset import JOINT_LABEL_PREFIX, CustomerRecords
from stayline.sources.versions import VersionedTable, fingerprint_values

_CUSTOMER_SUMMARY_DDL = (
    f"customer_id bigint, total_subscriptions bigint, total_revenue {schema.MONEY_TOTAL}, "
    "current_status string, avg_satisfaction double, total_support_tickets bigint, "
    "failed_payments_count bigint, risk_category string, previous_status string, "
    "previous_category string"
)


def run_nightly(
    spark: SparkSession, input_dir: str, warehouse_dir: str, as_of: date
) -> DataFrame:
    """Apply the nightly feeds and change log; return each customer's old and new status and risk.

    All writes share one label, so none is visible to readers until the last completes. An
    interrupted run resumes where it stopped, unless another job has since changed the tables. In
    that case it starts over and its earlier writes are never published. Rerunning a completed run
    only returns the stored result.
    """
    warehouse = Warehouse(spark, warehouse_dir, input_dir)
    batch = IngestBatch(warehouse, (*schema.FEEDS, SUBSCRIPTION_CHANGES))
    run_prefix = f"{JOINT_LABEL_PREFIX}{as_of}-{batch.label}"
    label = next(
        (name for name in warehouse.published() if name.startswith(run_prefix)), None
    )
    if label is None:
        warehouse.adopt_all(schema.STORED_TABLES)
        for feed in schema.FEEDS:
            FeedLoad(warehouse, feed, batch, as_of, run_prefix).publish_abandoned_runs()
        latest_versions = (
            (s.name, warehouse.table(s).live()[-1].number) for s in schema.STORED_TABLES
        )
        label = f"{run_prefix}-{fingerprint_values(latest_versions)}"
        with warehouse.publishing(label) as staging:
            _apply_nightly_batch(staging, batch, as_of, label)
    views.create_views(warehouse.records, as_of)
    return _customer_summary_table(warehouse).read_written(label)


def _apply_nightly_batch(
    staging: Warehouse, batch: IngestBatch, as_of: date, label: str
) -> None:
    loads = {
        feed: FeedLoad(staging, feed, batch, as_of, label) for feed in schema.FEEDS
    }
    merge_task = partial(
        merged_contracts, staging, batch.rows[SUBSCRIPTION_CHANGES], label
    )
    merged, *_ = run_concurrently(
        staging.spark, [merge_task, *(load.decide for load in loads.values())]
    )
    contracts = merged.select(*SUBSCRIPTIONS.columns).union(
        loads[SUBSCRIPTION_INTAKE].inserted()
    )
    # Write under the run's label so that the feed load does not append the new contracts again.
    staging.table(SUBSCRIPTIONS).replace(with_total_charges(contracts, as_of), label)
    run_concurrently(staging.spark, [load.publish for load in loads.values()])

    previous_records = CustomerRecords(
        *(staging.scan(spec, before=label) for spec in schema.GROWING_TABLES)
    )
    previous_summary = _build_customer_summary(previous_records, as_of).select(
        "customer_id",
        col("current_status").alias("previous_status"),
        col("risk_category").alias("previous_category"),
    )
    summary = _build_customer_summary(staging.records, as_of).join(
        previous_summary, "customer_id", "left"
    )
    _customer_summary_table(staging).replace(summary, label)


def _build_customer_summary(records: CustomerRecords, as_of: date) -> DataFrame:
    return risk.build_risk_profiles(records, as_of, "total_revenue").withColumns(
        {
            "total_subscriptions": col("num_subscriptions"),
            "current_status": current_status(),
        }
    )


def _customer_summary_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.output("nightly_standings", _CUSTOMER_SUMMARY_DDL)
