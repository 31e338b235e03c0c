"""Jobs that update the subscriptions table and the lifetime values derived from it.

Each job is idempotent and writes a new table version, so an interrupted run leaves the previous
version intact.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stayline.analytics.billing import with_total_charges
from stayline.analytics.changes import (
    apply_changes,
    get_updated_contracts,
    get_latest_changes,
)
from stayline.analytics.value import LIFETIME_VALUE_DDL, calculate_lifetime_value
from stayline.operators.skew import salted_join
from stayline.plans.warehouse import Warehouse
from stayline.quality.rules import BROKEN_RULES, FOREIGN_KEY
from stayline.schema import SUBSCRIPTION_CHANGES, SUBSCRIPTIONS
from stayline.session import run_concurrently
from stayline.sources.scratch import materialize
from stayline.sources.versions import VersionedTable, fingerprint_files


def update_total_charges(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Write and return a new subscriptions version with only `total_charges` recomputed."""
    warehouse.table(SUBSCRIPTIONS).replace(
        with_total_charges(warehouse.subscriptions, as_of)
    )
    return warehouse.subscriptions


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply the latest change to each subscription, then write and return the new version.

    The latest changes are persisted in `applied_changes`, so a late-arriving older change cannot
    overwrite a newer one. Changes to unknown subscriptions are quarantined.
    """
    key = SUBSCRIPTIONS.key
    warehouse.table(SUBSCRIPTIONS).replace(merged_contracts(warehouse, changes))
    applied_df = _applied_changes_table(warehouse).read()
    last_change_ids = applied_df.select(key, col("change_id").alias("last_change_id"))
    return warehouse.subscriptions.join(last_change_ids, key, "left")


def merged_contracts(
    warehouse: Warehouse, changes: DataFrame, label: str = ""
) -> DataFrame:
    """Persist applied and orphan changes; return the merged subscriptions for the caller to write.

    If `label` is given, changes are applied to the snapshot preceding the writes with that label.
    """
    stored = warehouse.read(SUBSCRIPTIONS, before=label)
    applied_table = _applied_changes_table(warehouse)
    latest_df = get_latest_changes(
        applied_table.read(before=label).unionByName(changes)
    )
    writes = [
        partial(
            applied_table.replace,
            latest_df.join(stored, SUBSCRIPTIONS.key, "left_semi"),
            label,
        ),
        partial(_quarantine_orphan_changes, warehouse, changes, stored, label),
    ]
    run_concurrently(warehouse.spark, writes)
    return apply_changes(stored, applied_table.read())


def refresh_lifetime_values(
    warehouse: Warehouse, changes: DataFrame, as_of: date
) -> DataFrame:
    """Upsert lifetime values for the customers affected by `changes` and return the full table.

    `changes` must contain every change not yet merged into the subscriptions. Tenure depends on the
    date, so each `as_of` has its own table. The table is fully rebuilt on first use and whenever
    customer or subscription files are added or rewritten.
    """
    customers = warehouse.customers
    stored = warehouse.subscriptions
    ddl = f"{LIFETIME_VALUE_DDL}, refreshed boolean"
    table = warehouse.output(f"lifetime_values/{as_of}", ddl, ["customer_id"])
    baseline_df = calculate_lifetime_value(customers, stored, as_of).withColumn(
        "refreshed", lit(False)
    )
    updates_df = with_total_charges(
        get_updated_contracts(stored, get_latest_changes(changes)), as_of
    )
    fingerprint = fingerprint_files(customers, stored)
    actions = [
        partial(table.replace, baseline_df, fingerprint),
        partial(materialize, updates_df, "edited"),
    ]
    _, materialized_updates = run_concurrently(warehouse.spark, actions)
    affected_ids = materialized_updates.select("customer_id").dropna().distinct()
    affected_df = salted_join(
        stored, affected_ids, ["customer_id"], "left_semi", row_id=["subscription_id"]
    )
    merged_df = affected_df.join(
        materialized_updates, "subscription_id", "left_anti"
    ).unionByName(materialized_updates)
    ltv_df = calculate_lifetime_value(
        customers.join(affected_ids, "customer_id", "left_semi"), merged_df, as_of
    )
    table.upsert(ltv_df.withColumn("refreshed", lit(True)))
    return table.read()


def _applied_changes_table(warehouse: Warehouse) -> VersionedTable:
    epoch = warehouse.table(SUBSCRIPTIONS).epoch()
    return warehouse.output(f"applied_changes/epoch-{epoch}", SUBSCRIPTION_CHANGES.ddl)


def _quarantine_orphan_changes(
    warehouse: Warehouse, changes: DataFrame, stored: DataFrame, label: str
) -> None:
    key = SUBSCRIPTIONS.key
    change_id = SUBSCRIPTION_CHANGES.key
    deduped_df = changes.distinct()
    orphans_df = salted_join(
        deduped_df, stored.select(key), [key], "left_anti", row_id=[change_id]
    )
    warehouse.quarantine(SUBSCRIPTION_CHANGES).upsert(
        orphans_df.withColumn(BROKEN_RULES, lit([f"{FOREIGN_KEY}:{key}"])), label
    )
