"""Backfill and maintain the date-partitioned risk snapshot table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stayline.analytics.snapshots import SNAPSHOT_DDL, risk_snapshots
from stayline.plans.warehouse import Warehouse
from stayline.sources.versions import PartitionedTable

# Dates computed per scan of the source tables. Each batch is committed before the next starts.
DATES_PER_PASS = 12


def backfill_snapshots(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Write snapshots for any of `dates` that are missing, and return the full table."""
    existing_dates = snapshot_table(warehouse).values()
    return replace_snapshots(
        warehouse, [day for day in dates if day.isoformat() not in existing_dates]
    )


def replace_snapshots(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Overwrite only the partitions for `dates`, for example after late-arriving data."""
    table = snapshot_table(warehouse)
    dates = sorted(set(dates))
    for start in range(0, len(dates), DATES_PER_PASS):
        batch_dates = dates[start : start + DATES_PER_PASS]
        table.replace_values(
            risk_snapshots(warehouse.records, batch_dates), batch_dates
        )
    return table.read()


def snapshot_table(warehouse: Warehouse) -> PartitionedTable:
    table_dir = f"{warehouse.folder}/risk_snapshots"
    return PartitionedTable(warehouse.spark, table_dir, SNAPSHOT_DDL, "snapshot_date")
