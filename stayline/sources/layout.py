"""Partitioning and sort order of the growing warehouse tables, used in place of database indexes.

Each table is partitioned by one derived column and sorted within its files by other columns. Reads
prune partitions on the former, and skip row groups and pages using Parquet statistics on the
latter. Large partitions are written by many tasks, so a skewed key such as a reseller spans many
files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from stayline import schema
from stayline.functions.dates import month_start
from stayline.schema import Field

CUSTOMER_BUCKETS = 8


@dataclass(frozen=True)
class PartitionLayout:
    """A table's physical layout: `derive` computes the `partition` column from `source`.

    Rows are sorted by `sort_by` within each partition. Columns that are used for point lookups but
    are not in sorted order get Parquet Bloom filters.
    """

    partition: Field
    source: str
    derive: Callable[[Column], Column]
    sort_by: tuple[str, ...]
    bloom_filters: tuple[str, ...] = ()

    def writer(
        self, df: DataFrame, regroup: bool, above: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return a writer for this layout, with `above` as the leading partition columns.

        Set `regroup` to shuffle input that is not already clustered by partition. Otherwise every
        task would write to every partition.
        """
        partition_cols = (*above, self.partition.name)
        df = df.withColumn(self.partition.name, self.derive(col(self.source)))
        clustered_df = df.hint("rebalance", *partition_cols) if regroup else df
        options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.bloom_filters
        }
        options["parquet.bloom.filter.adaptive.enabled"] = True
        sorted_df = clustered_df.sortWithinPartitions(*partition_cols, *self.sort_by)
        return sorted_df.write.options(**options).partitionBy(*partition_cols)


LAYOUTS = {
    schema.CUSTOMERS: PartitionLayout(
        Field("declared_segment", "string"),
        source="customer_segment",
        derive=lambda segment: when(segment.isin(*schema.SEGMENTS), segment),
        sort_by=("customer_id",),
    ),
    schema.SUBSCRIPTIONS: PartitionLayout(
        Field("customer_bucket", "bigint"),
        source="customer_id",
        derive=lambda customer_id: pmod(
            xxhash64(customer_id.cast("bigint")), CUSTOMER_BUCKETS
        ),
        sort_by=("is_active", "churn_date", "customer_id"),
        bloom_filters=("customer_id",),
    ),
    schema.USAGE_METRICS: PartitionLayout(
        Field("record_month", "date"),
        source="record_date",
        derive=month_start,
        sort_by=("customer_id",),
    ),
    schema.PAYMENTS: PartitionLayout(
        Field("payment_month", "date"),
        source="payment_date",
        derive=month_start,
        sort_by=("customer_id",),
    ),
}


def filter_date_range(
    df: DataFrame, column: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter to dates from `first` to `last` inclusive, pruning other months' partitions."""

    def in_range(value: Column, transform: Callable[[Column], Column]) -> Column:
        meets_start = value >= transform(lit(first)) if first else lit(True)
        return meets_start & (value <= transform(lit(last))) if last else meets_start

    return _prune_partitions(df, column, in_range).filter(
        in_range(col(column), lambda day: day)
    )


def filter_equal_to(df: DataFrame, column: str, value: object) -> DataFrame:
    """Filter to rows where `column` equals `value`, pruning partitions if the layout allows."""
    literal = lit(value)
    pruned_df = _prune_partitions(
        df, column, lambda partition, derive: partition == derive(literal)
    )
    return pruned_df.filter(col(column) == literal)


def _prune_partitions(
    df: DataFrame, column: str, predicate: Callable[..., Column]
) -> DataFrame:
    for layout in LAYOUTS.values():
        if layout.source == column and layout.partition.name in df.columns:
            partition_col = col(layout.partition.name)
            return df.filter(
                partition_col.isNull() | predicate(partition_col, layout.derive)
            )
    return df
