"""Resolve and read tables and feeds by name from a directory."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayline import schema
from stayline.schema import TableSpec
from stayline.sources.files import HadoopFileSystem
from stayline.sources.layout import LAYOUTS
from stayline.sources.versions import VersionedTable

# Writes with this label prefix become visible atomically across tables when the label is published.
JOINT_LABEL_PREFIX = "joint-"


class CustomerRecords(NamedTuple):
    """The customer tables used as input to risk features and models.

    Warehouse tables also include their partition column, for `layout.filter_date_range` to filter on.
    """

    customers: DataFrame
    subscriptions: DataFrame
    usage: DataFrame
    payments: DataFrame


class Dataset:
    """A directory of tables, each a `<name>.parquet` file or directory or a versioned `<name>/`.

    If both exist, the versioned table takes precedence. Reads always use the declared schema.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = HadoopFileSystem(spark, self.folder)
        self._published = f"{self.folder}/published"

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return a handle to the versioned table for `spec`, which may not exist yet."""
        folder = f"{self.folder}/{spec.name}"
        return VersionedTable(
            self.spark, folder, spec.ddl, [spec.key], LAYOUTS.get(spec), self._counts
        )

    def plain_path(self, spec: TableSpec) -> str | None:
        """Return the table's Parquet path, or None if the table is versioned."""
        if (
            self.files.exists(f"{self.folder}/{spec.name}")
            and self.table(spec).exists()
        ):
            return None
        return f"{self.folder}/{spec.name}.parquet"

    def scan(self, spec: TableSpec, before: str | None = None) -> DataFrame:
        """Like `read`, but include the partition column if the table is stored partitioned."""
        if path := self.plain_path(spec):
            return self.spark.read.schema(spec.ddl).parquet(path)
        return self.table(spec).scan(before)

    def read(self, spec: TableSpec, before: str | None = None) -> DataFrame:
        """Read the current snapshot of a table, or the one preceding the write labeled `before`."""
        df = self.scan(spec, before)
        return df.drop(LAYOUTS[spec].partition.name) if spec in LAYOUTS else df

    def scan_together(self, specs: Sequence[TableSpec]) -> list[DataFrame]:
        """Scan several tables consistently, retrying if a multi-table write commits meanwhile."""
        while True:
            published_labels = self.published()
            tables = [self.scan(spec) for spec in specs]
            if published_labels == self.published():
                return tables

    def published(self) -> list[str]:
        """Return the labels of committed multi-table writes."""
        return list(self.files.names(self._published, f"{JOINT_LABEL_PREFIX}*"))

    def parents_of(self, spec: TableSpec) -> dict[str, DataFrame]:
        """Return the tables referenced by the foreign keys of `spec`, keyed by name."""
        return {parent.name: self.read(parent) for parent in spec.parents}

    @property
    def services(self) -> DataFrame:
        return self.read(schema.SERVICES)

    @property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @property
    def subscriptions(self) -> DataFrame:
        return self.read(schema.SUBSCRIPTIONS)

    @property
    def usage(self) -> DataFrame:
        return self.read(schema.USAGE_METRICS)

    @property
    def payments(self) -> DataFrame:
        return self.read(schema.PAYMENTS)

    @property
    def changes(self) -> DataFrame:
        return self.read(schema.SUBSCRIPTION_CHANGES)

    @property
    def offers(self) -> DataFrame:
        return self.read(schema.RETENTION_OFFERS)

    @property
    def records(self) -> CustomerRecords:
        return CustomerRecords(*self.scan_together(schema.GROWING_TABLES))

    def _counts(self, label: str) -> bool:
        return not label.startswith(JOINT_LABEL_PREFIX) or self.files.exists(
            f"{self._published}/{label}"
        )
