"""The writable dataset that holds job output."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayline.quality.rules import BROKEN_RULES
from stayline.schema import TableSpec
from stayline.session import run_concurrently
from stayline.sources.dataset import Dataset
from stayline.sources.scratch import new_scratch_dir
from stayline.sources.versions import VersionedTable


class Warehouse(Dataset):
    """A dataset of versioned tables, along with their quarantine and derived tables.

    Reads fall back to the read-only `origin` directory for stored tables not yet in the warehouse.
    A job must copy such a table with `adopt` before modifying it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, origin: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.origin = Dataset(spark, origin or folder)

    @classmethod
    def over(
        cls, spark: SparkSession, origin: str, folder: str | None = None
    ) -> "Warehouse":
        """Create a warehouse backed by `origin`, in `folder` or a new scratch directory."""
        return cls(spark, folder or new_scratch_dir(spark, "warehouse"), origin)

    def scan(self, spec: TableSpec, before: str | None = None) -> DataFrame:
        table = self.table(spec)
        return table.scan(before) if table.exists() else self.origin.scan(spec)

    @contextmanager
    def publishing(self, label: str) -> "Iterator[Warehouse]":
        """Yield a staging view that includes uncommitted multi-table writes with this label.

        The writes become visible to other readers when the block exits successfully.
        """
        yield _StagingWarehouse(self, label)
        self.files.touch(f"{self._published}/{label}")

    def adopt(self, spec: TableSpec) -> VersionedTable:
        """Return the warehouse table for `spec`, copying it from the origin if it is missing."""
        table = self.table(spec)
        if not table.exists():
            table.replace(self.origin.read(spec))
        return table

    def adopt_all(self, specs: Sequence[TableSpec]) -> None:
        run_concurrently(self.spark, [partial(self.adopt, spec) for spec in specs])

    def output(self, name: str, ddl: str, key: Sequence[str] = ()) -> VersionedTable:
        """Return a handle to a derived table."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", ddl, key, counts=self._counts
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with `df` and read it back."""
        table = self.output(name, df.schema.simpleString())
        table.replace(df)
        return table.read()

    def quarantine(self, spec: TableSpec) -> VersionedTable:
        """Return the quarantine table for `spec`: unmodified rejected rows and their violations."""
        ddl = f"{spec.ddl}, {BROKEN_RULES} array<string>"
        return self.output(f"quarantine/{spec.name}", ddl, [spec.key])


class _StagingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, label: str) -> None:
        super().__init__(warehouse.spark, warehouse.folder, warehouse.origin.folder)
        self._label = label

    def _counts(self, label: str) -> bool:
        return label == self._label or super()._counts(label)
