"""Versioned outputs that support replace, append and upsert without overwriting files.

Every write goes to a new numbered subdirectory, which is visible only once it has a commit marker:

    payments/00000001-full/_COMMITTED
    payments/00000002-append-5d41402a/_COMMITTED

An interrupted write therefore leaves the previous state intact. A write whose label is already
committed is skipped, which makes restarts idempotent. Each output assumes a single writer.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from stayline.sources.files import HadoopFileSystem, escape_glob
from stayline.sources.inline import create_arrow_dataframe
from stayline.sources.layout import PartitionLayout

# `RESET` and `FULL` are both full snapshots, but a reset is not derived from earlier versions.
RESET = "reset"
FULL = "full"
APPEND = "append"
UPSERT = "upsert"
# A compacted upsert that supersedes all earlier upserts.
MERGED = "merged"
COMMIT_MARKER = "_COMMITTED"

# Upserts are compacted once there are this many, to limit read amplification. The table is fully
# rewritten only if their size has also reached this fraction of the base versions' size.
MAX_UPSERTS = 16
REWRITE_THRESHOLD = 0.25

_VERSION_NAME_PATTERN = re.compile(
    rf"(\d{{8}})-({RESET}|{FULL}|{APPEND}|{UPSERT}|{MERGED})-?([\w-]*)"
)


def fingerprint_values(values: Iterable[object]) -> str:
    """Return an order-independent hash of the values, for use as a version label."""
    return hashlib.sha256("\n".join(sorted(map(str, values))).encode()).hexdigest()[:20]


def fingerprint_files(*dfs: DataFrame) -> str:
    """Return a hash of the input files' metadata, which changes if a file is added or rewritten."""
    paths = [escape_glob(unquote(path)) for df in dfs for path in df.inputFiles()]
    if not paths:
        return fingerprint_values([])
    files_df = dfs[0].sparkSession.read.format("binaryFile").load(paths)
    metadata_hash = xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return fingerprint_values(files_df.agg(F.sum(metadata_hash)).first())


class Version(NamedTuple):
    number: int
    kind: str
    label: str
    path: str


class VersionedFolder:
    """Manages the numbered version directories of one output, in any file format.

    A version with a commit marker stays hidden while the `counts` predicate is false for its label.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        counts: Callable[[str], bool] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.files = HadoopFileSystem(spark, folder)
        self._counts = counts or (lambda label: True)

    def live(self, before: str | None = None) -> list[Version]:
        """Return the latest snapshot and later versions, optionally prior to the label `before`."""
        cutoff = self.find(before) if before else None
        live_versions: list[Version] = []
        for version in self._started():
            if (
                cutoff is None or version.number < cutoff.number
            ) and self._is_committed(version):
                live_versions.insert(0, version)
                if version.kind in (RESET, FULL):
                    break
        return live_versions

    def exists(self) -> bool:
        return bool(self.live())

    def find(self, label: str) -> Version | None:
        """Return the committed version with the given label, even if it has been superseded."""
        matches = (
            version for version in self._started(f"*-{label}") if version.label == label
        )
        return next(filter(self._is_committed, matches), None)

    def epoch(self) -> int:
        """Return the latest reset's version number, or 0. Applied-write records are per epoch."""
        resets = (
            version for version in self._started(f"*-{RESET}") if version.kind == RESET
        )
        return next(
            (version.number for version in resets if self._is_committed(version)), 0
        )

    def latest_path(self) -> str:
        live_versions = self.live()
        if not live_versions:
            raise FileNotFoundError(f"Nothing has been written to {self.folder} yet.")
        return live_versions[-1].path

    @contextmanager
    def new_version(self, kind: str = FULL, label: str = "") -> Iterator[str]:
        """Yield the path of a new version, and commit it if the context exits without an error."""
        number = next((version.number for version in self._started()), 0) + 1
        name = f"{number:08d}-{kind}-{label}" if label else f"{number:08d}-{kind}"
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', unlike {label!r}."
            )
        yield f"{self.folder}/{name}"
        self.files.touch(f"{self.folder}/{name}/{COMMIT_MARKER}")

    def _started(self, pattern: str = "*") -> Iterator[Version]:
        """List committed and uncommitted versions, newest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, self.files.names(self.folder, pattern)
        )
        return (
            Version(int(m[1]), m[2], m[3], f"{self.folder}/{m[0]}")
            for m in matches
            if m
        )

    def _is_committed(self, version: Version) -> bool:
        return self.files.exists(f"{version.path}/{COMMIT_MARKER}") and self._counts(
            version.label
        )


class VersionedTable(VersionedFolder):
    """A Parquet table with a declared schema. Upserts replace all rows that share a `key`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        key: Sequence[str] = (),
        layout: PartitionLayout | None = None,
        counts: Callable[[str], bool] | None = None,
    ) -> None:
        super().__init__(spark, folder, counts)
        self.schema = StructType.fromDDL(ddl)
        self.key = list(key)
        self.layout = layout
        self._stored: StructType | str = self.schema
        if layout:
            self._stored = f"{ddl}, {layout.partition.name} {layout.partition.type}"

    def live(self, before: str | None = None) -> list[Version]:
        """Return the versions that make up the table, optionally prior to the label `before`."""
        versions = super().live(before)
        last_merged = max(
            (version.number for version in versions if version.kind == MERGED),
            default=0,
        )
        return [
            v
            for v in versions
            if v.number >= last_merged or v.kind not in (UPSERT, MERGED)
        ]

    def scan(self, before: str | None = None) -> DataFrame:
        """Like `read`, but keep the layout's partition column so filters can prune partitions."""
        base_versions, upserts = _split_at_first_upsert(self.live(before))
        base_df = self._scan(base_versions)
        return (
            self._overlay(base_df, self._newest_rows(upserts)) if upserts else base_df
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state prior to the write labelled `before`."""
        return self._declared(self.scan(before))

    def read_written(self, label: str) -> DataFrame:
        """Read only the rows written under the given label."""
        version = self.find(label)
        return self._declared(self._scan([version] if version else []))

    def reset(self, df: DataFrame) -> None:
        """Reinitialize the table from external data, starting a new `epoch`."""
        self._write(df, RESET, "", regroup=True)

    def replace(self, df: DataFrame, label: str = "") -> None:
        self._write(df, FULL, label, regroup=bool(self.layout) and not self.exists())

    def append(self, df: DataFrame, label: str = "") -> None:
        self._write(df, APPEND, label, regroup=True)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Write only the changed rows, which supersede older rows with the same key on read."""
        base_versions, upserts = _split_at_first_upsert(self.live())
        if len(upserts) >= MAX_UPSERTS:
            if self._bytes(upserts) >= REWRITE_THRESHOLD * self._bytes(base_versions):
                self.replace(self.read())
            else:
                self._write(self._newest_rows(upserts), MERGED, "")
        self._write(df, UPSERT if base_versions else FULL, label)

    def writer(
        self, df: DataFrame, regroup: bool, above: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return a writer for the table's layout, with `above` as the leading partition columns."""
        if self.layout:
            return self.layout.writer(df, regroup, above)
        return df.write.partitionBy(*above)

    def _write(
        self, df: DataFrame, kind: str, label: str, regroup: bool = False
    ) -> None:
        if label and self.find(label):
            return
        with self.new_version(kind, label) as path:
            self.writer(df.select(*self.schema.names).to(self.schema), regroup).parquet(
                path
            )

    def _bytes(self, versions: Sequence[Version]) -> int:
        return sum(self.files.size(version.path) for version in versions)

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.drop(self.layout.partition.name) if self.layout else df

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return create_arrow_dataframe(self.spark, [], self._stored)
        reader = self.spark.read.schema(self._stored)
        paths = [v.path for v in versions]
        # Spark's partition discovery supports only one root path per read.
        if self.layout:
            return reduce(DataFrame.union, map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _newest_rows(self, versions: Sequence[Version]) -> DataFrame:
        if len(versions) == 1:
            return self._scan(versions)
        version_dfs = (
            self._scan([v]).withColumn("_version", lit(v.number)) for v in versions
        )
        return (
            reduce(DataFrame.union, version_dfs)
            .withColumn(
                "_newest", F.max("_version").over(Window.partitionBy(*self.key))
            )
            .filter(col("_version") == col("_newest"))
            .drop("_version", "_newest")
        )

    def _overlay(self, base_df: DataFrame, changed: DataFrame) -> DataFrame:
        keys_df = changed.select(*(col(name).alias(f"_{name}") for name in self.key))
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in self.key]
        return base_df.join(keys_df, join_condition, "left_anti").unionByName(changed)


def _split_at_first_upsert(
    versions: list[Version],
) -> tuple[list[Version], list[Version]]:
    index = next(
        (i for i, v in enumerate(versions) if v.kind in (UPSERT, MERGED)), len(versions)
    )
    return versions[:index], versions[index:]


class PartitionedTable(VersionedFolder):
    """A Parquet table partitioned by one column, whose partitions can be replaced individually.

    Partition values must be valid directory names without escaping, e.g. dates, numbers or words.
    """

    def __init__(self, spark: SparkSession, folder: str, ddl: str, column: str) -> None:
        super().__init__(spark, folder)
        self.schema = StructType.fromDDL(ddl)
        self.column = column

    def values(self) -> set[str]:
        """Return the stored partition values as strings."""
        return {value for version in self.live() for value in self._values_in(version)}

    def read(self) -> DataFrame:
        """Read each partition from the latest version that contains it."""
        df = create_arrow_dataframe(self.spark, [], self.schema)
        seen: set[str] = set()
        for version in reversed(self.live()):
            values = self._values_in(version) - seen
            seen |= values
            if values:
                reader = self.spark.read.schema(self.schema).option(
                    "basePath", version.path
                )
                paths = (
                    f"{version.path}/{self.column}={value}" for value in sorted(values)
                )
                df = df.unionByName(reader.parquet(*paths))
        return df

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table."""
        with self.new_version(FULL) as path:
            df.write.partitionBy(self.column).parquet(path)

    def replace_values(self, df: DataFrame, values: Sequence[object]) -> None:
        """Replace the partitions in `values`, emptying any that have no rows in `df`."""
        with self.new_version(UPSERT) as path:
            df.write.partitionBy(self.column).parquet(path)
            for value in values:
                self.files.make_folder(f"{path}/{self.column}={value}")

    def _values_in(self, version: Version) -> set[str]:
        prefix = f"{self.column}="
        return {
            name.removeprefix(prefix)
            for name in self.files.names(version.path, f"{prefix}*")
        }
