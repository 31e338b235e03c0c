"""Base classes for streaming jobs: Spark state, warehouse output tables and idempotent restarts.

No job sets a watermark, because late data must never be dropped. State therefore grows with the
number of keys, and is kept in RocksDB or in tables rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayline.functions.numbers import zero_if_null
from stayline.operators.rows import filter_to_range_of
from stayline.plans.warehouse import Warehouse
from stayline.schema import TableSpec
from stayline.session import is_local
from stayline.sources.scratch import materialized, workspace
from stayline.sources.versions import VersionedTable

# Defaults, applied only where the session has not set a value.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates warehouse tables. Static tables come from the warehouse or its origin.

    After a restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Every
    write is labelled with that ID, so writes that were already committed are skipped.
    """

    name: str
    inputs: tuple[TableSpec, ...]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.checkpoint = f"{warehouse.folder}/checkpoints/{self.name}"

    @property
    @abstractmethod
    def table(self) -> VersionedTable:
        """The output table that every micro-batch writes to."""

    @abstractmethod
    def news(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame of updates from one stream per entry in `inputs`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch of the output of `news` to the tables."""

    def prepare(self) -> None:
        """Initialize any tables that the first micro-batch depends on. Called on every start."""

    def tick(self) -> None:
        """Run time-driven updates that need no new data. May run concurrently with a batch."""

    def current(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or else `availableNow`."""
        if self.table.find(_batch_label(0)) and not self.table.files.exists(
            self.checkpoint
        ):
            raise FileNotFoundError(
                f"{self.checkpoint} is gone; start over in a new folder."
            )
        self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _state_settings(self.spark):
            return (
                self.news(*streams)
                .writeStream.outputMode("update")
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .foreachBatch(self._on_batch)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available files and return the result."""
        self.start(*streams).awaitTermination()
        return self.current()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs the stateful operators exactly once, and lets the rest run in
        # the job's own session, where adaptive query execution is on and the batch size is known.
        with materialized(self.spark, batch_df) as updates_df:
            self.apply(updates_df, _batch_label(batch_id))


class FeedJob(StreamJob):
    """A single-feed job that deduplicates by ID, so `apply` sees each ID only in its first batch.

    Seen IDs are stored under the batch label, so a replayed batch treats the same IDs as new.
    Streaming `dropDuplicates` would shuffle all duplicates of a row to one task, whereas the batch
    version used here combines them map-side first.
    """

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key = self.inputs[0].key
        label = _batch_label(batch_id)
        seen_ids = self.warehouse.output(f"seen_ids/{self.name}", f"{key} bigint")
        with workspace(self.spark) as materialize:
            deduped_df = materialize(batch_df.dropna(subset=key).dropDuplicates([key]))
            if seen_ids.live(before=label):
                seen_df = filter_to_range_of(
                    seen_ids.read(before=label), deduped_df, key
                )
                # Force a sort-merge join: sorted IDs compress so well that Spark would otherwise
                # broadcast millions of them.
                deduped_df = materialize(
                    deduped_df.join(seen_df.hint("merge"), key, "left_anti")
                )
            seen_ids.append(deduped_df.select(key).sortWithinPartitions(key), label)
            self.apply(deduped_df, label)


def add_to_totals(table: VersionedTable, additions: DataFrame, label: str) -> None:
    """Add deltas to the running totals in a small table whose non-key columns are all additive."""
    measures = [name for name in table.schema.names if name not in table.key]
    sums = (zero_if_null(F.sum(name)).alias(name) for name in measures)
    table.replace(
        table.read().unionByName(additions).groupBy(*table.key).agg(*sums), label
    )


def _batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `STATE_SETTINGS` that the session has not set."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has a state store, and the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
