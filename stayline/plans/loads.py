"""Load the intake feeds into the warehouse tables with exactly-once semantics.

A run has two phases. It first determines each row's outcome and surrogate key, and commits them to
the feed's ledger. It then publishes the rows to the target table and the quarantine table.
Every write is tagged with a label derived from the batch's ids, so a restart skips completed
writes. Ids already in the ledger from an earlier batch are not reprocessed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from stayline import schema
from stayline.analytics.billing import with_total_charges
from stayline.operators.conform import conform_to_schema
from stayline.operators.duplicates import first_id_per_new_key, prune_by_key_dates
from stayline.operators.numbering import assign_row_numbers, sort_into_ranges
from stayline.operators.rows import union_all, filter_to_range_of
from stayline.plans.warehouse import Warehouse
from stayline.quality.rules import BROKEN_RULES, is_valid, raise_if_invalid, validate
from stayline.schema import TableSpec
from stayline.session import run_concurrently
from stayline.sources.scratch import workspace
from stayline.sources.versions import VersionedTable, Version, fingerprint_values

INSERTED = "inserted"
SKIPPED = "skipped"
REJECTED = "rejected"
PUBLISHED_MARKER = "_PUBLISHED"


def load_feeds(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    as_of: date,
    feeds: Sequence[TableSpec] = schema.FEEDS,
    strict: bool = False,
) -> "list[FeedLoad]":
    """Load the feeds in `feed_dir`, validating foreign keys against rows stored before the run.

    A table missing from the warehouse is read from `feed_dir`, and copied in if it is a load
    target. In strict mode, any invalid row fails the run before anything is written.
    """
    warehouse = Warehouse(spark, warehouse_dir, feed_dir)
    batch = IngestBatch(warehouse, feeds)
    loads = [FeedLoad(warehouse, feed, batch, as_of, batch.label) for feed in feeds]
    if strict:
        for load in loads:
            raise_if_invalid(load.checked(load.distinct_rows()), load.feed)
    for load in loads:
        load.publish_abandoned_runs()
    copy_tasks = [partial(warehouse.adopt, spec.target) for spec in feeds]
    run_concurrently(spark, [load.decide for load in loads] + copy_tasks)
    for level in schema.DEPENDENCY_LEVELS:
        run_concurrently(
            spark, [load.publish for load in loads if load.feed.target in level]
        )
    return loads


class IngestBatch:
    """A batch of feeds or change logs, with row counts (`sizes`) and a `label` from a single scan.

    The label is an idempotency key: it is the same for the same ids and target table epochs,
    regardless of how the rows are split across files.
    """

    def __init__(self, warehouse: Warehouse, specs: Sequence[TableSpec]) -> None:
        self.rows = {spec: warehouse.origin.read(spec) for spec in specs}
        key_hashes = union_all(
            df.select(lit(spec.name).alias("name"), xxhash64(spec.key).alias("hash"))
            for spec, df in self.rows.items()
        )
        checksum = F.sum(col("hash").cast("decimal(20,0)"))
        summaries = key_hashes.groupBy("name").agg(count("*"), checksum).collect()
        stats_by_name = {summary.name: tuple(summary) for summary in summaries}
        feed_stats = [
            stats_by_name.get(spec.name, (spec.name, 0, None)) for spec in specs
        ]
        epochs = [
            (s.name, warehouse.table(s.target).epoch()) for s in specs if s.target
        ]
        self.sizes = {name: row_count for name, row_count, _ in feed_stats}
        self.label = fingerprint_values([*epochs, *feed_stats])


def build_load_report(loads: "Sequence[FeedLoad]") -> DataFrame:
    """Return one row per table with its row counts before and after the load and by outcome."""

    def count_rows(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("rows")).otherwise(0))

    outcomes = REJECTED, SKIPPED, INSERTED
    return (
        union_all(counts_df for load in loads for counts_df in load.tallies())
        .groupBy("table_name")
        .agg(
            count_rows("stored").alias("rows_before"),
            count_rows("delivered").alias("delivered"),
            (count_rows("delivered") - count_rows(*outcomes)).alias("redelivered"),
            *(count_rows(outcome).alias(outcome) for outcome in outcomes),
            count_rows("stored", "appended").alias("rows_after"),
        )
    )


@dataclass
class FeedLoad:
    """The load of a single feed within a run."""

    warehouse: Warehouse
    feed: TableSpec
    delivery: IngestBatch
    as_of: date
    label: str

    @cached_property
    def ledger(self) -> VersionedTable:
        """The table of outcomes per id in the target's epoch, with the inserted or rejected row."""
        ddl = (
            f"{self.feed.key} bigint, outcome string, {self.feed.target.ddl}, "
            f"{BROKEN_RULES} array<string>, rejected_row struct<{self.feed.ddl}>"
        )
        epoch = self.warehouse.table(self.feed.target).epoch()
        return self.warehouse.output(f"ledger/{self.feed.name}/epoch-{epoch}", ddl)

    def distinct_rows(self) -> DataFrame:
        return self.delivery.rows[self.feed].dropDuplicates([self.feed.key])

    def checked(self, df: DataFrame) -> DataFrame:
        """Drop rows processed by earlier runs and annotate the rest with their rule violations."""
        key = self.feed.key
        if self.ledger.live(before=self.label):
            processed_df = filter_to_range_of(
                self.ledger.read(before=self.label), df, key
            )
            df = df.join(processed_df, key, "left_anti")
        return validate(
            df, self.feed, {p.name: self._stored(p) for p in self.feed.parents}
        )

    def decide(self) -> None:
        """Commit each row's outcome to the ledger, unless an earlier attempt at this run did.

        The feed is read once, and only the ids of the rows to insert are sorted and numbered.
        """
        if self.ledger.find(self.label):
            return
        key, target = self.feed.key, self.feed.target
        with workspace(self.warehouse.spark) as materialize:
            df = self._conformed(self.checked(materialize(self.distinct_rows())))
            numbered_ids = assign_row_numbers(
                materialize(sort_into_ranges(self._ids_to_insert(df), [key])),
                "position",
            )
            is_inserted = col("position").isNotNull()
            target_cols = {
                name: when(is_inserted, col(name)) for name in target.columns
            }
            target_cols[target.key] = self._highest_id() + col("position")
            outcome = (
                when(is_inserted, INSERTED)
                .when(is_valid(), SKIPPED)
                .otherwise(REJECTED)
            )
            # Force a sort-merge join: the numbered ids grow with the feed, but compress so well
            # that Spark would broadcast them.
            joined = df.join(numbered_ids.hint("merge"), key, "left")
            self.ledger.append(
                joined.withColumns(target_cols | {"outcome": outcome}), self.label
            )

    def publish(self) -> None:
        """Append this run's inserted rows to the target table and quarantine its rejected rows."""
        self._publish(self.ledger.find(self.label))

    def publish_abandoned_runs(self) -> None:
        """Publish runs interrupted after their ledger commit, so their ids are not reassigned."""
        for version in self.ledger.live(before=self.label):
            self._publish(version)

    def outcomes(self) -> DataFrame:
        """Return this run's ledger rows."""
        return self.ledger.read_written(self.label)

    def inserted(self) -> DataFrame:
        """Return the rows that this run inserts into the target table."""
        return (
            self.outcomes()
            .filter(_has_outcome(INSERTED))
            .select(*self.feed.target.columns)
        )

    def tallies(self) -> Iterator[DataFrame]:
        """Yield row counts (`rows`) by `kind` for `build_load_report` to aggregate."""
        target = self.feed.target
        spark = self.warehouse.spark
        appended_df = self.warehouse.table(target).read_written(self.label)
        for df, kind, weight in (
            (self._stored(target), lit("stored"), 1),
            (
                spark.range(0, 1, 1, 1),
                lit("delivered"),
                self.delivery.sizes[self.feed.name],
            ),
            (self.outcomes(), col("outcome"), 1),
            (appended_df, lit("appended"), 1),
        ):
            counts_df = df.select(lit(target.name), kind, lit(weight))
            yield counts_df.toDF("table_name", "kind", "rows")

    def _stored(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.read(spec, before=self.label)

    def _conformed(self, validated_df: DataFrame) -> DataFrame:
        """Conform rows to the target schema, keeping raw invalid rows in `rejected_row`."""
        target = self.feed.target
        rejected_row = when(~is_valid(), struct(*self.feed.columns))
        df = conform_to_schema(
            validated_df.withColumn("rejected_row", rejected_row),
            target,
            self.as_of,
            keep=[self.feed.key, BROKEN_RULES, "rejected_row"],
        )
        return (
            with_total_charges(df, self.as_of) if target == schema.SUBSCRIPTIONS else df
        )

    def _ids_to_insert(self, df: DataFrame) -> DataFrame:
        """Return the ids of valid rows whose unique key is not in a stored or earlier valid row.

        Deduplication uses an aggregation, so hot keys need no skew handling.
        """
        target = self.feed.target
        valid_df = df.filter(is_valid())
        if not target.unique:
            return valid_df.select(self.feed.key)
        unique_cols = target.unique.columns
        existing_df = prune_by_key_dates(self._stored(target), valid_df, unique_cols)
        null_key_ids = valid_df.filter(reduce(or_, map(isnull, unique_cols))).select(
            self.feed.key
        )
        return null_key_ids.union(
            first_id_per_new_key(valid_df, existing_df, unique_cols, self.feed.key)
        )

    def _highest_id(self) -> Column:
        """Return the highest id assigned so far as a scalar subquery.

        Filtering to ids above the previous run's maximum lets the scan skip nearly every file.
        """
        key = self.feed.target.key
        existing_df = self._stored(self.feed.target)
        last_assigned_id = None
        if prior_versions := self.ledger.live(before=self.label):
            last_assigned_id = (
                self.ledger.read_written(prior_versions[-1].label)
                .agg(F.max(key))
                .first()[0]
            )
        if last_assigned_id is not None:
            existing_df = existing_df.filter(col(key) > last_assigned_id)
        return existing_df.agg(
            coalesce(F.max(key), lit(last_assigned_id or 0))
        ).scalar()

    def _publish(self, version: Version) -> None:
        marker_path = f"{version.path}/{PUBLISHED_MARKER}"
        if self.ledger.files.exists(marker_path):
            return
        ledger_df = self.ledger.read_written(version.label)
        inserted_df = ledger_df.filter(_has_outcome(INSERTED))
        rejected_df = ledger_df.filter(_has_outcome(REJECTED)).select(
            "rejected_row.*", BROKEN_RULES
        )
        write_tasks = [
            partial(
                self.warehouse.adopt(self.feed.target).append,
                inserted_df,
                version.label,
            ),
            partial(
                self.warehouse.quarantine(self.feed).upsert, rejected_df, version.label
            ),
        ]
        run_concurrently(self.warehouse.spark, write_tasks)
        self.ledger.files.touch(marker_path)


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome
