"""DataFrame utilities shared across operators: join keys, batch UDFs and sampling."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    avg,
    bit_or,
    broadcast,
    call_function,
    col,
    explode_outer,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from stayline.llm.arrays import find_run_boundaries
from stayline.llm.words import to_utf8_bytes, iter_chunk_slices
from stayline.operators.sizes import estimated_bytes, fits_broadcast
from stayline.sources.shipping import ship_package

# Below this input size, a Python task is dominated by startup overhead.
MIN_BYTES_PER_TASK = 512 * 1024
# Minimum target row count per stratum, so that a few very large rows still produce a sample.
MIN_SAMPLED_ROWS = 50
MAX_STRATA = 1_000
# Several copies of each Arrow batch are held off-heap, and Spark's default limit is 64 MB.
ARROW_BATCH_BYTES = 4 * 1024 * 1024
# Each id sets a few bits in one 64-bit cell of the Bloom filter, for a false positive rate of about
# 1 in 200. The rate rises once there are more ids than MAX_CELLS is sized for.
BLOOM_BITS_PER_ID = 4
BLOOM_IDS_PER_CELL = 4
MAX_CELLS = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def row_key() -> Column:
    """Return the join key for results. It is never null and distinguishes texts sharing an id."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def hash128(*columns: Column | str) -> list[Column]:
    """Return a 128-bit hash as columns `high` and `low`; 64 bits would collide at scale."""
    return [xxhash64(lit(half), *columns).alias(half) for half in ("high", "low")]


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it only once regardless of downstream filters."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, explode_outer(array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side so that the text side is never sorted.

    A lookup within the session's broadcast threshold gets no hint, so it is broadcast and the texts
    are not shuffled at all.
    """
    return lookup if fits_broadcast(lookup) else lookup.hint("shuffle_hash")


def bloom_prefilter(df: DataFrame, lookup: DataFrame, row_id: str) -> DataFrame:
    """Drop most rows whose `row_id` is not in `lookup`, ahead of an inner join that shuffles `df`.

    Uses a size-bounded Bloom filter, applied map-side. Rows that could match are never dropped.
    """
    if fits_broadcast(lookup):
        return df
    num_cells = min(lookup.count() // BLOOM_IDS_PER_CELL + 1, MAX_CELLS)
    cell_index = pmod(xxhash64(row_id), lit(num_cells))
    one = lit(1).cast("bigint")
    bit_positions = (
        pmod(F.hash(lit(n), row_id), lit(64)) for n in range(BLOOM_BITS_PER_ID)
    )
    mask = lit(0)
    for bit_position in bit_positions:
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_filter = lookup.groupBy(cell_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    join_condition = [
        cell_index == col(index_col),
        mask.bitwiseAND(col(bits_col)) == mask,
    ]
    return df.join(broadcast(bloom_filter), join_condition, "left_semi")


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per `key`, onto the documents."""
    key_col = temp_column_name()
    results = hint_hash_join(results.withColumnRenamed("key", key_col))
    keyed_df = documents.drop(*results.columns).withColumn(key_col, row_key())
    return keyed_df.join(results, key_col, "left").drop(key_col)


def repartition_small_input(df: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """Repartition an input smaller than one file split, which would otherwise run on one core."""
    spark = df.sparkSession
    size = estimated_bytes(df)
    num_partitions = min(
        size // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        df.repartition(num_partitions, row_id)
        if num_partitions > 1 and size < split_bytes
        else df
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and cap the Arrow batch size unless already set."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def make_text_udf(
    spark: SparkSession, function: Callable[[list[bytes]], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `function` on chunks of texts, as non-null UTF-8 bytes."""
    prepare_workers(spark)

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(to_utf8_bytes(texts[chunk]))
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return arrow_udf(apply_to_texts, returns)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    returns: str,
) -> DataFrame:
    """Run `mapInArrow` with a function yielding dicts of columns, cast to the `returns` schema."""
    prepare_workers(df.sparkSession)
    spark_schema = DataType.fromDDL(returns)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        for columns in function(batches):
            yield pa.record_batch(columns, arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(apply_to_batches, spark_schema)


def _release_unused_memory() -> None:
    """Return freed memory to the OS; reused Python workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-slice batches sorted by numeric keys so no group is split; yield (batch, group bounds)."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = find_run_boundaries(*(batch[key].to_numpy() for key in keys))
        remainder = batch[bounds[-2] :]
        if len(bounds) > 2:
            yield batch[: bounds[-2]], bounds[:-1]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def sample_within_budget(
    df: DataFrame, size: Column, budget: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample distinct rows by content hash up to a total size of `budget`, split evenly by stratum.

    Only the last row of a stratum can exceed its budget. The `draw` column gives the sample a
    deterministic order. An initial filter keeps about twice each stratum's budget, which bounds how
    much of a stratum any one task processes.
    """
    draw = pmod(xxhash64(*df.columns), lit(2**52)) / 2**52
    sized_df = df.withColumns(
        {"draw": draw, "size": size, "stratum": xxhash64(lit(0), *strata)}
    )
    stratum_stats = (
        sized_df.groupBy("stratum")
        .agg(avg("size").alias("mean"), approx_count_distinct("draw").alias("rows"))
        .take(MAX_STRATA + 1)
    )
    if len(stratum_stats) > MAX_STRATA:
        raise ValueError(
            f"{', '.join(strata)} has more than {MAX_STRATA} different values."
        )
    stratum_budget = budget / max(len(stratum_stats), 1)
    sample_rate = when(lit(False), 0.0)
    for stratum, mean_size, row_count in stratum_stats:
        target_rows = max(2 * stratum_budget / max(mean_size, 1), MIN_SAMPLED_ROWS)
        sample_rate = sample_rate.when(
            col("stratum") == stratum, target_rows / row_count
        )
    running_window = (
        Window.partitionBy("stratum")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sized_df.filter(col("draw") < sample_rate)
        .distinct()
        .withColumn("used", F.sum("size").over(running_window) - col("size"))
        .filter(col("used") < stratum_budget)
        .select(*df.columns, "draw")
    )
