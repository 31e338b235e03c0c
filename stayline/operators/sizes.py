"""Size-based broadcast and partitioning heuristics.

Most use Spark's plan statistics and do not trigger a job. They affect execution only, never
results.
"""

from pyspark.sql import DataFrame

# Below this many bytes per core, a scan may have too few splits to use every core.
BYTES_PER_CORE = 8 * 1024 * 1024
# Approximate size of one id in the hash table that the driver builds for a broadcast join.
BYTES_PER_HASHED_KEY = 64


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close for file scans, often far too high for joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast threshold."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def keys_fit_broadcast(keys: DataFrame) -> bool:
    """Return whether a hash table of these keys would fit within the broadcast threshold.

    Spark's estimate is based on compressed file size, only a few bytes per id, so millions of keys
    can appear to fit. Keys that pass the estimate are therefore also counted, which triggers a job.
    """
    max_keys = _broadcast_threshold(keys) // BYTES_PER_HASHED_KEY
    return fits_broadcast(keys) and keys.count() <= max_keys


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before a costly step; leave a large one as is."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * BYTES_PER_CORE
        else df
    )


def num_expansion_partitions(df: DataFrame) -> int:
    """Return the partition count for a shuffle followed by a row-expanding step such as explode.

    Without an explicit count, Spark would coalesce partitions based on their pre-expansion size.
    """
    partitions_by_size = min(
        estimated_bytes(df) // BYTES_PER_CORE, get_shuffle_partitions(df)
    )
    return max(partitions_by_size, df.sparkSession.sparkContext.defaultParallelism)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
