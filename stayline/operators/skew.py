"""Salted many-to-one joins for data skewed by hot keys, such as a reseller's id or null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stayline.functions.draws import HashRandom
from stayline.operators.sizes import fits_broadcast, get_shuffle_partitions

# Keys with more rows than this are split into salt buckets of roughly this size.
ROWS_PER_SLICE = 20_000
# Rows sampled per salt bucket when estimating key frequencies.
PROBES_PER_SLICE = 20
# Only this many of the most frequent keys are salted; any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Salt buckets are hash-partitioned, so an even distribution needs several per partition.
SALT_BUCKETS_PER_PARTITION = 16

_SALT_COL = "_slice"


def max_salt_buckets(df: DataFrame) -> int:
    """Return the salt bucket count beyond which more buckets add no parallelism."""
    return SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    row_id: Sequence[str],
    may_broadcast: bool = True,
) -> DataFrame:
    """Return `df.join(lookup, on, how)`, salting hot keys to spread their rows across tasks.

    `lookup` should have at most a few rows per key, and `row_id` must distinguish rows that share
    a key. If either side is small enough to broadcast, the other is not shuffled. Otherwise hot
    keys are estimated from a sample of `df`, and only their lookup rows are replicated, once per
    salt bucket. The estimate affects partitioning only, never the result. If `may_broadcast` is
    false, both sides are shuffled regardless of Spark's size estimates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied lookup rows.")
    on = list(on)
    if not may_broadcast:
        lookup = lookup.hint("merge")
    elif fits_broadcast(lookup):
        return df.join(lookup, on, how)
    elif fits_broadcast(df):
        return df.join(lookup.join(df.select(*on).distinct(), on, "left_semi"), on, how)
    hot_keys = _find_hot_keys(df, on, row_id)
    if not hot_keys:
        return df.join(lookup, on, how)
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in on))
    num_buckets = _salt_bucket_count(key_hash, hot_keys)
    salted_df = df.withColumn(_SALT_COL, pmod(xxhash64(*row_id), num_buckets))
    salted_lookup = lookup.withColumn(
        _SALT_COL, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(salted_lookup, [*on, _SALT_COL], how).drop(_SALT_COL)


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], row_id: Sequence[str]
) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count, most frequent key first."""
    is_sampled = HashRandom(row_id).chance("probe", PROBES_PER_SLICE / ROWS_PER_SLICE)
    top_keys = (
        df.filter(is_sampled)
        .groupBy(xxhash64(*on))
        .count()
        .filter(col("count") > PROBES_PER_SLICE)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    max_buckets = max_salt_buckets(df)
    return {
        key: min(max_buckets, sample_count // PROBES_PER_SLICE + 1)
        for key, sample_count in top_keys
    }


def _salt_bucket_count(key_hash: Column, hot_keys: dict[int, int]) -> Column:
    entries = ", ".join(
        f"{key}L, {num_buckets}L" for key, num_buckets in hot_keys.items()
    )
    # Map lookups are linear, so the `isin` check skips the lookup for keys that are not hot.
    return when(
        key_hash.isin(list(hot_keys)), expr(f"map({entries})")[key_hash]
    ).otherwise(1)
