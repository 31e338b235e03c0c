"""Deterministic pseudo-random values derived by hashing a row's key, a seed and a salt.

Unlike `rand`, the values are stable across repartitioning, row reordering and task retries.
Different salts give independent values for the same row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def portable_uniform(key_col: str, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) that can be reproduced outside Spark.

    The value is derived from the first 52 bits of MD5('seed:salt:key').
    """
    digest = md5(concat(lit(f"{seed}:{salt}:"), col(key_col).cast("string")))
    return conv(substring(digest, 1, 13), 16, 10).cast("bigint") / float(2**52)


@dataclass(frozen=True)
class HashRandom:
    """Generates random values from Spark's `xxhash64` of `keys`, which is much faster than MD5."""

    keys: Sequence[str]
    seed: int = DEFAULT_SEED

    def unit(self, salt: str) -> Column:
        """Return a uniform value in [0, 1)."""
        hashed = xxhash64(lit(f"{self.seed}:{salt}"), *self.keys)
        return shiftrightunsigned(hashed, 11) / float(2**53)

    def chance(self, salt: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.unit(salt) < probability
