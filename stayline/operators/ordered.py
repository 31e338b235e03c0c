"""Window functions over groups too large for one task, up to a whole table.

A standard window sends each group to one task. Here a large group is split into ordered ranges of
similar size, and the window runs within each range. Each range is also aggregated to one summary
row, and these summaries supply the values carried over from the group's other ranges.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stayline.functions.draws import HashRandom
from stayline.functions.numbers import zero_if_null
from stayline.operators.skew import max_salt_buckets

MIN_ROWS_PER_RANGE = 2_000
MAX_RANGES = 8_192
PROBES_PER_RANGE = 16

_RANGE_COL = "_range"
_IS_BOUNDARY_COL = "_is_cut"


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of `value` within the group, including the current row."""

    value: Column
    backwards = False

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def gather(self, values: Column) -> Column:
        return F.sum(values)

    def result(self, in_range: Column, carryover: Column) -> Column:
        return (
            zero_if_null(carryover) + zero_if_null(in_range) + zero_if_null(self.value)
        )


@dataclass(frozen=True)
class PreviousNonNull:
    """The last non-null `value` in the group before the current row."""

    value: Column
    backwards = False

    def summary(self, sort_key: Column) -> Column:
        agg_fn = min_by if self.backwards else max_by
        return agg_fn(self.value, when(self.value.isNotNull(), sort_key))

    def gather(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def result(self, in_range: Column, carryover: Column) -> Column:
        return coalesce(in_range, carryover)


class NextNonNull(PreviousNonNull):
    """The first non-null `value` in the group after the current row."""

    backwards = True


def with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **columns: RunningTotal | PreviousNonNull,
) -> DataFrame:
    """Add `columns`, each partitioned by `group_cols` and sorted by `order`, ascending.

    `group_cols` may be empty, and `order` must have no ties within a group. The input is shuffled
    once but read several times, so pass a table scan or a materialized result.
    """
    ranged_df = _assign_ranges(df, group_cols, order)
    partition_cols = [*group_cols, _RANGE_COL]
    summaries = (
        ranged_df.filter(_IS_BOUNDARY_COL)
        .groupBy(*partition_cols)
        .agg(
            *(
                column.summary(struct(*order)).alias(name)
                for name, column in columns.items()
            )
        )
    )
    in_range_cols = {}
    carryover_cols = []
    result_cols = {}
    for name, column in columns.items():
        row_window = _preceding_rows_window(partition_cols, order, column.backwards)
        range_window = _preceding_rows_window(
            group_cols, [_RANGE_COL], column.backwards
        )
        in_range_cols[name] = column.gather(column.value).over(row_window)
        carryover_cols.append(
            column.gather(col(name)).over(range_window).alias(f"_carried_{name}")
        )
        result_cols[name] = column.result(col(name), col(f"_carried_{name}"))
    carryover_df = summaries.select(
        *(col(name).alias(f"_for_{name}") for name in partition_cols), *carryover_cols
    )
    join_condition = [
        col(name).eqNullSafe(col(f"_for_{name}")) for name in partition_cols
    ]
    # Safe to broadcast: there is one summary per range, and each boundary adds at most two ranges.
    return (
        ranged_df.withColumns(in_range_cols)
        .join(broadcast(carryover_df), join_condition, "left")
        .withColumns(result_cols)
        .select(*df.columns, *columns)
    )


def _assign_ranges(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Flag the rows of large groups and add their range id: the count of boundaries at or below.

    Boundaries are evenly spaced over a small sample of rows. They affect only where a row is
    processed, not the result.
    """
    sort_key = struct(*group_cols, *order)
    group_hash = xxhash64(lit(0), *group_cols)
    row_count = df.count()
    sample_size = PROBES_PER_RANGE * min(
        row_count // MIN_ROWS_PER_RANGE, max_salt_buckets(df), MAX_RANGES
    )
    samples = (
        df.filter(
            HashRandom([*group_cols, *order]).chance(
                "cut", sample_size / max(row_count, 1)
            )
        )
        .orderBy(*group_cols, *order)
        .select(group_hash, to_json(sort_key))
        .take(2 * sample_size)
    )
    boundaries = samples[PROBES_PER_RANGE::PROBES_PER_RANGE]
    # Any group can contain one boundary by chance, but only a large group contains two.
    large_groups = {
        group_id
        for group_id, count in Counter(group_id for group_id, _ in boundaries).items()
        if count > 1
    }
    json_keys = [key for group_id, key in boundaries if group_id in large_groups]
    key_type = df.select(sort_key).schema[0].dataType
    boundary_keys = from_json(lit(f"[{','.join(json_keys)}]"), ArrayType(key_type))
    df = df.withColumns(
        {_IS_BOUNDARY_COL: group_hash.isin(list(large_groups)), _RANGE_COL: lit(0)}
    )
    for bit in reversed(range(len(json_keys).bit_length())):
        reaches_boundary = col(_IS_BOUNDARY_COL) & (
            get(boundary_keys, col(_RANGE_COL) + (2**bit - 1)) <= sort_key
        )
        df = df.withColumn(
            _RANGE_COL, col(_RANGE_COL) + when(reaches_boundary, 2**bit).otherwise(0)
        )
    return df


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[str], descending: bool
) -> WindowSpec:
    direction = desc if descending else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
