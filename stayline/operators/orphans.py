"""Detect orphan rows, whose foreign key has no match in the parent table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stayline.operators.sizes import keys_fit_broadcast
from stayline.operators.skew import salted_join
from stayline.sources.scratch import materialize


def with_orphan_flag(
    df: DataFrame,
    parent_keys: DataFrame,
    flag_col: str,
    row_id: str,
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_col`, which is true where the foreign key is non-null and not in `parent_keys`.

    `parent_keys` must contain only the join key column. When both tables are large, only the
    distinct keys are shuffled. The missing keys are usually few enough to broadcast, which avoids
    shuffling `df`. If all keys of `df` are already available, pass them as `child_keys` to save a
    scan.
    """
    [key] = parent_keys.columns
    if keys_fit_broadcast(parent_keys):
        # Deduplicate the parent keys so that the join cannot duplicate rows.
        lookup = parent_keys.distinct().withColumn(flag_col, lit(False))
        unmatched_flag = col(key).isNotNull()
        can_broadcast = True
    else:
        missing_keys = _find_missing_keys(
            df if child_keys is None else child_keys, parent_keys
        )
        lookup = missing_keys.withColumn(flag_col, lit(True))
        unmatched_flag = lit(False)
        can_broadcast = keys_fit_broadcast(missing_keys)
    joined = salted_join(
        df, lookup, [key], "left", row_id=[row_id], may_broadcast=can_broadcast
    )
    return joined.withColumn(flag_col, coalesce(flag_col, unmatched_flag))


def find_distinct_orphans(
    df: DataFrame, parent_keys: DataFrame, row_id: str
) -> DataFrame:
    """Return the distinct rows whose foreign key is non-null and not in `parent_keys`.

    `parent_keys` must contain only the join key column. Duplicate rows would all get the same
    salt, so they are removed before any shuffle join.
    """
    [key] = parent_keys.columns
    if keys_fit_broadcast(parent_keys):
        return df.dropna(subset=key).join(parent_keys, key, "left_anti").distinct()
    missing_keys = _find_missing_keys(df, parent_keys)
    if keys_fit_broadcast(missing_keys):
        return df.join(missing_keys, key).distinct()
    deduped_df = df.distinct()
    return salted_join(
        deduped_df, missing_keys, [key], "inner", row_id=[row_id], may_broadcast=False
    )


def _find_missing_keys(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the distinct non-null keys of `df` that are not in `parent_keys`.

    `parent_keys` never passes through the driver. If `df` is small, only the matching parent keys
    are shuffled.
    """
    child_keys = df.select(*parent_keys.columns)
    distinct_keys = child_keys.dropna().distinct()
    if keys_fit_broadcast(child_keys):
        parent_keys = parent_keys.join(distinct_keys, parent_keys.columns, "left_semi")
    return materialize(
        distinct_keys.join(parent_keys.hint("merge"), parent_keys.columns, "left_anti"),
        "missing-keys",
    )
