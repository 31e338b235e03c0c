"""Data quality checks for tables and feeds, reporting violations by `table_name` and `rule`.

Rows delivered more than once are reported only once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from stayline.functions.numbers import zero_if_null
from stayline.operators.duplicates import prune_by_key_dates
from stayline.operators.orphans import find_distinct_orphans
from stayline.operators.rows import unpivot_values, matching_labels, union_all
from stayline.operators.skew import salted_join
from stayline.quality.rules import (
    LABEL,
    UNIQUE,
    parent_keys,
    row_rules,
    with_parent_lookups,
)
from stayline.schema import TableSpec, UniqueKey


def find_rule_violations(df: DataFrame, spec: TableSpec, kind: str) -> DataFrame:
    """Return violations of the row-level rules of the given kind, using a single scan."""
    violated_rules = matching_labels(
        {rule.name: rule.broken for rule in row_rules(spec) if rule.kind == kind}
    )
    return _format_violations(df, spec, explode(violated_rules)).distinct()


def find_enum_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return values outside their column's allowed set, as `bad_value`."""
    rules = [rule for rule in row_rules(spec) if rule.kind == LABEL]
    invalid_cols = {rule.name: when(rule.broken, col(rule.name)) for rule in rules}
    invalid_df = df.select(
        spec.key, unpivot_values(invalid_cols, "rule", "bad_value")
    ).dropna(subset="bad_value")
    return _format_violations(invalid_df, spec, col("rule"), "bad_value").distinct()


def find_foreign_key_violations(
    children: Mapping[TableSpec, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values with no matching parent row, as `missing_id`.

    Columns that reference the same table are unioned first, so each parent is joined only once.
    """
    orphan_dfs = []
    for parent in parents:
        fk_columns = [
            (s, f) for s in children for f in s.foreign_keys if f.parent == parent
        ]
        child_keys_df = union_all(
            _format_violations(
                children[spec], spec, lit(f.name), col(f.name).alias("missing_id")
            )
            for spec, f in fk_columns
        ).dropna(subset="missing_id")
        parent_keys_df = parent_keys(fk_columns[0][1], parents).toDF("missing_id")
        orphan_dfs.append(
            find_distinct_orphans(child_keys_df, parent_keys_df, "row_key")
        )
    return union_all(orphan_dfs).select("table_name", "rule", "row_key", "missing_id")


def find_redelivered_ids(feed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return IDs that appear more than once in a feed, with their `occurrences`."""
    id_counts = feed_df.groupBy(spec.key).agg(count("*").alias("occurrences"))
    return _format_violations(
        id_counts.filter(col("occurrences") > 1), spec, lit(spec.key), "occurrences"
    )


def find_unique_key_violations(
    feed_df: DataFrame, spec: TableSpec, target_df: DataFrame
) -> DataFrame:
    """Return feed rows whose unique key is duplicated in the feed or target, with `occurrences`."""
    unique_key = spec.target.unique
    key_cols = [
        col(name).cast(target_df.schema[name].dataType) for name in unique_key.columns
    ]
    incoming_df = feed_df.select(spec.key, *key_cols).dropna().distinct()
    pruned_target_df = prune_by_key_dates(target_df, feed_df, unique_key.columns)
    duplicate_keys = (
        incoming_df.select(*key_cols, lit(True).alias("waiting"))
        .unionByName(pruned_target_df.select(*key_cols, lit(False).alias("waiting")))
        .groupBy(*unique_key.columns)
        .agg(count("*").alias("occurrences"), bool_or("waiting").alias("waiting"))
        .filter(col("waiting") & (col("occurrences") > 1))
    )
    violations_df = salted_join(
        incoming_df, duplicate_keys, unique_key.columns, "inner", row_id=[spec.key]
    )
    return _format_violations(violations_df, spec, lit(unique_key.name), "occurrences")


def audit_table(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the violation count for each rule of a stored table, including rules that pass.

    When rows share a primary or unique key, all but one count as violations.
    """
    flagged_df, rules = with_parent_lookups(df, spec, parents)
    counts_df = flagged_df.agg(
        count("*").alias("row_count"), *(count_if(r.broken).alias(r.tag) for r in rules)
    )
    for unique_key in filter(None, (UniqueKey(spec.key, (spec.key,)), spec.unique)):
        key_counts = (
            df.dropna(subset=list(unique_key.columns))
            .groupBy(*unique_key.columns)
            .count()
        )
        duplicate_count = key_counts.agg(zero_if_null(F.sum(col("count") - 1))).scalar()
        counts_df = counts_df.withColumn(f"{UNIQUE}:{unique_key.name}", duplicate_count)
    rule_counts = unpivot_values(
        {tag: col(tag) for tag in counts_df.columns[1:]}, "rule", "broken_count"
    )
    return counts_df.select(
        lit(spec.name).alias("table_name"), rule_counts, "row_count"
    )


def find_duplicate_ids(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicate non-null IDs as `row_key`, with their `occurrences`."""
    return find_redelivered_ids(df.dropna(subset=spec.key), spec).drop("rule")


def build_primary_key_report(
    tables: Mapping[TableSpec, DataFrame], duplicates_df: DataFrame
) -> DataFrame:
    """Report whether each table's primary key is unique and non-null.

    `duplicates_df` is the combined output of `find_duplicate_ids` for all the tables.
    """
    table_stats = union_all(
        df.select(
            lit(spec.name).alias("table_name"),
            lit(spec.key).alias("key_column"),
            count("*").alias("row_count"),
            count_if(isnull(spec.key)).alias("null_keys"),
        )
        for spec, df in tables.items()
    )
    duplicate_stats = duplicates_df.groupBy("table_name").agg(
        count("*").alias("repeated"), F.sum(col("occurrences") - 1).alias("surplus")
    )
    null_count = col("null_keys")
    duplicate_count = zero_if_null("surplus")
    return table_stats.join(duplicate_stats, "table_name", "left").select(
        *table_stats.columns,
        (col("row_count") - null_count - duplicate_count).alias("distinct_keys"),
        zero_if_null("repeated").alias("repeated_keys"),
        duplicate_count.alias("surplus_rows"),
        (null_count + duplicate_count == 0).alias("is_valid"),
    )


def _format_violations(
    df: DataFrame, spec: TableSpec, rule: Column, *extra_cols: Column | str
) -> DataFrame:
    return df.select(
        lit(spec.name).alias("table_name"),
        rule.alias("rule"),
        col(spec.key).alias("row_key"),
        *extra_cols,
    )
