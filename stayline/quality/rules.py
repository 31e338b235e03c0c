"""Schema constraints expressed as Spark column conditions."""

from collections.abc import Iterator, Mapping
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, length, lit, size, struct, when

from stayline.operators.conform import cast_field
from stayline.operators.orphans import with_orphan_flag
from stayline.operators.rows import matching_labels
from stayline.operators.sizes import fits_broadcast
from stayline.operators.skew import salted_join
from stayline.schema import SPECS, Field, TableSpec
from stayline.sources.scratch import materialize

REQUIRED = "required"
WIDTH = "width"
RANGE = "range"
LABEL = "label"
FOREIGN_KEY = "foreign_key"
UNIQUE = "unique"

BROKEN_RULES = "broken_rules"


class RejectedRowsError(ValueError):
    """Raised when a strict load finds invalid rows, before any data is written."""


class Rule(NamedTuple):
    """A validation rule. A row violates it only if `broken` is true; a null result passes."""

    kind: str
    name: str
    broken: Column

    @property
    def tag(self) -> str:
        return f"{self.kind}:{self.name}"


@cache
def row_rules(source: TableSpec) -> tuple[Rule, ...]:
    """Return the row-level rules of a table or feed: those that do not depend on other rows."""
    target = source.governed_by
    source_types = {field.name: field.type for field in source.fields}
    shared_fields = [field for field in target.fields if field.name in source_types]
    column_rules = (
        rule
        for field in shared_fields
        for rule in _field_rules(field, source_types[field.name])
    )
    check_rules = (
        Rule(RANGE, check.name, ~expr(check.condition)) for check in target.checks
    )
    return (*column_rules, *check_rules)


def _field_rules(field: Field, source_type: str) -> Iterator[Rule]:
    raw_value = col(field.name)
    cast_value = cast_field(field, source_type)
    cast_failed = raw_value.isNotNull() & cast_value.isNull()
    needs_parsing = source_type == "string" and field.type != "string"
    if field.required:
        yield Rule(REQUIRED, field.name, raw_value.isNull())
    if field.max_length:
        yield Rule(WIDTH, field.name, length(raw_value) > field.max_length)
    if source_type != field.type and not needs_parsing and field.type != "date":
        yield Rule(WIDTH, field.name, cast_failed)
    if field.bounds:
        yield Rule(RANGE, field.name, cast_failed | ~cast_value.between(*field.bounds))
    elif needs_parsing:
        yield Rule(RANGE, field.name, cast_failed)
    if field.labels:
        yield Rule(LABEL, field.name, ~raw_value.isin(*field.labels))


def with_parent_lookups(
    df: DataFrame,
    source: TableSpec,
    parents: Mapping[str, DataFrame],
    in_use: DataFrame | None = None,
) -> tuple[DataFrame, list[Rule]]:
    """Return `df` with orphan flags added, and the row-level and foreign key rules to evaluate."""
    rules = list(row_rules(source))
    for field in source.foreign_keys:
        flag_col = f"_unknown_{field.name}"
        df = with_orphan_flag(
            df, parent_keys(field, parents), flag_col, source.key, in_use
        )
        rules.append(Rule(FOREIGN_KEY, field.name, col(flag_col)))
    return df, rules


def validate(
    df: DataFrame,
    source: TableSpec,
    parents: Mapping[str, DataFrame],
    in_use: DataFrame | None = None,
) -> DataFrame:
    """Add `broken_rules`, listing each row's row-level and foreign key violations as 'kind:name'.

    `in_use` optionally supplies all foreign key values in `df`, if the caller already has them.
    """
    flagged_df, rules = with_parent_lookups(df, source, parents, in_use)
    violations = matching_labels({rule.tag: rule.broken for rule in rules})
    return flagged_df.select(*df.columns, violations.alias(BROKEN_RULES))


def is_valid() -> Column:
    """Return a predicate that is true for `validate` output rows with no violations."""
    return size(BROKEN_RULES) == 0


def raise_if_invalid(validated_df: DataFrame, source: TableSpec) -> None:
    """Raise `RejectedRowsError` if the output of `validate` contains any violations."""
    counts = (
        validated_df.select(explode(BROKEN_RULES).alias("rule"))
        .groupBy("rule")
        .count()
        .collect()
    )
    if counts:
        details = ", ".join(f"{rule} ({count})" for rule, count in sorted(counts))
        raise RejectedRowsError(f"Rows of {source.name} break rules: {details}.")


def parent_keys(field: Field, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the parent table's primary keys, aliased to the foreign key column name."""
    return parents[field.parent].select(col(SPECS[field.parent].key).alias(field.name))


def validate_stored(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Run `validate` and also check the unique key.

    Among otherwise valid rows that share a unique key, only the one with the lowest ID passes.
    """
    if not spec.unique:
        return validate(df, spec, parents)
    key_stats = _collect_key_stats(df, spec)
    validated_df = validate(df, spec, parents, in_use=key_stats)
    duplicate_keys = key_stats.dropna(subset="repeated").select("repeated.*")
    if not fits_broadcast(duplicate_keys):
        # Materialize the few duplicate keys separately so the foreign keys don't inflate their size estimate.
        duplicate_keys = materialize(duplicate_keys, "repeated-keys")
    joined_df = salted_join(
        validated_df, duplicate_keys, spec.unique.columns, "left", row_id=[spec.key]
    )
    is_duplicate = is_valid() & (col(spec.key) != col("first_id"))
    tag = f"{UNIQUE}:{spec.unique.name}"
    violations = when(is_duplicate, lit([tag])).otherwise(col(BROKEN_RULES))
    return joined_df.withColumn(BROKEN_RULES, violations).select(*validated_df.columns)


def _collect_key_stats(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the foreign key values and duplicate unique keys in a single pass.

    The `repeated` struct holds each duplicate key and its lowest valid ID, `first_id`. Rows that
    share a unique key have the same parents, so row-level rules alone determine which one is kept.
    """
    key_cols = spec.unique.columns
    fk_cols = [field.name for field in spec.foreign_keys]
    if not set(fk_cols) <= set(key_cols):
        raise ValueError(
            f"The unique key of {spec.name} must include its foreign keys."
        )
    has_violation = reduce(or_, (rule.broken for rule in row_rules(spec)))
    valid_id = when(has_violation, None).otherwise(col(spec.key))
    key_counts = df.groupBy(*key_cols).agg(
        F.min(valid_id).alias("first_id"), F.count(valid_id).alias("claims")
    )
    duplicate_key = when(col("claims") > 1, struct(*key_cols, "first_id")).alias(
        "repeated"
    )
    return materialize(
        key_counts.select(*fk_cols, duplicate_key).distinct(), "key-census"
    )
