"""Change data capture (CDC) for contracts: latest state and full version history.

Changes are ordered by `changed_at`, with `change_id` as the tiebreaker. Arrival order and duplicate
deliveries do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from stayline.functions.numbers import sum_money
from stayline.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    RunningTotal,
    with_window_columns,
)
from stayline.sources.scratch import materialize

UPDATABLE_COLUMNS = (
    "service_id",
    "monthly_charges",
    "is_active",
    "churn_date",
    "churn_reason",
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per contract. Uses an aggregation, so it also works on streams."""
    value_cols = [name for name in changes.columns if name != "subscription_id"]
    latest = max_by(struct(*value_cols), struct("changed_at", "change_id")).alias(
        "latest"
    )
    return (
        changes.groupBy("subscription_id")
        .agg(latest)
        .select("subscription_id", "latest.*")
    )


def apply_changes(subscriptions: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply each contract's latest change, including null values, and add `last_change_id`."""
    updates = latest_changes.select(
        "subscription_id",
        col("change_id").alias("last_change_id"),
        *(col(name).alias(f"new_{name}") for name in UPDATABLE_COLUMNS),
    )
    has_update = col("last_change_id").isNotNull()
    values = {
        n: when(has_update, col(f"new_{n}")).otherwise(col(n))
        for n in UPDATABLE_COLUMNS
    }
    merged = subscriptions.join(updates, "subscription_id", "left").withColumns(values)
    return merged.select(*subscriptions.columns, "last_change_id")


def get_updated_contracts(
    subscriptions: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return only the rows of `apply_changes` that matched a change."""
    merged = apply_changes(subscriptions, latest_changes)
    return merged.filter(col("last_change_id").isNotNull()).drop("last_change_id")


def build_contract_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each contract's stored state and changes that altered it."""
    versions = _build_contract_versions(subscriptions, changes).select(
        "subscription_id", "valid_from", "state.*"
    )
    numbered = with_window_columns(
        materialize(versions, "versions"),
        ["subscription_id"],
        ["valid_from"],
        version=RunningTotal(lit(1)),
        valid_to=NextNonNull(col("valid_from")),
    )
    return numbered.select(
        "subscription_id",
        col("version").cast("int"),
        "valid_from",
        "valid_to",
        *UPDATABLE_COLUMNS,
    )


def summarize_plan_migrations(
    subscriptions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count migrations between each pair of plans and sum the change in monthly charges."""
    from_plan = col("earlier_state.service_id")
    to_plan = col("state.service_id")
    charge_delta = col("state.monthly_charges") - col("earlier_state.monthly_charges")
    changed = subscriptions.join(
        changes.select("subscription_id").distinct(), "subscription_id"
    )
    return (
        _build_contract_versions(materialize(changed, "edited-contracts"), changes)
        .filter(col("valid_from").isNotNull() & ~from_plan.eqNullSafe(to_plan))
        .groupBy(from_plan.alias("from_service_id"), to_plan.alias("to_service_id"))
        .agg(
            count("*").alias("moves"),
            count_if(charge_delta > 0).alias("upgrades"),
            count_if(charge_delta < 0).alias("downgrades"),
            sum_money(charge_delta).alias("monthly_charges_change"),
        )
    )


def _build_contract_versions(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each stored `state` and each change that altered it, along with `earlier_state`."""
    state = struct(*UPDATABLE_COLUMNS)
    updates = changes.groupBy(
        "subscription_id", col("changed_at").alias("valid_from")
    ).agg(max_by(state, "change_id").alias("state"))
    # The stored state has a null `valid_from`, so it sorts before all changes.
    stored = subscriptions.select("subscription_id", state.alias("state"))
    is_stored = col("valid_from").isNull()
    with_previous = with_window_columns(
        materialize(updates, "edits").unionByName(stored, allowMissingColumns=True),
        ["subscription_id"],
        ["valid_from"],
        earlier_state=PreviousNonNull(col("state")),
        is_known=PreviousNonNull(when(is_stored, True)),
    )
    is_state_change = col("is_known") & (col("state") != col("earlier_state"))
    return with_previous.filter(is_stored | is_state_change)
