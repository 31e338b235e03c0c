"""Risk snapshot monitoring: per-customer escalations and population-level feature drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    first,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    when,
    zip_with,
)

from stayline.analytics import risk, snapshots
from stayline.sources.dataset import CustomerRecords

# Scores and counts use integer bins starting at 0; out-of-range values are clamped to the end bins.
MAX_DRIFT_BIN = 10
# Added to every bin count so that an empty bin does not make the PSI infinite.
PSI_SMOOTHING = 0.5


def find_risk_escalations(
    records: CustomerRecords, from_date: date, to_date: date
) -> DataFrame:
    """Return customers subscribed on both dates whose risk category is higher on the later one."""
    by_date = Window.partitionBy("customer_id").orderBy("snapshot_date")
    compared_cols = ("risk_category", *risk.RULE_INPUT_COLUMNS)
    history = snapshots.risk_snapshots(
        records, [from_date, to_date], "first_start_date", "first_churn_date"
    )
    return (
        history.filter(snapshots.subscribed_on_snapshot_date())
        .select(
            "customer_id",
            *compared_cols,
            *(
                lag(name).over(by_date).alias(f"previous_{name}")
                for name in compared_cols
            ),
        )
        .filter(_risk_rank("risk_category") > _risk_rank("previous_risk_category"))
    )


def calculate_feature_drift(history: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each rule input in `risk_snapshots`.

    The first snapshot is the baseline. By convention, a PSI under 0.1 is stable and one over 0.25
    calls for new thresholds or a new model.
    """
    bins = {name: _drift_bin(name) for name in risk.RULE_INPUT_COLUMNS}
    total = F.sum("count")
    bin_ids = range(MAX_DRIFT_BIN + 1)
    bin_counts = (
        F.sum(when(col("level") == n, col("count")).otherwise(0)) for n in bin_ids
    )
    shares = (
        (count + PSI_SMOOTHING) / (total + PSI_SMOOTHING * len(bin_ids))
        for count in bin_counts
    )
    baseline = first("shares").over(
        Window.partitionBy("feature").orderBy("snapshot_date")
    )
    psi_terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return (
        history.groupBy(
            "snapshot_date", *(bin_expr.alias(name) for name, bin_expr in bins.items())
        )
        .count()
        .unpivot(["snapshot_date", "count"], list(bins), "feature", "level")
        .groupBy("snapshot_date", "feature")
        .agg(total.alias("customers"), array(*shares).alias("shares"))
        .withColumn("baseline", baseline)
        .select("snapshot_date", "feature", "customers", psi.alias("stability_index"))
    )


def _risk_rank(col_name: str) -> Column:
    return array_position(lit(list(risk.RISK_LEVELS)), col(col_name))


def _drift_bin(col_name: str) -> Column:
    return least(greatest(floor(col_name), lit(0)), lit(MAX_DRIFT_BIN))
