"""Model evaluation on held-out customers, and univariate feature screening."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from stayline.functions.numbers import cumulative_share
from stayline.models import classifiers
from stayline.models.preparation import LABEL, NUMERIC_INPUTS
from stayline.operators.confusion import (
    area_under_roc,
    class_histogram,
    compute_confusion_metrics,
)
from stayline.operators.numbering import with_decile
from stayline.operators.rows import unpivot_values
from stayline.session import run_concurrently
from stayline.sources.inline import create_arrow_dataframe

CV_RESULTS_DDL = (
    "model_name string, fold int, validation_rows bigint, accuracy double, mean_accuracy double, "
    "is_best boolean"
)


class FoldResult(NamedTuple):
    """The validation result of one candidate on one fold. `accuracy` is None for an empty fold."""

    model_name: str
    fold: int
    validation_rows: int
    accuracy: float | None


def cross_validate_candidates(
    training: DataFrame, folds: Sequence[int], seed: int
) -> list[FoldResult]:
    """Evaluate every candidate on each of `folds`.

    Both preprocessing and the model are fitted on the other folds only.
    """
    tasks = [
        partial(_evaluate_fold, training, k, f, seed)
        for k in classifiers.CANDIDATES
        for f in folds
    ]
    return run_concurrently(training.sparkSession, tasks)


def _evaluate_fold(training: DataFrame, kind: str, fold: int, seed: int) -> FoldResult:
    in_fold = col("fold") == fold
    model = classifiers.fit(training.filter(~in_fold), seed, kind)
    is_correct = classifiers.is_flagged() == (col(LABEL) == 1)
    scored_df = classifiers.score(model, training.filter(in_fold))
    return FoldResult(
        kind, fold, *scored_df.agg(count("*"), avg(is_correct.cast("int"))).first()
    )


def mean_accuracies(results: Sequence[FoldResult]) -> dict[str, float]:
    """Return each candidate's mean accuracy over non-empty folds, ordered by model name."""
    non_empty = [result for result in results if result.accuracy is not None]
    return {
        name: fmean(
            [result.accuracy for result in non_empty if result.model_name == name]
            or [0.0]
        )
        for name in sorted({result.model_name for result in results})
    }


def select_best_candidate(results: Sequence[FoldResult]) -> str:
    """Return the candidate with the highest mean accuracy, breaking ties alphabetically."""
    means = mean_accuracies(results)
    return max(means, key=means.__getitem__)


def build_cv_results_table(
    spark: SparkSession, results: Sequence[FoldResult]
) -> DataFrame:
    means = mean_accuracies(results)
    best_name = select_best_candidate(results)
    rows = [
        (*result, means[result.model_name], result.model_name == best_name)
        for result in results
    ]
    return create_arrow_dataframe(spark, rows, CV_RESULTS_DDL)


def compare_to_majority_baseline(scored_df: DataFrame) -> DataFrame:
    """Compare the model's test metrics with always predicting the training set's majority class.

    The classes are imbalanced (most customers stay), so accuracy means little without a baseline.
    """
    churned = col(LABEL) == 1
    test_df = scored_df.filter("is_test")
    majority_class_df = scored_df.filter(~col("is_test")).agg(
        count_if(churned) * 2 > count("*")
    )
    predictors = {
        "model": classifiers.is_flagged(),
        "majority": lit(majority_class_df.first()[0]),
    }
    histogram = class_histogram(test_df, [], "churn_probability", churned)
    auc = area_under_roc(histogram, [], "churn_probability").scalar()
    return compute_confusion_metrics(
        test_df, churned, predictors, "predictor"
    ).withColumn("auc", when(col("predictor") == "model", auc).otherwise(0.5))


def gains_by_decile(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Build a gains table by churn probability decile, highest first, for a 0/1 `label_col`.

    `captured_share` is the share of all churners in this decile and the riskier ones, and
    `cumulative_lift` is the ratio of that share to what random targeting would capture.
    """
    scores = scored_df.select("customer_id", "churn_probability", label_col)
    captured_share, targeted_share = (
        cumulative_share(name, "decile") for name in ("churned", "customers")
    )
    return (
        with_decile(scores, "churn_probability", "customer_id")
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            F.sum(label_col).alias("churned"),
            avg("churn_probability").alias("predicted_rate"),
            avg(label_col).alias("observed_rate"),
        )
        .withColumns(
            {
                "captured_share": captured_share,
                "cumulative_lift": captured_share / targeted_share,
            }
        )
    )


def screen_features(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's class means, correlation with churn and univariate AUC."""
    unpivoted = unpivot_values(
        {c: col(c).cast("double") for c in NUMERIC_INPUTS}, "feature", "value"
    )
    histogram = class_histogram(
        features.select(LABEL, unpivoted), ["feature"], "value", col(LABEL) == 1
    )
    feature_names = create_arrow_dataframe(
        features.sparkSession, zip(NUMERIC_INPUTS), "feature string"
    )
    return (
        feature_names.join(_point_biserial_correlations(histogram), "feature", "left")
        .join(area_under_roc(histogram, ["feature"], "value"), "feature", "left")
        .fillna({"customers": 0})
    )


def _point_biserial_correlations(histogram: DataFrame) -> DataFrame:
    """Compute Pearson's r with a 0/1 label from the two class means and the overall variance."""
    value = col("value")
    positives = col("positives")
    negatives = col("negatives")
    weight = positives + negatives
    means = histogram.groupBy("feature").agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    mean_churned = try_divide(F.sum(value * positives), F.sum(positives))
    mean_retained = try_divide(F.sum(value * negatives), F.sum(negatives))
    sum_of_squares = F.sum(F.pow(value - col("mean"), 2) * weight)
    class_balance = F.sum(positives) / F.sum(weight) * F.sum(negatives)
    correlation = (mean_churned - mean_retained) * sqrt(
        try_divide(class_balance, sum_of_squares)
    )
    # Safe to broadcast: there is one row per numeric feature.
    return (
        histogram.join(broadcast(means), "feature")
        .groupBy("feature")
        .agg(
            F.sum(weight).alias("customers"),
            mean_churned.alias("mean_churned"),
            mean_retained.alias("mean_retained"),
            when(F.min(value) < F.max(value), correlation).alias("correlation"),
        )
    )
