"""Binary classification metrics for predictions and scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide

from stayline.operators.ordered import RunningTotal, with_window_columns
from stayline.operators.rows import unpivot_values
from stayline.sources.scratch import materialize


def compute_confusion_metrics(
    df: DataFrame, actual: Column, predictors: Mapping[str, Column], predictor_col: str
) -> DataFrame:
    """Compute each predictor's confusion matrix, accuracy, precision and recall in one pass."""

    def confusion_counts(predicted: Column) -> Column:
        return struct(
            count_if(predicted & actual).alias("tp"),
            count_if(predicted & ~actual).alias("fp"),
            count_if(~predicted & ~actual).alias("tn"),
            count_if(~predicted & actual).alias("fn"),
        )

    tp, fp, tn, fn = (col(f"counts.{cell}") for cell in ("tp", "fp", "tn", "fn"))
    return (
        df.agg(
            *(
                confusion_counts(predicted).alias(name)
                for name, predicted in predictors.items()
            )
        )
        .select(
            unpivot_values(
                {name: col(name) for name in predictors}, predictor_col, "counts"
            )
        )
        .select(
            predictor_col,
            "counts.*",
            try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
            try_divide(tp, tp + fp).alias("precision"),
            try_divide(tp, tp + fn).alias("recall"),
        )
    )


def class_histogram(
    df: DataFrame, group_cols: Sequence[str], score_col: str, actual: Column
) -> DataFrame:
    """Count `positives` and `negatives` per group and non-null score; materialize the result."""
    counts_df = (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(count_if(actual).alias("positives"), count_if(~actual).alias("negatives"))
    )
    return materialize(counts_df, "class-histogram")


def area_under_roc(
    histogram: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute the exact `auc` per group of a `class_histogram`, or null if a class is missing.

    Ties count as half. A positive outranks every negative with a lower score, so a running count
    of negatives avoids comparing every pair.
    """
    positives = col("positives").cast("double")
    negatives = col("negatives")
    cumulative_df = with_window_columns(
        histogram, group_cols, [score_col], not_above=RunningTotal(negatives)
    )
    concordant_pairs = F.sum(positives * (col("not_above") - negatives / 2))
    total_pairs = F.sum(positives) * F.sum(negatives)
    return cumulative_df.groupBy(*group_cols).agg(
        try_divide(concordant_pairs, total_pairs).alias("auc")
    )
