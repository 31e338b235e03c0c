"""The end-to-end modelling job, and batch scoring with a saved model."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayline.analytics.risk import is_current_subscriber, build_features
from stayline.models import classifiers, evaluation
from stayline.models.preparation import FOLDS, LABEL, training_table
from stayline.plans.warehouse import Warehouse
from stayline.sources.dataset import Dataset
from stayline.sources.versions import (
    PartitionedTable,
    VersionedFolder,
    fingerprint_files,
)

SCORES_DDL = (
    "customer_id bigint, risk_category string, churn_probability double, flagged boolean, "
    "as_of date"
)


def run_modelling(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date, seed: int
) -> DataFrame:
    """Select, fit and save a model, score every customer with it, and return the scores.

    Writes `candidates`, `model`, `scores` and `model_report` to `output_dir`. A run is identified
    by its input files, date and seed: once its model is saved, a rerun only scores and reports.
    """
    records = Dataset(spark, input_dir).records
    warehouse = Warehouse(spark, output_dir)
    run_id = f"{as_of}-seed{seed}-{fingerprint_files(*records)}"
    features = training_table(records, as_of, seed)
    train_df = features.filter(~col("is_test"))
    candidates = warehouse.output("candidates", evaluation.CV_RESULTS_DDL)
    if not candidates.find(run_id):
        cv_results = evaluation.cross_validate_candidates(train_df, FOLDS[-1:], seed)
        candidates.replace(evaluation.build_cv_results_table(spark, cv_results), run_id)
    best_name = candidates.read_written(run_id).filter("is_best").first().model_name
    model_store = VersionedFolder(spark, f"{warehouse.folder}/model")
    if not model_store.find(run_id):
        classifiers.save(
            classifiers.fit(train_df, seed, best_name),
            spark,
            model_store.folder,
            run_id,
        )
    scored_df = classifiers.score(
        PipelineModel.load(model_store.find(run_id).path), features
    ).select(
        "customer_id",
        LABEL,
        "is_test",
        lit(best_name).alias("model_name"),
        "churn_probability",
        classifiers.is_flagged().alias("flagged"),
    )
    scores = warehouse.store("scores", scored_df)
    warehouse.store("model_report", evaluation.compare_to_majority_baseline(scores))
    return scores


def score_subscribers(
    spark: SparkSession,
    model_dir: str,
    data_dir: str,
    as_of: date,
    scores_dir: str | None = None,
) -> DataFrame:
    """Score the current subscribers with the latest model in `model_dir`, and return the scores.

    Overwrites the `as_of` partition in `scores_dir`, which defaults to `<model_dir>/scores`.
    """
    features = build_features(Dataset(spark, data_dir).records, as_of)
    return write_scores(features, model_dir, as_of, scores_dir)


def write_scores(
    features: DataFrame, model_dir: str, as_of: date, scores_dir: str | None = None
) -> DataFrame:
    """Write and return scores like `score_subscribers`, using precomputed features for `as_of`."""
    spark = features.sparkSession
    subscribers = features.filter(is_current_subscriber())
    scored_df = classifiers.score(classifiers.load(spark, model_dir), subscribers)
    table = score_table(spark, scores_dir or f"{model_dir}/scores")
    output_df = scored_df.withColumns(
        {"flagged": classifiers.is_flagged(), "as_of": lit(as_of)}
    )
    table.replace_values(output_df.select(*table.schema.names), [as_of])
    return table.read().filter(col("as_of") == as_of).drop("as_of")


def score_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the subscriber scores table, partitioned by scoring date."""
    return PartitionedTable(spark, path, SCORES_DDL, "as_of")
