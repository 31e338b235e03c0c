"""Entry points that run each modelling step on the tables in a data directory.

Steps that save output write it to `output_dir`, which defaults to a new directory under the
session's shared directory.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.analytics.risk import build_features
from stayline.analytics.value import with_contract_totals
from stayline.functions.dates import DEFAULT_AS_OF, recent_month_ends
from stayline.functions.draws import DEFAULT_SEED
from stayline.models import (
    behaviour,
    evaluation,
    jobs,
    uplift,
)
from stayline.schema import OFFERS
from stayline.sources.dataset import Dataset
from stayline.sources.scratch import new_scratch_dir


def feature_churn_correlation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Correlate each numeric feature with churn, to reveal churn drivers and target leakage."""
    return evaluation.screen_features(
        build_features(Dataset(spark, data_dir).records, as_of)
    )


def churn_model_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the modelling job: compare classifiers, save the best, score all customers and report."""
    run_dir = output_dir or new_scratch_dir(spark, "modelling")
    return jobs.run_modelling(spark, data_dir, run_dir, as_of, seed)


def customer_usage_clusters(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Group customers into four clusters by data, call, website and app usage, with churn flags."""
    dataset = Dataset(spark, data_dir)
    return behaviour.cluster_by_usage(
        dataset.customers, dataset.subscriptions, dataset.usage, seed
    )
