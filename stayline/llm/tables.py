"""Corpus table readers and the holdout folds excluded from model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stayline.llm.toxicity import ToxicityModel, fit_toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def is_language_holdout() -> Column:
    return _in_fold(2, of=4)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Null ids are in no fold.

    Uses CRC32 so that other systems can reproduce the split.
    """
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
