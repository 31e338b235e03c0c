"""Uplift modelling for retention offers, using one churn model with offer interaction terms."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, struct

from stayline.analytics.offers import get_trial_participants
from stayline.models import classifiers, forecast
from stayline.models.preparation import is_held_out
from stayline.schema import CONTROL_OFFER, OFFERS
from stayline.sources.dataset import Dataset, CustomerRecords
from stayline.sources.scratch import materialize

# SQL for the factors that may modify an offer's effect. Each offer gets a coefficient per factor.
EFFECT_MODIFIERS = {
    "anyone": "1",
    "unhappiness": "greatest(7 - quarter_score, 0)",
    "tickets": forecast.ENCODING["log_quarter_tickets"],
    "failed_payments": "int(failure_share > 0)",
}


def build_experiment_features(
    records: CustomerRecords, offers: DataFrame, as_of: date, seed: int
) -> DataFrame:
    """Return trial participants with point-in-time features for their offer date, and `is_test`."""
    participants = get_trial_participants(
        records.customers, records.subscriptions, offers, as_of
    )
    base_df = participants.select(*forecast.CUSTOMER_FACTS, "offer", "churned")
    features_df = forecast.with_measures_on_own_date(
        materialize(base_df, "trial-members"), records
    )
    return materialize(features_df.withColumn("is_test", is_held_out(seed)), "trial")


def fit_uplift(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the forecast features and offer-by-modifier interactions."""
    interactions = {
        f"{offer}_for_{name}": f"int(offer = '{offer}') * {modifier_sql}"
        for offer in OFFERS
        if offer != CONTROL_OFFER
        for name, modifier_sql in EFFECT_MODIFIERS.items()
    }
    return forecast.fit(train_df, "churned", forecast.ENCODING | interactions)


def with_best_offer(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add `churn_if_<offer>` for every offer, and the `best_offer` that minimizes churn risk."""
    df = customers.withColumnsRenamed({"offer": "_received"})
    for offer in OFFERS:
        df = classifiers.score(
            model, df.withColumn("offer", lit(offer)), f"churn_if_{offer}"
        )
    offer_scores = (
        struct(col(f"churn_if_{offer}").alias("churn"), lit(offer).alias("name"))
        for offer in OFFERS
    )
    result_df = df.withColumn("best_offer", least(*offer_scores)["name"])
    return result_df.drop("offer").withColumnsRenamed({"_received": "offer"})


def recommend_offers(
    spark: SparkSession, model_dir: str, data_dir: str, as_of: date
) -> DataFrame:
    """Predict each current subscriber's churn probability per offer with a saved uplift model."""
    subscribers = forecast.panel(Dataset(spark, data_dir).records, [as_of])
    scored_df = with_best_offer(classifiers.load(spark, model_dir), subscribers)
    return scored_df.select(
        "customer_id", *(f"churn_if_{offer}" for offer in OFFERS), "best_offer"
    )
