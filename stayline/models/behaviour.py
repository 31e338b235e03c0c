"""Customer segmentation by usage behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from stayline.analytics.value import with_contract_totals
from stayline.functions.numbers import unrounded_mean
from stayline.models.preparation import standardized
from stayline.session import run_concurrently
from stayline.sources.scratch import materialize

NUM_CLUSTERS = 4
# k-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 3

USAGE_FEATURES = {
    "avg_data_usage": "data_usage_gb",
    "avg_call_minutes": "call_minutes",
    "avg_website_visits": "website_visits",
    "avg_app_logins": "app_logins",
}


def cluster_by_usage(
    customers: DataFrame, subscriptions: DataFrame, usage: DataFrame, seed: int
) -> DataFrame:
    """Assign a k-means `cluster` to each customer with no missing `USAGE_FEATURES`.

    Clusters are numbered in order of their lowest customer id.
    """
    avg_usage = usage.groupBy("customer_id").agg(
        *(
            unrounded_mean(source_col).alias(name)
            for name, source_col in USAGE_FEATURES.items()
        )
    )
    features_df = with_contract_totals(customers, subscriptions).join(
        avg_usage.dropna(), "customer_id"
    )
    features_df = materialize(
        features_df.select("customer_id", *USAGE_FEATURES, "has_churned"), "habits"
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(1))
    scaled_df = standardized(features_df, list(USAGE_FEATURES), lit(1))
    estimators = [
        KMeans(k=NUM_CLUSTERS, seed=seed + i, maxIter=100, tol=1e-3)
        for i in range(NUM_RESTARTS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(kmeans.fit, scaled_df) for kmeans in estimators],
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled_df
    )
    min_ids = dict(
        clustered_df.groupBy("prediction").agg(F.min("customer_id")).collect()
    )
    cluster_id = array_position(
        lit(sorted(min_ids, key=min_ids.get)), col("prediction")
    )
    return clustered_df.select(
        *features_df.columns, cluster_id.cast("int").alias("cluster")
    )
