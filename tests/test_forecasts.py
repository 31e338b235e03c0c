"""Test customer usage clustering against NumPy and DuckDB reference results."""

from datetime import date

import numpy as np
import pytest

from stayline.analytics.risk import RULE_INPUT_COLUMNS
from stayline.models import queries
from stayline.models.behaviour import USAGE_FEATURES
from tests.support import assert_same_rows, run_duckdb_sql

CUTOFF = date(2024, 5, 31)


def standardize(values):
    return (values - values.mean(axis=0)) / values.std(axis=0)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clusters_are_compact_and_numbered_by_min_customer_id(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered_df = queries.customer_usage_clusters(spark, data_dir)
    avg_exprs = ", ".join(
        f"avg({metric})::DOUBLE AS {name}" for name, metric in USAGE_FEATURES.items()
    )
    features_sql = f"""
        FROM (SELECT customer_id, {avg_exprs} FROM usage_metrics GROUP BY ALL)
        SEMI JOIN customers USING (customer_id) WHERE COLUMNS('avg_') IS NOT NULL
    """
    assert_same_rows(
        clustered_df.select("customer_id", *USAGE_FEATURES),
        run_duckdb_sql(features_sql, data_dir),
    )
    pdf = clustered_df.orderBy("customer_id").toPandas()
    assert list(pdf.cluster.unique()) == [1, 2, 3, 4]
    points = standardize(pdf[list(USAGE_FEATURES)].to_numpy())
    labels = pdf.cluster.to_numpy() - 1
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    if tables == "sample":
        assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
