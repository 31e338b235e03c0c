"""Test that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, trunc

from stayline.analytics import queries, sketches, usage
from stayline.functions.dates import shift_months
from stayline.sources.dataset import Dataset
from tests.support import assert_same_rows, run_duckdb_sql, to_sorted_tuples


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_payers_are_within_five_percent(spark, folder):
    payments_sql = (
        "FROM payments WHERE payment_status = 'Success' AND customer_id IS NOT NULL"
    )
    payers = defaultdict(list)
    for day, customer_id in to_sorted_tuples(
        run_duckdb_sql(payments_sql, folder), "payment_date", "customer_id"
    ):
        payers[day.replace(day=1)].append(customer_id)
    approx_rows = to_sorted_tuples(queries.approx_paying_customers(spark, folder))
    assert [row[:2] for row in approx_rows] == [
        (month, len(payers[month])) for month in payers
    ]
    for month, _, *estimates in approx_rows:
        for start_month, estimate in zip(
            (month, shift_months(month, -2), min(payers)), estimates
        ):
            exact = len(
                {
                    payer
                    for m in payers
                    if start_month <= m <= month
                    for payer in payers[m]
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    usage_sql = """
        SELECT customer_segment, date_trunc('month', record_date)::DATE,
               list(data_usage_gb ORDER BY data_usage_gb)
        FROM usage_metrics JOIN customers USING (customer_id)
        WHERE data_usage_gb IS NOT NULL GROUP BY ALL
    """
    approx_rows = to_sorted_tuples(queries.approx_usage_quantiles(spark, folder))
    for row, (*group, values) in zip(
        approx_rows, to_sorted_tuples(run_duckdb_sql(usage_sql, folder)), strict=True
    ):
        assert row[:3] == (*group, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= min(
                max_rank, math.ceil((quantile + 0.002) * len(values)) + 1
            )
            assert max_rank >= math.floor((quantile - 0.002) * len(values))


def assert_heavy_hitters_found(payments_df):
    exact_counts = dict(
        payments_df.dropna(subset="customer_id")
        .groupBy("customer_id")
        .count()
        .collect()
    )
    total = sum(exact_counts.values())
    heavy_hitters = to_sorted_tuples(sketches.estimate_heavy_payers(payments_df))
    assert {
        payer for payer in exact_counts if exact_counts[payer] >= 0.005 * total
    } <= {r[0] for r in heavy_hitters}
    assert heavy_hitters
    for payer, estimate, reported_total in heavy_hitters:
        assert exact_counts[payer] >= 0.004 * total
        assert abs(estimate - exact_counts[payer]) <= 0.001 * total
        assert reported_total == total


def test_finds_heavy_hitters(spark, folder):
    assert_heavy_hitters_found(Dataset(spark, folder).payments)


def test_finds_heavy_hitters_when_sketch_exceeds_capacity(spark):
    payer_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 0 THEN -2 ELSE id END"
    assert_heavy_hitters_found(
        spark.range(0, 200_000, 1, 4).selectExpr(f"{payer_expr} AS customer_id")
    )


def test_sample_fraction_holds_for_each_month_and_score(spark, folder):
    def count_by_group(df):
        groups_df = df.select(
            trunc("record_date", "month").alias("month"), "satisfaction_score"
        )
        return Counter(
            group for row in to_sorted_tuples(groups_df) for group in ("all", *row)
        )

    sample_counts = count_by_group(queries.usage_sample(spark, folder))
    for group, size in count_by_group(Dataset(spark, folder).usage).items():
        assert size < 100 or abs(sample_counts[group] - 0.8 * size) <= 2 * math.sqrt(
            size
        )


def test_sample_depends_only_on_ids_and_seed(spark, awkward):
    has_high_score = col("satisfaction_score") > 5
    repartitioned_df = (
        Dataset(spark, awkward).usage.filter(has_high_score).repartition(5)
    )
    sampled_df = usage.sample_readings(repartitioned_df, 0.8, 42)
    assert_same_rows(
        sampled_df, queries.usage_sample(spark, awkward).filter(has_high_score)
    )
    assert to_sorted_tuples(sampled_df) != to_sorted_tuples(
        usage.sample_readings(repartitioned_df, 0.8, 43)
    )
