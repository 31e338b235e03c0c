"""Compare queries that have a SQL equivalent with the result of that SQL in DuckDB."""

import pytest

from stayline.cli import QUERIES
from stayline.sql_text import has_sql, load_sql
from tests.awkward_data import EdgeCaseDataGenerator
from tests.support import (
    assert_same_rows,
    run_duckdb_sql,
    to_sorted_tuples,
    write_dataset,
)

# Streaming jobs are compared in their own tests, which also cover stopping and restarting.
QUERIES_WITH_SQL = [
    name for name in QUERIES if has_sql(name) and not name.startswith("stream_")
]

SALTED_QUERIES = [
    "check_foreign_keys",
    "check_unique_keys",
    "churn_by_plan",
    "contract_renewals_due",
    "expected_future_revenue",
    "failed_payment_recovery",
    "failed_payment_streaks",
    "feature_churn_correlation",
    "linked_accounts",
    "ltv_incremental_refresh",
    "monthly_account_statements",
    "payments_outside_contract",
    "repeated_payments",
    "retention_campaign_run",
    "revenue_deciles",
    "satisfaction_before_churn",
    "subscription_history",
    "subscription_load",
    "survival_curve",
    "usage_calendar",
    "usage_load",
    "warehouse_rebuild",
]


@pytest.fixture(scope="module")
def more_awkward(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseDataGenerator(seed=2).tables()
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


def assert_matches_sql(spark, query_name, data_dir):
    expected = run_duckdb_sql(load_sql(query_name), data_dir)
    assert_same_rows(QUERIES[query_name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize(
    "name", ["check_column_widths", "customer_load", "column_profile"]
)
def test_matches_sql_with_ansi_disabled_and_non_utc_time_zone(
    spark, more_awkward, configure, name
):
    configure("spark.sql.ansi.enabled", "false")
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    assert assert_matches_sql(spark, name, more_awkward) > 0


def test_column_profile_includes_empty_tables(spark, empty):
    profile_df = QUERIES["column_profile"](spark, empty)
    assert (
        to_sorted_tuples(profile_df, "row_count", "null_count", "distinct_count")
        == [(0, 0, 0)] * 45
    )
