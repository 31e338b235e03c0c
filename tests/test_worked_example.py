"""Test hand-calculated charges, lifetime values and risk labels for five synthetic customers."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from stayline.analytics import queries, risk
from stayline.plans.rebuild import rebuild_warehouse
from stayline.sources.dataset import Dataset
from tests.support import assert_same_rows, records, to_sorted_tuples, write_dataset

AS_OF = date(2024, 6, 30)

CUSTOMERS = records(
    "customer_id customer_name customer_segment signup_date",
    (1, "One", "Premium", date(2023, 1, 31)),
    (2, "Two", "Standard", date(2023, 3, 15)),
    (3, "Three", "Basic", date(2024, 6, 1)),
    (4, "Four", None, date(2024, 1, 10)),
    (5, "Five", "Standard", date(2023, 6, 30)),
)
SUBSCRIPTIONS = records(
    "subscription_id customer_id start_date monthly_charges is_active paperless_billing churn_date",
    (1, 1, date(2023, 1, 31), 100, True, True, None),
    (2, 1, date(2024, 1, 15), 50, False, False, date(2024, 4, 20)),
    (3, 2, date(2023, 3, 15), 60, True, False, None),
    (4, 4, date(2024, 1, 10), 80, True, None, date(2024, 9, 10)),
    (5, 5, date(2023, 6, 30), 90, True, True, None),
)
USAGE = records(
    "metric_id customer_id record_date call_minutes support_tickets satisfaction_score",
    (1, 1, date(2024, 3, 29), 999, 5, 1),
    (2, 1, date(2024, 3, 30), 100, 1, 8),
    (3, 1, date(2024, 5, 30), 201, 0, 9),
    (4, 2, date(2024, 6, 15), 50, 1, 4),
    (5, 4, date(2024, 7, 10), 0, 3, 5),
)
PAYMENTS = records(
    "payment_id customer_id payment_date amount payment_status late_fee",
    (1, 1, AS_OF, 100, "Success", 0),
    (2, 1, AS_OF, 100, "Failed", 5),
    (3, 1, AS_OF, 100, "Success", 0),
    (4, 2, AS_OF, 60, "Success", 0),
    (5, 2, AS_OF, 60, "Pending", 3),
    (6, 2, AS_OF, 60, "Refunded", 0),
)
TOTAL_COLUMNS = (
    "active_subscriptions",
    "total_spent",
    "total_support_tickets",
    "failed_payments_count",
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    source_dir = write_dataset(
        tmp_path_factory.mktemp("source"),
        customers=CUSTOMERS,
        subscriptions=SUBSCRIPTIONS,
        usage_metrics=USAGE,
        payments=PAYMENTS,
    )
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    rebuild_warehouse(spark, source_dir, warehouse_dir, AS_OF)
    return warehouse_dir


def test_stored_total_charges_exclude_whole_years(spark, warehouse):
    stored_totals = to_sorted_tuples(
        Dataset(spark, warehouse).subscriptions, "subscription_id", "total_charges"
    )
    assert stored_totals == [(1, 400), (2, 150), (3, 180), (4, 640), (5, 90)]
    elapsed_df = queries.total_charges_elapsed(spark, warehouse)
    assert to_sorted_tuples(
        elapsed_df, "subscription_id", "whole_months", "elapsed_total"
    ) == [
        (1, 16, 1600),
        (2, 3, 150),
        (3, 15, 900),
        (4, 8, 640),
        (5, 12, 1080),
    ]


def test_lifetime_value(spark, warehouse):
    columns = ("customer_id", "total_revenue", "current_status", "customer_tenure_days")
    assert to_sorted_tuples(queries.customer_ltv(spark, warehouse), *columns) == [
        (1, 550, "Churned", 445),
        (2, 180, "Active", 473),
        (3, None, "Active", 29),
        (4, 640, "Churned", 244),
        (5, 90, "Active", 366),
    ]


def test_churn_analysis_is_registered_as_sql_view(spark, warehouse):
    queries.churn_analysis(spark, warehouse)
    assert to_sorted_tuples(spark.sql("TABLE churn_analysis")) == [
        (None, 1, 1, 100, 640, 244),
        ("Basic", 1, 0, 0, None, 29),
        ("Premium", 1, 1, 100, 550, 445),
        ("Standard", 2, 0, 0, 135, 420),
    ]


def test_join_fanout_inflates_totals_and_escalates_two_risk_labels(spark, warehouse):
    columns = ("customer_id", *TOTAL_COLUMNS, "risk_category")
    unaffected_rows = [
        (3, 0, 0, 0, 0, "Low Risk"),
        (4, 1, 640, 3, 0, "Medium Risk"),
        (5, 1, 90, 0, 0, "Low Risk"),
    ]
    assert to_sorted_tuples(queries.risk_features(spark, warehouse), *columns) == [
        (1, 6, 3300, 6, 4, "Medium Risk"),
        (2, 3, 540, 3, 0, "High Risk"),
        *unaffected_rows,
    ]
    assert to_sorted_tuples(
        queries.risk_features_corrected(spark, warehouse), *columns
    ) == [
        (1, 1, 550, 1, 1, "Low Risk"),
        (2, 1, 180, 1, 0, "Medium Risk"),
        *unaffected_rows,
    ]


def test_subscriber_view_preserves_nulls(spark, warehouse):
    columns = (
        "customer_id",
        "avg_call_minutes",
        "avg_late_fees",
        "has_paperless_billing",
    )
    assert to_sorted_tuples(
        queries.risk_features_subscribers(spark, warehouse), *columns
    ) == [
        (1, 151, Decimal("1.67"), True),
        (2, 50, 1, False),
        (4, 0, None, None),
        (5, None, None, True),
    ]


def test_as_of_date_shifts_lookback_window(spark, warehouse):
    features_df = queries.risk_features_corrected(
        spark, warehouse, as_of=date(2024, 6, 29)
    )
    columns = (
        "customer_id",
        "account_age_days",
        "total_support_tickets",
        "avg_satisfaction",
    )
    assert to_sorted_tuples(features_df, *columns)[0] == (1, 515, 6, 6.0)


def test_fanout_features_match_join_then_aggregate(spark, awkward):
    tables = Dataset(spark, awkward).records
    recent_usage_df = tables.usage.filter(col("record_date") >= date(2024, 3, 30))
    joined_df = tables.customers
    for child_df in (tables.subscriptions, recent_usage_df, tables.payments):
        joined_df = joined_df.join(child_df, "customer_id", "left")
    expected_df = joined_df.groupBy("customer_id").agg(
        count_if("is_active"),
        F.sum("total_charges").cast("decimal(38,2)"),
        F.sum("support_tickets"),
        count_if(col("payment_status") == "Failed"),
    )
    assert_same_rows(
        risk.build_fanout_features(tables, AS_OF).select("customer_id", *TOTAL_COLUMNS),
        expected_df.toDF("customer_id", *TOTAL_COLUMNS).fillna(0),
    )
