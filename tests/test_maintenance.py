"""Test that rebuilds, merges and incremental refreshes are idempotent and safe to interrupt."""

from datetime import date

from pyspark.sql.functions import col, lit, pmod

from stayline import schema
from stayline.analytics import risk
from stayline.analytics.queries import risk_features
from stayline.functions.dates import recent_month_ends
from stayline.plans import queries, updates
from stayline.plans.rebuild import rebuild_warehouse
from stayline.plans.warehouse import Warehouse
from stayline.sql_text import load_sql
from tests.support import (
    assert_same_rows,
    records,
    run_duckdb_sql,
    to_sorted_tuples,
    write_dataset,
)

AS_OF = date(2024, 6, 30)


def test_rebuild_quarantines_row_with_null_primary_key(spark, tmp_path):
    payments = records(
        "payment_id payment_date amount", (1, AS_OF, 5), (None, AS_OF, 7)
    )
    source_dir = write_dataset(tmp_path / "source", payments=payments)
    assert ("payments", 1, 1, 5) in to_sorted_tuples(
        rebuild_warehouse(spark, source_dir, f"{tmp_path}/built", AS_OF)
    )


def test_update_total_charges_preserves_other_columns(
    spark, awkward, tmp_path, stopped_before
):
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    original_df = warehouse.subscriptions
    updated_df = updates.update_total_charges(warehouse, AS_OF)
    assert_same_rows(
        updated_df.drop("total_charges"), original_df.drop("total_charges")
    )
    with stopped_before("*"):
        updates.update_total_charges(warehouse, date(2025, 1, 1))
    assert_same_rows(warehouse.subscriptions, updated_df)
    assert_same_rows(updates.update_total_charges(warehouse, AS_OF), updated_df)


def test_change_logs_can_be_merged_out_of_order(
    spark, awkward, tmp_path, stopped_before
):
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    is_newer = col("changed_at").cast("date") >= date(2024, 6, 1)
    updates.merge_changes(warehouse, warehouse.changes.filter(is_newer))
    first_merge_df = warehouse.subscriptions
    with stopped_before("*/subscriptions/*"):
        updates.merge_changes(warehouse, warehouse.changes.filter(~is_newer))
    assert_same_rows(warehouse.subscriptions, first_merge_df)
    merged_df = updates.merge_changes(warehouse, warehouse.changes.filter(~is_newer))
    expected = run_duckdb_sql(load_sql("subscription_merge"), awkward)
    assert_same_rows(merged_df.select(*expected.column_names), expected)
    unmatched_df = warehouse.changes.join(
        first_merge_df, "subscription_id", "left_anti"
    ).distinct()
    quarantined_df = warehouse.quarantine(schema.SUBSCRIPTION_CHANGES).read()
    assert (
        to_sorted_tuples(quarantined_df, "change_id")
        == to_sorted_tuples(unmatched_df, "change_id")
        != []
    )


def test_merged_changes_do_not_affect_history_or_reset_subscriptions(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    updates.merge_changes(warehouse, warehouse.changes)
    history_df = queries.subscription_history(spark, awkward, str(tmp_path))
    assert_same_rows(
        history_df, run_duckdb_sql(load_sql("subscription_history"), awkward)
    )
    warehouse.table(schema.SUBSCRIPTIONS).reset(warehouse.origin.subscriptions)
    updates.merge_changes(warehouse, warehouse.changes.filter(lit(False)))
    assert_same_rows(warehouse.subscriptions, warehouse.origin.subscriptions)


def test_ltv_refresh_upserts_only_affected_customers(
    spark, awkward, tmp_path, stopped_before
):
    with stopped_before("*upsert*"):
        queries.ltv_incremental_refresh(spark, awkward, output_dir=str(tmp_path))
    for _ in range(2):
        ltv_df = queries.ltv_incremental_refresh(
            spark, awkward, output_dir=str(tmp_path)
        )
    assert_same_rows(
        ltv_df, run_duckdb_sql(load_sql("ltv_incremental_refresh"), awkward)
    )
    latest_upsert_df = spark.read.parquet(
        str(max(tmp_path.glob("lifetime_values/*/*upsert")))
    )
    assert to_sorted_tuples(latest_upsert_df, "customer_id") == to_sorted_tuples(
        ltv_df.filter("refreshed"), "customer_id"
    )


def test_ltv_refresh_detects_changes_to_customers_table(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    all_customers_df = warehouse.origin.customers
    customers_table = warehouse.table(schema.CUSTOMERS)
    for parity in (0, 1):
        customers_table.append(
            all_customers_df.filter(pmod("customer_id", 2) == parity)
        )
        ltv_df = updates.refresh_lifetime_values(warehouse, warehouse.changes, AS_OF)
    assert_same_rows(
        ltv_df, run_duckdb_sql(load_sql("ltv_incremental_refresh"), awkward)
    )


def test_ltv_refresh_detects_input_files_overwritten_in_place(spark, tmp_path):
    for revenue, customer_ids in ((100, [1]), (999, [1, 2])):
        data_dir = write_dataset(
            tmp_path / "the data",
            customers=records("customer_id", *zip(customer_ids)),
            subscriptions=records(
                "subscription_id customer_id total_charges", (1, 1, revenue)
            ),
        )
        ltv_df = queries.ltv_incremental_refresh(
            spark, data_dir, output_dir=f"{tmp_path}/output"
        )
    assert to_sorted_tuples(ltv_df, "customer_id", "total_revenue") == [
        (1, 999),
        (2, None),
    ]


def test_control_total_includes_count_that_overflows_bigint(
    spark, tmp_path, monkeypatch
):
    # Simulate a reseller with one failed payment and ten billion subscriptions and usage records.
    fanout_factors = [lit(10**10).cast("decimal(19,0)")] * 3
    monkeypatch.setattr(risk, "_join_factors", lambda: fanout_factors)
    source_dir = write_dataset(
        tmp_path / "source",
        customers=records(
            "customer_id customer_name signup_date", (1, "Reseller", AS_OF)
        ),
        payments=records(
            "payment_id customer_id payment_date amount payment_status",
            (1, 1, AS_OF, 5, "Failed"),
        ),
    )
    report = to_sorted_tuples(
        rebuild_warehouse(spark, source_dir, f"{tmp_path}/built", AS_OF)
    )
    assert ("customer_risk_features", 1, 0, 10**20) in report
    for exact_counts, expected_count in ((False, None), (True, 10**20)):
        features_df = risk_features(spark, source_dir, exact_counts=exact_counts)
        assert to_sorted_tuples(
            features_df, "failed_payments_count", "risk_category"
        ) == [(expected_count, "Medium Risk")]
