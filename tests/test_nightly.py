"""Test the nightly run and the warehouse state visible to readers. All customers are synthetic."""

from datetime import date

import pytest

from stayline import schema
from stayline.analytics.statements import customer_statement
from stayline.analytics.views import sql
from stayline.plans.warehouse import Warehouse
from tests.support import assert_matches_csv, to_sorted_tuples

AS_OF = date(2024, 6, 30)
STORED_CSV = {
    "customers": "customer_id, customer_name, signup_date \n 1, One, 2024-01-01",
    "subscriptions": """subscription_id, customer_id, start_date, monthly_charges, total_charges
        1, 1, 2024-01-01, 10, 7""",
    "payments": """payment_id, customer_id, payment_date, amount, payment_status
        1, 1, 2024-05-01, 10, Failed""",
}
NIGHTLY_FEEDS_CSV = {
    "customer_intake": "intake_id, customer_name, signup_date \n 1, Two, 2024-06-29",
    "subscription_intake": """intake_id, customer_id, start_date, monthly_charges
        1, 1, 2024-06-01, 5""",
    "payment_intake": """intake_id, customer_id, payment_date, amount, payment_status
        1, 1, 2024-06-01, 10, Failed
        2, 1, _, 10, Failed""",
    # The second change references a subscription inserted by this run, so it is rejected.
    "subscription_changes": """change_id, subscription_id, changed_at, monthly_charges, churn_date
        1, 1, 2024-06-02, 20, 2024-04-01
        2, 2, 2024-06-02, 99, _""",
}
TOTALS_SQL = """
SELECT (SELECT count(*) FROM customers), (SELECT count(*) FROM payments), sum(total_revenue)
FROM customer_ltv
"""


@pytest.fixture
def seen(spark, tmp_path):
    """Return a function that reads customer count, payment count and revenue in a new session."""
    return lambda: tuple(sql(spark.newSession(), tmp_path, TOTALS_SQL, AS_OF).first())


def test_nightly_run_is_atomic_and_idempotent(
    spark, given, seen, tmp_path, stopped_before
):
    run = given(**STORED_CSV, **NIGHTLY_FEEDS_CSV)
    for commit_pattern in ("*/payments/*append*", "*/published/*"):
        with stopped_before(commit_pattern):
            run("nightly_warehouse_run", output_dir=str(tmp_path))
        assert seen() == (1, 1, 7)
    expected = """customer_id, total_revenue, current_status, risk_category, previous_category
        1, 65, Churned, Medium Risk, Low Risk
        2, _, Active, Low Risk, _"""
    for _ in range(2):
        assert_matches_csv(
            run("nightly_warehouse_run", output_dir=str(tmp_path)), expected
        )
        assert seen() == (2, 2, 65)
    assert spark.table("customer_risk_features").count() == 2
    for spec in (schema.PAYMENT_INTAKE, schema.SUBSCRIPTION_CHANGES):
        assert to_sorted_tuples(
            Warehouse(spark, tmp_path).quarantine(spec).read(), spec.key
        ) == [(2,)]

    assert sql(spark.newSession(), tmp_path, "SHOW VIEWS", AS_OF).count() == 8
    statement_df = customer_statement(spark, tmp_path, 1, date(2024, 4, 15), AS_OF)
    assert_matches_csv(
        statement_df, "kind, line_date, month_balance \n bill, 2024-04-01, 20"
    )


def test_interrupted_run_restarts_after_another_job_writes(
    spark, given, seen, tmp_path, stopped_before
):
    run = given(**STORED_CSV, **NIGHTLY_FEEDS_CSV)
    with stopped_before("*/published/*"):
        run("nightly_warehouse_run", output_dir=str(tmp_path))
    run_other_job = given(
        payment_intake="intake_id, payment_date, amount \n 9, 2024-06-02, 99"
    )
    run_other_job("payment_load", output_dir=str(tmp_path))
    run("nightly_warehouse_run", output_dir=str(tmp_path))
    assert seen() == (2, 3, 65)
    payments_df = Warehouse(spark, tmp_path).payments
    assert_matches_csv(payments_df, "payment_id, amount \n 1, 10 \n 2, 99 \n 3, 10")
