"""Test the reports against hand-calculated results for three synthetic customers."""

import math
from hashlib import md5

import pytest

from stayline.schema import OFFERS
from tests.support import assert_matches_csv

# Customer 1 churns in May and resubscribes, 2 has an August churn date, and 3 has no subscription.
TABLES = {
    "services": """service_id, service_name, service_type, contract_length_months
        1, Fibre, Internet, 1
        2, Landline, Phone, 12""",
    "customers": """customer_id, customer_name, email, phone, age, signup_date, customer_segment
        1, One, one@example.com, 000, 34, 2024-03-31, Basic
        2, Two, " ONE@example.com", (555) 01, _, 2024-04-10, Basic
        3, Three, _, 55501, 58, 2024-04-30, _""",
    "subscriptions": (
        "subscription_id, customer_id, service_id, start_date, monthly_charges, total_charges, "
        """churn_date, churn_reason
        1, 1, 1, 2024-03-31, 10, 20, 2024-05-10, " Too  dear"
        2, 1, 1, 2024-06-05, 30, _, _, ignored
        3, 2, 2, 2024-04-10, 20, 60, 2024-08-10, _
        4, 2, 9, 2024-05-20, 5, 20, 2024-06-19, too dear"""
    ),
    "payments": """payment_id, customer_id, payment_date, amount, payment_status
        1, 1, 2024-03-30, 10, Success
        2, 1, 2024-05-11, 10, Failed
        3, 1, 2024-06-05, 30, Failed
        4, 2, 2024-04-10, 20, Failed
        5, 2, 2024-05-01, 20, Success
        6, 2, 2024-05-01, 20, Success
        7, 2, 2024-08-11, 20, _
        8, 3, 2024-06-01, 1, Refunded""",
    "usage_metrics": (
        "metric_id, customer_id, record_date, data_usage_gb, support_tickets, "
        """satisfaction_score
        1, 2, 2024-03-15, 10, 0, 9
        2, 2, 2024-04-15, 30, 1, 7
        3, 2, 2024-06-15, 9.99, 2, 1
        4, 1, 2024-05-10, 1, 0, 6
        5, 3, 2024-06-01, _, 0, 8"""
    ),
    "subscription_changes": """change_id, subscription_id, changed_at, service_id, monthly_charges
        1, 2, 2024-06-10, 1, 30
        3, 2, 2024-06-20, 2, 25
        2, 2, 2024-06-20, 1, 99
        4, 77, 2024-06-20, 1, 1""",
}


def test_call_list_ranks_by_risk_before_monthly_charges(given):
    run_query = given(
        customers="""customer_id, customer_name, email
            1, One, a@example.com
            2, Two, _
            3, Three, _""",
        subscriptions="customer_id, monthly_charges \n 1, 90 \n 1, 5 \n 2, 10 \n 3, 99",
        usage_metrics="""customer_id, record_date, satisfaction_score, support_tickets
            1, 2024-06-01, 4, 2
            2, 2024-06-01, 4, 3
            3, 2024-06-01, 7, 9""",
    )
    expected = """call_rank, risk_category, monthly_charges, contact
        1, High Risk, 10, _
        2, Medium Risk, 95, One <a@example.com>"""
    assert_matches_csv(run_query("retention_call_list"), expected)
    assignments = (
        run_query("retention_offer_assignment").orderBy("customer_id").collect()
    )
    expected_draws = [
        int(md5(b"42:offer:%d" % n).hexdigest()[:13], 16) / 2**52 for n in (1, 2)
    ]
    assert [(row.draw, row.offer) for row in assignments] == [
        (d, OFFERS[int(3 * d)]) for d in expected_draws
    ]


def test_intake_values_are_converted_in_batch_and_streaming_loads(given):
    run_query = given(
        customers="customer_id \n 1",
        usage_metrics="metric_id, customer_id, record_date \n 50, 1, 2024-06-01",
        usage_intake="""intake_id, customer_id, record_date, call_minutes, satisfaction_score
            1, 1, 2024-06-01 09:00, 1, 4
            2, 1, 2024-06-07 23:59, 1, 11
            3, 1, 2024-06-07 10:00, 2.5, 8
            3, 1, 2024-06-07 10:00, 2.5, 8""",
        payment_intake="""intake_id, customer_id, payment_date, amount
            1, 1, 2024-06-01, -10.005
            2, 9, 2024-06-01, 1""",
        subscription_intake="intake_id, start_date, monthly_charges \n 1, 2023-03-15, 9.995",
    )
    expected = """intake_id, outcome, metric_id, call_minutes, app_logins
        1, skipped, _, _, _
        2, rejected, _, _, _
        3, inserted, 51, 2, 0"""
    assert_matches_csv(run_query("usage_load"), expected)
    assert_matches_csv(
        run_query("payment_load"), "outcome, amount \n inserted, -10.01 \n rejected, _"
    )
    assert_matches_csv(
        run_query("subscription_load"), "monthly_charges, total_charges \n 10, 30"
    )
    expected = """window_start, readings, avg_satisfaction, unhappy_readings
        2024-05-31, 1, 4, 1
        2024-06-01, 3, 6, 1
        2024-06-02, 2, 8, 0"""
    windows_df = run_query("stream_usage_windows")
    assert_matches_csv(
        windows_df.filter("window_start BETWEEN '2024-05-31' AND '2024-06-02'"),
        expected,
    )
