"""Test retention offer outcomes and campaign targeting against hand-computed results."""

from datetime import date

import numpy as np
import pytest
from tests.support import assert_matches_csv

# Customers 1-6 are in the experiment; 7 churned before their offer. Customers 11-16 have low
# satisfaction scores. Among customers 11-14, this seed assigns only 12 to the control group.
SEED = 10
TABLES = {
    "customers": "\n".join(["customer_id", *map(str, (*range(1, 8), *range(11, 17)))]),
    "subscriptions": """customer_id, start_date, monthly_charges, churn_date
        1, 2023-12-01, 10, 2024-03-31
        2, 2023-12-01, 10, 2024-01-02
        3, 2023-12-01, 10, 2024-04-01
        4, 2023-12-01, 10, _
        5, 2023-12-01, 10, 2024-02-01
        6, 2023-12-01, 10, _
        7, 2023-12-01, 10, 2024-01-01
        11, 2024-05-01, 100, _
        12, 2024-05-01, 90, _
        13, 2024-05-01, 80, _
        14, 2024-05-01, 2, _
        15, 2024-05-01, 0, _
        16, 2024-05-01, 500, _""",
    "retention_offers": """offer_id, customer_id, offer, offered_at, cost, accepted
        1, 1, control, 2024-01-01 23:59, _, _
        2, 2, control, 2024-01-01, _, _
        3, 3, control, 2024-01-01, _, _
        4, 4, discount, 2024-01-01, 1, true
        4, 4, discount, 2024-01-01, 1, true
        5, 4, control, 2024-01-01, _, _
        6, 5, Discount, 2023-12-15, 99, true
        7, 5, discount, 2024-01-01, 2.01, false
        8, 6, service_call, 2024-04-01, 20, _
        9, 7, discount, 2024-01-01, 99, true
        10, 16, _, 2024-04-02, _, _""",
    "usage_metrics": "\n".join(
        ["customer_id, record_date, satisfaction_score"]
        + [f"{customer_id}, 2024-06-01, 3" for customer_id in range(11, 17)]
    ),
}


def test_outcomes_use_first_offer_and_90_day_window(given):
    expected = """
        offer, customers, churned_customers, revenue, total_cost, save_rate, z_score, net_gain
        control, 3, 2, 40, 0, _, _, _
        discount, 2, 1, 30, 3.01, 0.25, 0.3727, 0.1617
        service_call, 1, 0, 20, 20, 1, 1.1547, -13.3333"""
    assert_matches_csv(given(**TABLES)("retention_offer_outcomes"), expected)


def test_campaign_allocates_budget_by_descending_expected_gain(spark, given, tmp_path):
    run = given(**TABLES)
    run("retention_campaign_run", output_dir=str(tmp_path), as_of=date(2024, 3, 1))
    expected = """customer_id, best_offer, expected_gain, running_cost, action
        11, service_call, 780.04, 20, service_call
        12, service_call, 700.036, 20, control
        13, service_call, 620.032, 40, none
        14, discount, 2.4908, 41.51, none
        15, discount, -1.51, _, none"""
    assert_matches_csv(
        run("retention_campaign_run", output_dir=str(tmp_path), seed=SEED), expected
    )

    def read_output(run_date, name):
        return spark.read.parquet(f"{tmp_path}/campaigns/{run_date}/{name}/*")

    assert_matches_csv(
        read_output("2024-06-30", "terms"),
        "effect, price \n 0.1667, 1.51 \n 0.6667, 20",
    )
    assert_matches_csv(
        read_output("2024-06-30", "summary"),
        "offer, customers, cost \n service_call, 1, 20",
    )
    no_outcomes_df = (
        read_output("2024-03-01", "list").select("best_offer", "action").distinct()
    )
    assert_matches_csv(no_outcomes_df, "best_offer, action \n _, none")
