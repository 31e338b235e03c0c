"""Test the physical query plans when no table is small enough to broadcast."""

import re

import pytest

from stayline.cli import QUERIES
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

MAX_SHUFFLES = {
    "customer_ltv": 2,
    "churn_analysis": 3,
    "risk_features": 4,
    "risk_features_corrected": 4,
    "risk_features_subscribers": 4,
    "risk_escalations": 4,
    "retention_call_list": 5,
    "arrears_aging": 2,
    "billing_reconciliation": 3,
    "payment_summary": 1,
    "total_charges_elapsed": 0,
    "churn_signal_conflicts": 0,
    "usage_sample": 0,
}


@pytest.mark.parametrize(("name", "most"), MAX_SHUFFLES.items())
def test_plans_stay_within_shuffle_limit_and_avoid_expensive_operators(
    spark, awkward, name, most
):
    plan = get_physical_plan(QUERIES[name](spark, awkward))
    assert plan.count("Exchange hashpartitioning") <= most
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast|SinglePartition", plan)


def test_risk_features_pushes_down_date_filter_and_prunes_columns(spark, awkward):
    plan = get_physical_plan(QUERIES["risk_features"](spark, awkward))
    assert "GreaterThanOrEqual(record_date,2024-03-30)" in plan
    assert not re.search("email|churn_reason|website_visits|payment_date", plan)


def test_retention_call_list_applies_group_limit_before_shuffle(spark, awkward):
    plan = get_physical_plan(QUERIES["retention_call_list"](spark, awkward))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
