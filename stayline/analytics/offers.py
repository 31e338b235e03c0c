"""Retention offer evaluation and budget allocation for the next campaign.

Each customer's first offer was randomly assigned, so first offers form a randomized controlled trial.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    date_add,
    lit,
    min_by,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from stayline.analytics.billing import bill_count_through
from stayline.analytics.snapshots import subscribed_on_snapshot_date
from stayline.analytics.value import with_contract_totals
from stayline.functions.numbers import (
    from_hundredths,
    to_hundredths,
    sum_money,
    zero_if_null,
    rounded_ratio,
)
from stayline.operators.ordered import RunningTotal, with_window_columns
from stayline.operators.skew import salted_join
from stayline.schema import CONTROL_OFFER, MONEY, MONEY_TOTAL, OFFERS
from stayline.sources.scratch import materialize

# Observation window for an offer's outcome. The customer gets no other offer during this time.
OUTCOME_WINDOW_DAYS = 90
# A retained customer is valued at this many months of their charges.
RETAINED_REVENUE_MONTHS = 12
BUDGET_SHARE = 0.1
NO_ACTION = "none"


def get_trial_participants(
    customers: DataFrame, subscriptions: DataFrame, offers: DataFrame, as_of: date
) -> DataFrame:
    """Return customers who were subscribed at their first offer and whose outcome window has closed.

    Rows include that `offer`, its `cost`, `accepted`, its date as `snapshot_date`, and `churned`.
    """
    offer_date = col("snapshot_date")
    details = struct(
        "offer", "cost", "accepted", to_date("offered_at").alias("snapshot_date")
    )
    first_offers = (
        offers.filter(col("offer").isin(*OFFERS))
        .groupBy("customer_id")
        .agg(min_by(details, struct("offered_at", "offer_id")).alias("first"))
        .select("customer_id", "first.*")
        .filter(offer_date <= as_of - timedelta(OUTCOME_WINDOW_DAYS))
    )
    churned = col("first_churn_date") <= date_add(offer_date, OUTCOME_WINDOW_DAYS)
    return (
        with_contract_totals(customers, subscriptions)
        .join(first_offers, "customer_id")
        .filter(subscribed_on_snapshot_date())
        .withColumn("churned", zero_if_null(churned.cast("int")))
    )


def summarize_offer_outcomes(
    customers: DataFrame, subscriptions: DataFrame, offers: DataFrame, as_of: date
) -> DataFrame:
    """Summarize churn, billed revenue and cost per trial group, compared with the control group."""
    participants = get_trial_participants(customers, subscriptions, offers, as_of)
    columns = ("customer_id", "snapshot_date", "offer", "cost", "accepted", "churned")
    participants = materialize(participants.select(*columns), "trial-members")
    offer_date = col("snapshot_date")
    bill_count = bill_count_through(
        date_add(offer_date, OUTCOME_WINDOW_DAYS)
    ) - bill_count_through(offer_date)
    revenue = (
        salted_join(
            subscriptions,
            participants,
            ["customer_id"],
            "inner",
            row_id=["subscription_id"],
        )
        .groupBy("offer")
        .agg(
            from_hundredths(F.sum(to_hundredths("monthly_charges") * bill_count)).alias(
                "revenue"
            )
        )
    )
    group_stats = participants.groupBy("offer").agg(
        count("*").alias("customers"),
        count_if("accepted").alias("accepted_customers"),
        F.sum("churned").alias("churned_customers"),
        sum_money("cost").alias("total_cost"),
    )

    size = col("customers")
    churned = col("churned_customers")
    churn_rate = churned / size
    avg_net_revenue = (col("revenue") - col("total_cost")).cast("double") / size
    pooled_rate = (churned + _control_group_value(churned)) / (
        size + _control_group_value(size)
    )
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / size + 1 / _control_group_value(size))
    )
    uplift_metrics = {
        "save_rate": 1 - try_divide(churn_rate, _control_group_value(churn_rate)),
        "z_score": try_divide(_control_group_value(churn_rate) - churn_rate, std_error),
        "net_gain": avg_net_revenue - _control_group_value(avg_net_revenue),
    }
    is_treated = col("offer") != CONTROL_OFFER
    return group_stats.join(revenue, "offer").select(
        "offer",
        size,
        "accepted_customers",
        churned,
        "revenue",
        "total_cost",
        churn_rate.alias("churn_rate"),
        *(
            when(is_treated, value).alias(name)
            for name, value in uplift_metrics.items()
        ),
    )


def estimate_offer_effects(outcomes: DataFrame) -> DataFrame:
    """Estimate each offer's churn `effect` and per-customer `price`, if a control group exists."""
    size, churned = (
        col(n).cast("decimal(15,0)") for n in ("customers", "churned_customers")
    )
    effect_numerator = _control_group_value(
        churned
    ) * size - churned * _control_group_value(size)
    effects = outcomes.select(
        "offer",
        rounded_ratio(effect_numerator, size * _control_group_value(size), 4)
        .cast("decimal(5,4)")
        .alias("effect"),
        rounded_ratio(col("total_cost"), size, 2).cast(MONEY).alias("price"),
    )
    return effects.filter(col("offer") != CONTROL_OFFER).dropna()


def exclude_customers_with_open_offers(
    customers: DataFrame, offers: DataFrame, as_of: date
) -> DataFrame:
    """Exclude customers with any offer whose outcome window is still open or has not started."""
    open_offers = offers.filter(
        to_date("offered_at") > as_of - timedelta(OUTCOME_WINDOW_DAYS)
    )
    return customers.join(
        open_offers.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def plan_campaign(
    candidates: DataFrame, offer_effects: Sequence[Row], budget_share: float
) -> DataFrame:
    """Assign each candidate their best offer, highest expected gain first, within the budget.

    `candidates` needs `monthly_charges` and `is_control`. The budget is `budget_share` of their
    total monthly charges. Control customers get no offer and cost nothing. `offer_effects` holds
    the rows of `estimate_offer_effects`.
    """
    retained_revenue = (
        col("monthly_charges").cast("decimal(22,2)") * RETAINED_REVENUE_MONTHS
    )
    choices = (
        struct(price - retained_revenue * effect, lit(offer), lit(price))
        for offer, effect, price in offer_effects
    )
    choice_type = f"struct<loss decimal(38,6), best_offer string, price {MONEY}>"
    typed_choices = (choice.cast(choice_type) for choice in (lit(None), *choices))
    scored = candidates.withColumn("best", array_min(array(*typed_choices)))
    scored = materialize(
        scored.select(*candidates.columns, "best.*"), "campaign-candidates"
    )
    budget = (
        Decimal(str(budget_share)) * scored.agg(sum_money("monthly_charges")).first()[0]
    )

    is_profitable = (col("loss") < 0).eqNullSafe(True)
    cost = when(~col("is_control"), to_hundredths("price"))
    ranked = with_window_columns(
        scored.filter(is_profitable),
        [],
        ["loss", "customer_id"],
        spent=RunningTotal(cost),
    )
    running_cost = from_hundredths(col("spent"))
    assigned_offer = when(col("is_control"), CONTROL_OFFER).otherwise(col("best_offer"))
    return ranked.unionByName(
        scored.filter(~is_profitable), allowMissingColumns=True
    ).select(
        "customer_id",
        col("monthly_charges").cast(MONEY_TOTAL),
        "best_offer",
        (-col("loss")).alias("expected_gain"),
        running_cost.alias("running_cost"),
        when(running_cost <= budget, assigned_offer)
        .otherwise(NO_ACTION)
        .alias("action"),
        "price",
    )


def summarize_campaign(campaign: DataFrame) -> DataFrame:
    """Summarize customers, cost and expected gain for each offer assigned by `plan_campaign`."""
    return (
        campaign.filter(col("action") == col("best_offer"))
        .groupBy(col("action").alias("offer"))
        .agg(
            count("*").alias("customers"),
            sum_money("price").alias("cost"),
            F.sum("expected_gain").alias("expected_gain"),
        )
    )


def _control_group_value(value: Column) -> Column:
    """Return the control group's `value`. The unpartitioned window covers at most three rows."""
    return F.max(when(col("offer") == CONTROL_OFFER, value)).over(Window.partitionBy())
