"""Plan a retention campaign based on the measured effects of previous campaigns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.analytics import offers, retention, risk
from stayline.plans.warehouse import Warehouse
from stayline.schema import CONTROL_OFFER
from stayline.sources.dataset import Dataset


def run_campaign(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    budget_share: float,
    seed: int,
) -> DataFrame:
    """Write `terms`, `list` and `summary` to `campaigns/<as_of>/`, and return the campaign list.

    A rerun overwrites the campaign for that date only.
    """
    source = Dataset(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    records = source.records
    offer_log = source.offers
    campaign_dir = f"campaigns/{as_of}"
    outcomes = offers.summarize_offer_outcomes(
        records.customers, records.subscriptions, offer_log, as_of
    )
    terms = warehouse.store(
        f"{campaign_dir}/terms", offers.estimate_offer_effects(outcomes)
    ).collect()
    profiles = risk.build_risk_profiles(records, as_of, "monthly_charges")
    at_risk = retention.assign_offers(profiles, seed, "monthly_charges").select(
        "customer_id",
        "monthly_charges",
        (col("offer") == CONTROL_OFFER).alias("is_control"),
    )
    candidates = offers.exclude_customers_with_open_offers(at_risk, offer_log, as_of)
    campaign = warehouse.store(
        f"{campaign_dir}/list", offers.plan_campaign(candidates, terms, budget_share)
    )
    warehouse.store(f"{campaign_dir}/summary", offers.summarize_campaign(campaign))
    return campaign.drop("price")
