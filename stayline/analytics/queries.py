"""Report entry points, each of which queries the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.analytics import (
    billing,
    changes,
    churn,
    coverage,
    households,
    monitoring,
    offers,
    outlook,
    payments,
    retention,
    risk,
    sketches,
    trends,
    usage,
    value,
    views,
)
from stayline.functions.dates import DEFAULT_AS_OF, recent_month_ends
from stayline.functions.draws import DEFAULT_SEED
from stayline.sources.dataset import Dataset


def customer_ltv(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return revenue, status and tenure per customer and publish the `customer_ltv` view."""
    dataset = Dataset(spark, data_dir)
    ltv_df = value.calculate_lifetime_value(
        dataset.customers, dataset.subscriptions, as_of
    )
    return views.publish(ltv_df, views.LIFETIME_VALUE_VIEW)


def churn_analysis(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return churn rate, mean value and mean tenure per segment and publish `churn_analysis`."""
    segment_churn_df = value.summarize_churn_by_segment(
        customer_ltv(spark, data_dir, as_of)
    )
    return views.publish(segment_churn_df, views.SEGMENT_VIEW)


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers into revenue deciles to show where revenue and churn are concentrated."""
    dataset = Dataset(spark, data_dir)
    return value.revenue_deciles(dataset.customers, dataset.subscriptions)


def expected_future_revenue(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    months_ahead: int = 12,
) -> DataFrame:
    """Forecast each customer's churn-adjusted revenue from active contracts over `months_ahead`."""
    dataset = Dataset(spark, data_dir)
    return outlook.forecast_revenue(
        dataset.customers, dataset.subscriptions, as_of, months_ahead
    )


def risk_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    exact_counts: bool = False,
) -> DataFrame:
    """Build the legacy risk view, with join fan-out, and publish it as `customer_risk_features`.

    Counts that overflow bigint are null, unless `exact_counts` is set to return wide decimals.
    """
    features_df = risk.build_fanout_features(
        Dataset(spark, data_dir).records, as_of, exact_counts
    )
    return views.publish(features_df, views.RISK_VIEW)


def risk_features_corrected(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's features and risk label without join fan-out, for use by models."""
    return risk.build_features(Dataset(spark, data_dir).records, as_of)


def risk_features_subscribers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    exact_counts: bool = False,
) -> DataFrame:
    """Return the risk view for subscribers only, with rounded means and nulls left unfilled.

    Counts that overflow bigint are null, unless `exact_counts` is set to return wide decimals.
    """
    return risk.build_subscriber_features(
        Dataset(spark, data_dir).records, as_of, exact_counts
    )


def risk_features_preview(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the risk view's first five customers and total row count, as a build smoke test."""
    return risk.preview_features(Dataset(spark, data_dir).records, as_of)


def fanout_label_impact(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how many customers join fan-out mislabels and how much it overstates spending."""
    return risk.summarize_fanout_impact(Dataset(spark, data_dir).records, as_of)


def churn_distribution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare churned and retained subscribers by count, spending and satisfaction."""
    return risk.compare_churned_and_retained(
        risk_features_subscribers(spark, data_dir, as_of)
    )


def views_revenue_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Query the three SQL views for active customers' revenue by segment and risk label."""
    views.create_views(Dataset(spark, data_dir).records, as_of)
    return spark.sql(views.ACTIVE_REVENUE_BY_RISK_SQL)


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize churn, lost charges and actual versus list price for each plan."""
    dataset = Dataset(spark, data_dir)
    return churn.summarize_by_plan(dataset.services, dataset.subscriptions)


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plan migrations in the change log and their effect on monthly charges."""
    dataset = Dataset(spark, data_dir)
    return changes.summarize_plan_migrations(dataset.subscriptions, dataset.changes)


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank churn reasons and report the monthly charges lost to each."""
    return churn.summarize_by_reason(Dataset(spark, data_dir).subscriptions)


def churn_by_factor(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return churn rate and lift by satisfaction, tickets, failed payments, age, gender and billing."""
    return churn.summarize_by_factor(
        risk.build_risk_profiles(Dataset(spark, data_dir).records, as_of)
    )


def satisfaction_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare satisfaction, tickets and data usage before churn with those of retained customers."""
    dataset = Dataset(spark, data_dir)
    return churn.summarize_usage_before_churn(
        dataset.customers, dataset.subscriptions, dataset.usage
    )


def monthly_churn_trend(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return opening, started, churned and closing contract counts and churn rate per month."""
    return trends.calculate_contract_movements(
        Dataset(spark, data_dir).subscriptions, as_of
    )


def recurring_revenue_movements(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Split monthly recurring revenue (MRR) changes into gained, expansion, contraction and lost."""
    return trends.calculate_revenue_movements(
        Dataset(spark, data_dir).subscriptions, as_of
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the retention rate of each monthly sign-up cohort in each subsequent month."""
    dataset = Dataset(spark, data_dir)
    return trends.calculate_cohort_retention(
        dataset.customers, dataset.subscriptions, as_of
    )


def survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate contract survival per segment, treating active contracts as right-censored."""
    dataset = Dataset(spark, data_dir)
    return trends.survival_curve(dataset.customers, dataset.subscriptions, as_of)


def total_charges_elapsed(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each contract's charges for all elapsed months and the amount the billing rule omits."""
    return billing.calculate_unbilled_charges(
        Dataset(spark, data_dir).subscriptions, as_of
    )


def billing_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile billed and paid amounts per customer and month, with a running balance."""
    dataset = Dataset(spark, data_dir)
    return billing.reconcile_payments(dataset.subscriptions, dataset.payments, as_of)


def arrears_aging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the outstanding balance of each customer in arrears, by age of the unpaid bills."""
    dataset = Dataset(spark, data_dir)
    return billing.calculate_receivables_aging(
        dataset.subscriptions, dataset.payments, as_of
    )


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and amount of payments per status."""
    return payments.summarize_by_status(Dataset(spark, data_dir).payments)


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate charges: payments with the same customer, amount and date."""
    return payments.find_duplicate_charges(Dataset(spark, data_dir).payments)


def failed_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed payments, an early indicator of involuntary churn."""
    return payments.find_failure_streaks(Dataset(spark, data_dir).payments)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed payment with its successful retry, if any, and the time to recovery."""
    return payments.find_failure_recoveries(Dataset(spark, data_dir).payments)


def customer_service_spells(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's continuous service periods, showing full churn and reactivation."""
    return coverage.build_service_spells(Dataset(spark, data_dir).subscriptions, as_of)


def win_back_rates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize win-backs and time to reactivation for fully churned customers, by churn month."""
    return coverage.summarize_win_backs(
        customer_service_spells(spark, data_dir, as_of), as_of
    )


def payments_outside_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments dated when the customer had no active contract, such as after cancellation."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_uncovered_payments(dataset.subscriptions, dataset.payments)


def usage_coverage_gaps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize each customer's contract months with no reading, which degrade the risk features."""
    dataset = Dataset(spark, data_dir)
    return usage.find_coverage_gaps(
        dataset.customers, dataset.subscriptions, dataset.services, dataset.usage, as_of
    )


def usage_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a customer's data usage fell below half of their recent baseline."""
    return usage.detect_usage_drops(Dataset(spark, data_dir).usage)


def usage_sample(
    spark: SparkSession, data_dir: str, share: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample readings deterministically, to test how robust features are to missing data."""
    return usage.sample_readings(Dataset(spark, data_dir).usage, share, seed)


def retention_call_list(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 20 customers to contact per state, ranked by risk and monthly charges."""
    return retention.build_call_list(Dataset(spark, data_dir).records, as_of)


def retention_offer_assignment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign at-risk subscribers uniformly to a discount, a service call or a control group."""
    profiles_df = risk.build_risk_profiles(Dataset(spark, data_dir).records, as_of)
    return retention.assign_offers(profiles_df, seed)


def retention_offer_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare churn, revenue and cost in the 90 days after each offer with the control group."""
    dataset = Dataset(spark, data_dir)
    return offers.summarize_offer_outcomes(
        dataset.customers, dataset.subscriptions, dataset.offers, as_of
    )


def contract_renewals_due(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find active contracts whose term ends within three months, with the customer's risk label."""
    dataset = Dataset(spark, data_dir)
    return retention.find_renewals_due(dataset.records, dataset.services, as_of)


def risk_escalations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find subscribers whose risk label worsened in the last full month, with their metrics."""
    return monitoring.find_risk_escalations(
        Dataset(spark, data_dir).records, *recent_month_ends(as_of, 2)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts by shared phone or email to identify households and repeat sign-ups."""
    dataset = Dataset(spark, data_dir)
    return households.link_accounts(dataset.customers, dataset.subscriptions)


def approx_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing three-month and cumulative distinct payer counts."""
    return sketches.estimate_distinct_payers(Dataset(spark, data_dir).payments)


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of data usage per segment and month."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_usage_quantiles(dataset.customers, dataset.usage)


def approx_heavy_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts, such as resellers, that make a large share of all payments."""
    return sketches.estimate_heavy_payers(Dataset(spark, data_dir).payments)
