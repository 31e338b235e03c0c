"""Entry points for the jobs that write tables, each run on a directory of tables and feeds.

`data_dir` is read-only. Results are written to the warehouse in `output_dir`, which defaults to a
new directory under the session's shared directory. Returned DataFrames are read back from there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayline import schema
from stayline.analytics import (
    billing,
    changes,
    offers,
    payments,
    risk,
    statements,
    usage,
    views,
)
from stayline.functions.dates import DEFAULT_AS_OF, month_end, recent_month_ends
from stayline.functions.draws import DEFAULT_SEED
from stayline.operators.rows import union_all
from stayline.operators.sizes import repartition_if_small
from stayline.plans import backfill, campaign, loads, nightly, rebuild, updates
from stayline.plans.warehouse import Warehouse
from stayline.schema import TableSpec
from stayline.sources.csv_files import export_csv, publish_csv, read_csv
from stayline.sources.lookups import TableLookups


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and rewrite the five tables, replace the views, and report counts and totals."""
    warehouse_dir = Warehouse.over(spark, data_dir, output_dir).folder
    return rebuild.rebuild_warehouse(spark, data_dir, warehouse_dir, as_of)


def intake_load_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all four feeds in one restartable run, and return a row count reconciliation report."""
    warehouse_dir = Warehouse.over(spark, data_dir, output_dir).folder
    return loads.build_load_report(
        loads.load_feeds(spark, data_dir, warehouse_dir, as_of, strict=strict)
    )


def nightly_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly load, merge and billing atomically; return old and new status and risk."""
    warehouse_dir = Warehouse.over(spark, data_dir, output_dir).folder
    return nightly.run_nightly(spark, data_dir, warehouse_dir, as_of)


def customer_load(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load sign-up forms, skipping duplicate emails; return each form's outcome."""
    output_cols = (
        "customer_name",
        "email",
        "age",
        "signup_date",
        "country",
        "created_at",
    )
    return _load_feed_outcomes(
        Warehouse.over(spark, data_dir, output_dir),
        schema.CUSTOMER_INTAKE,
        as_of,
        output_cols,
    )


def subscription_load(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load new contracts and derive their total charges; return each contract's outcome."""
    output_cols = (
        "customer_id",
        "service_id",
        "start_date",
        "monthly_charges",
        "total_charges",
    )
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    return _load_feed_outcomes(
        warehouse, schema.SUBSCRIPTION_INTAKE, as_of, output_cols
    )


def usage_load(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load meter readings, one per customer and day; return each reading's outcome."""
    output_cols = tuple(schema.USAGE_METRICS.columns[1:])
    return _load_feed_outcomes(
        Warehouse.over(spark, data_dir, output_dir),
        schema.USAGE_INTAKE,
        as_of,
        output_cols,
    )


def payment_load(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load payment attempts, rounded to cents; return each attempt's outcome."""
    output_cols = tuple(schema.PAYMENTS.columns[1:])
    return _load_feed_outcomes(
        Warehouse.over(spark, data_dir, output_dir),
        schema.PAYMENT_INTAKE,
        as_of,
        output_cols,
    )


def total_charges_update(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute each contract's total charges with the billing rule, which excludes whole years."""
    updated = updates.update_total_charges(
        Warehouse.over(spark, data_dir, output_dir), as_of
    )
    billed_months = billing.billed_months(as_of).alias("billed_months")
    return updated.select(
        "subscription_id", "monthly_charges", billed_months, "total_charges"
    )


def subscription_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log to update each contract to its latest plan, price and churn state."""
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    return updates.merge_changes(warehouse, warehouse.changes).select(
        "subscription_id",
        "customer_id",
        "start_date",
        *changes.UPDATABLE_COLUMNS,
        "last_change_id",
    )


def subscription_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each contract with its validity period (SCD Type 2).

    Initial versions come from `data_dir`, since the change log may already have been merged into
    the warehouse table.
    """
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    history = changes.build_contract_history(
        warehouse.origin.subscriptions, warehouse.origin.changes
    )
    return warehouse.store("subscription_history", history)


def ltv_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh stored lifetime values, recomputing only customers with changes."""
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    return updates.refresh_lifetime_values(warehouse, warehouse.changes, as_of)


def billing_schedule(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every contract's monthly bills, from its start date until churn or `as_of`."""
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    bills = billing.generate_monthly_bills(warehouse.subscriptions, as_of)
    return warehouse.store("billing_schedule", bills)


def usage_calendar(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each customer's expected meter reading dates for the past year."""
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    calendar = usage.build_reading_calendar(
        warehouse.customers, warehouse.subscriptions, warehouse.services, as_of
    )
    return warehouse.store("usage_calendar", calendar)


def risk_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export customers, churn and spending by segment and risk label as CSV, with subtotals.

    The `risk_report` directory holds only the latest report, under a fixed file name.
    """
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    report = risk.build_segment_report(
        risk.build_risk_profiles(warehouse.records, as_of)
    )
    path = publish_csv(report, f"{warehouse.folder}/risk_report/risk_report.csv")
    return read_csv(spark, path, report.schema)


def customer_csv_transfer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the customers as CSV and atomically import the files as a new table."""
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    customers = repartition_if_small(warehouse.customers)
    export_path = export_csv(customers, f"{warehouse.folder}/customers_csv")
    return warehouse.store(
        "imported_customers", read_csv(spark, export_path, schema.CUSTOMERS.ddl)
    )


def table_layout_lookups(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Import the growing tables into the warehouse, and run five common lookups against them."""
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    warehouse.adopt_all(schema.GROWING_TABLES)
    lookups = TableLookups(warehouse)
    month_range = (as_of.replace(day=1), month_end(as_of))
    results = {
        "premium_customers": lookups.customers_in_segment("Premium"),
        "inactive_subscriptions": lookups.subscriptions_by_activity(False),
        f"{as_of:%B}_churn".lower(): lookups.churned_between(*month_range),
        "recent_usage": lookups.usage_since(risk.recent_usage_start(as_of)),
        "top_payer_payments": lookups.payments_of(
            payments.find_top_payer(warehouse.payments)
        ),
    }
    return union_all(
        df.select(lit(name).alias("lookup"), df[0].alias("row_id"), "customer_id")
        for name, df in results.items()
    )


def monthly_account_statements(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write every customer's statement of bills, payments and readings for one month.

    `month` is any date in that month and defaults to `as_of`. Other months are left unchanged.
    """
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    month = month or as_of
    warehouse.adopt_all(schema.GROWING_TABLES)
    statement_lines = statements.build_statements(warehouse.records, month, as_of)
    return warehouse.store(f"statements/{month:%Y-%m}", statement_lines)


def warehouse_sql_session(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the five tables, and run the account overview SQL query in a new session."""
    warehouse = Warehouse.over(spark, data_dir, output_dir)
    warehouse.adopt_all(schema.STORED_TABLES)
    return views.sql(
        spark.newSession(), warehouse.folder, views.ACCOUNT_OVERVIEW_SQL, as_of
    )


def retention_campaign_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    budget_share: float = offers.BUDGET_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Plan a campaign: allocate the budget to the highest-gain offers, with a control group."""
    warehouse_dir = Warehouse.over(spark, data_dir, output_dir).folder
    return campaign.run_campaign(
        spark, data_dir, warehouse_dir, as_of, budget_share, seed
    )


def _load_feed_outcomes(
    warehouse: Warehouse, feed: TableSpec, as_of: date, output_cols: tuple[str, ...]
) -> DataFrame:
    feed_dir = warehouse.origin.folder
    [load] = loads.load_feeds(
        warehouse.spark, feed_dir, warehouse.folder, as_of, [feed]
    )
    return load.outcomes().select(feed.key, "outcome", feed.target.key, *output_cols)
