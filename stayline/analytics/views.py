"""Temporary views that let analysts query the reports with Spark SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.analytics import risk, value
from stayline.schema import STORED_TABLES
from stayline.sources.dataset import Dataset, CustomerRecords

LIFETIME_VALUE_VIEW = "customer_ltv"
SEGMENT_VIEW = "churn_analysis"
RISK_VIEW = "customer_risk_features"

ACTIVE_REVENUE_BY_RISK_SQL = """
WITH exposure AS (
  SELECT ltv.customer_segment, risk.risk_category,
         count(*) AS active_customers, coalesce(sum(ltv.total_revenue), 0) AS revenue
  FROM customer_ltv ltv JOIN customer_risk_features risk USING (customer_id)
  WHERE ltv.current_status = 'Active'
  GROUP BY ALL
)
SELECT exposure.*, segment.churn_rate_pct AS segment_churn_rate_pct
FROM exposure JOIN churn_analysis segment ON exposure.customer_segment <=> segment.customer_segment
"""

ACCOUNT_OVERVIEW_SQL = """
WITH latest_plans AS (
  SELECT customer_id, max_by(service_id, (start_date, subscription_id)) AS service_id
  FROM subscriptions GROUP BY customer_id
), readings AS (
  SELECT customer_id, max(record_date) AS last_reading_date FROM usage_metrics GROUP BY customer_id
), receipts AS (
  SELECT customer_id, max(payment_date) AS last_payment_date
  FROM payments WHERE payment_status = 'Success' GROUP BY customer_id
)
SELECT customer_id, ltv.customer_name, service_name, last_reading_date, last_payment_date,
       ltv.current_status, risk.risk_category, segment.churn_rate_pct AS segment_churn_rate_pct
FROM customer_ltv ltv
JOIN customer_risk_features risk USING (customer_id)
LEFT JOIN readings USING (customer_id)
LEFT JOIN receipts USING (customer_id)
LEFT JOIN latest_plans USING (customer_id)
LEFT JOIN services USING (service_id)
JOIN churn_analysis segment ON ltv.customer_segment <=> segment.customer_segment
"""


def publish(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def create_views(records: CustomerRecords, as_of: date) -> dict[str, DataFrame]:
    """Create or replace the three report views. They are evaluated lazily, not materialized."""
    ltv_df = value.calculate_lifetime_value(
        records.customers, records.subscriptions, as_of
    )
    definitions = {
        LIFETIME_VALUE_VIEW: ltv_df,
        SEGMENT_VIEW: value.summarize_churn_by_segment(ltv_df),
        RISK_VIEW: risk.build_fanout_features(records, as_of),
    }
    return {name: publish(df, name) for name, df in definitions.items()}


def register_tables_and_views(spark: SparkSession, data_dir: str, as_of: date) -> None:
    """Register a current snapshot of the five tables in `data_dir` and the three report views."""
    tables = Dataset(spark, data_dir).scan_together(STORED_TABLES)
    for spec, df in zip(STORED_TABLES, tables):
        publish(df.select(*spec.columns), spec.name)
    _, *customer_tables = tables
    create_views(CustomerRecords(*customer_tables), as_of)


def sql(spark: SparkSession, data_dir: str, query: str, as_of: date) -> DataFrame:
    """Run a SQL query against the five tables and three views; `SHOW VIEWS` lists their names."""
    register_tables_and_views(spark, data_dir, as_of)
    return spark.sql(query)
