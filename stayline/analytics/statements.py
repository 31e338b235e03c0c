"""Monthly account statements with line items for bills, payments and usage readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stayline.analytics.billing import billing_end_date
from stayline.functions.dates import month_end, month_number, add_months_iteratively
from stayline.functions.numbers import from_hundredths, to_hundredths
from stayline.operators.ordered import RunningTotal, with_window_columns
from stayline.operators.orphans import with_orphan_flag
from stayline.operators.rows import union_all
from stayline.schema import SUCCESS
from stayline.sources.dataset import Dataset, CustomerRecords
from stayline.sources.layout import filter_date_range, filter_equal_to
from stayline.sources.scratch import materialize

BILL = "bill"
PAYMENT = "payment"
READING = "reading"


def build_statements(records: CustomerRecords, month: date, as_of: date) -> DataFrame:
    """Build numbered statement lines for all known customers for the month containing `month`.

    `month_balance` is the month's running total of bills minus successful payments, excluding
    late fees.
    """
    first_day = month.replace(day=1)
    last_day = month_end(month)
    months_since_start = month_number(lit(first_day)) - month_number("start_date")
    bills_df = (
        records.subscriptions.filter(col("start_date") <= last_day)
        .withColumn(
            "billing_date",
            add_months_iteratively(col("start_date"), months_since_start),
        )
        .filter(col("billing_date") <= billing_end_date(as_of))
        .withColumnRenamed("monthly_charges", "amount")
        .select(
            *_statement_line_columns(BILL, "subscription_id", "billing_date"), "amount"
        )
    )
    payments_df = filter_date_range(
        records.payments, "payment_date", first_day, last_day
    ).select(
        *_statement_line_columns(PAYMENT, "payment_id", "payment_date"),
        "amount",
        "payment_status"
    )
    readings_df = filter_date_range(
        records.usage, "record_date", first_day, last_day
    ).select(
        *_statement_line_columns(READING, "metric_id", "record_date"), "data_usage_gb"
    )
    lines_df = union_all([bills_df, payments_df, readings_df]).dropna(
        subset="customer_id"
    )
    customer_ids_df = records.customers.select("customer_id")
    flagged_df = with_orphan_flag(lines_df, customer_ids_df, "unknown", "source_id")
    sign = when(col("kind") == BILL, 1).when(col("payment_status") == SUCCESS, -1)
    numbered_df = with_window_columns(
        materialize(flagged_df.filter(~col("unknown")), "statement-lines"),
        ["customer_id"],
        ["line_date", "kind", "source_id"],
        line_number=RunningTotal(lit(1)),
        owed=RunningTotal(sign * to_hundredths("amount")),
    )
    return numbered_df.select(
        "kind",
        "source_id",
        "customer_id",
        "line_number",
        "line_date",
        "amount",
        "payment_status",
        "data_usage_gb",
        from_hundredths(col("owed")).alias("month_balance"),
    )


def customer_statement(
    spark: SparkSession, data_dir: str, customer_id: int, month: date, as_of: date
) -> DataFrame:
    """Return one customer's ordered statement lines for the month containing `month`."""
    records = Dataset(spark, data_dir).records
    filtered_dfs = (filter_equal_to(df, "customer_id", customer_id) for df in records)
    return build_statements(CustomerRecords(*filtered_dfs), month, as_of).orderBy(
        "line_number"
    )


def _statement_line_columns(
    kind: str, id_column: str, date_column: str
) -> list[Column]:
    return [
        lit(kind).alias("kind"),
        col(id_column).alias("source_id"),
        col("customer_id"),
        col(date_column).alias("line_date"),
    ]
