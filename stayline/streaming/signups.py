"""Streaming ingestion of customer sign-ups."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, min_by, struct, when

from stayline.operators.conform import cast_columns, with_defaults
from stayline.operators.skew import salted_join
from stayline.quality.rules import is_valid, validate
from stayline.schema import CUSTOMER_INTAKE, CUSTOMERS
from stayline.session import run_concurrently
from stayline.sources.versions import VersionedTable
from stayline.streaming.job import StreamJob


class SignupStream(StreamJob):
    """Deduplicates sign-ups by email, keeping the lowest intake id regardless of arrival order.

    A late-arriving sign-up can still replace a stored one, so customer ids are assigned by the
    batch load instead.
    """

    name = "signups"
    inputs = (CUSTOMER_INTAKE,)

    @property
    def table(self) -> VersionedTable:
        """The added customers. The upsert key `claim` is the email, or the intake id if missing."""
        attribute_fields = [
            f for f in CUSTOMERS.fields if f.name not in (CUSTOMERS.key, "created_at")
        ]
        ddl = ", ".join(f"{field.name} {field.type}" for field in attribute_fields)
        return self.warehouse.output(
            "added_customers", f"claim string, intake_id bigint, {ddl}", ["claim"]
        )

    def news(self, signups_df: DataFrame) -> DataFrame:
        validated_df = validate(signups_df, CUSTOMER_INTAKE, {})
        email_key = when(is_valid(), concat(lit("email:"), "email"))
        dedup_key = coalesce(
            email_key, concat(lit("form:"), col("intake_id").cast("string"))
        )
        first_record = min_by(struct(*validated_df.columns), "intake_id").alias("first")
        return (
            validated_df.groupBy(dedup_key.alias("claim"))
            .agg(first_record)
            .select("claim", "first.*")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        existing_emails_df = self.warehouse.customers.select("email").distinct()
        new_df = salted_join(
            batch_df.filter(is_valid()),
            existing_emails_df,
            ["email"],
            "left_anti",
            row_id=["claim"],
        )
        new_customers_df = with_defaults(cast_columns(new_df, CUSTOMERS), CUSTOMERS)
        quarantine = self.warehouse.quarantine(CUSTOMER_INTAKE)
        writes = [
            partial(self.table.upsert, new_customers_df, label),
            partial(quarantine.upsert, batch_df.filter(~is_valid()), label),
        ]
        run_concurrently(self.spark, writes)

    def current(self) -> DataFrame:
        return self.table.read().drop("claim")
