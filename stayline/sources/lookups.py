"""Common lookups that use partition pruning and data skipping to read few warehouse files."""

from datetime import date

from pyspark.sql import DataFrame

from stayline.schema import CUSTOMERS, PAYMENTS, SUBSCRIPTIONS, USAGE_METRICS, TableSpec
from stayline.sources.dataset import Dataset
from stayline.sources.layout import filter_date_range, filter_equal_to


class TableLookups:
    """Point and range lookups. Plain Parquet tables also work, but may require a full scan."""

    def __init__(self, data: Dataset) -> None:
        self.data = data

    def customers_in_segment(self, segment: str) -> DataFrame:
        return self._equal_to(CUSTOMERS, "customer_segment", segment)

    def subscriptions_of(self, customer_id: int | None) -> DataFrame:
        return self._equal_to(SUBSCRIPTIONS, "customer_id", customer_id)

    def subscriptions_by_activity(self, is_active: bool) -> DataFrame:
        return self._equal_to(SUBSCRIPTIONS, "is_active", is_active)

    def churned_between(self, first: date, last: date) -> DataFrame:
        return self._dated(SUBSCRIPTIONS, "churn_date", first, last)

    def usage_since(self, first: date) -> DataFrame:
        return self._dated(USAGE_METRICS, "record_date", first, None)

    def payments_of(self, customer_id: int | None) -> DataFrame:
        return self._equal_to(PAYMENTS, "customer_id", customer_id)

    def payments_between(self, first: date, last: date) -> DataFrame:
        return self._dated(PAYMENTS, "payment_date", first, last)

    def _equal_to(self, spec: TableSpec, column: str, value: object) -> DataFrame:
        return filter_equal_to(self.data.scan(spec), column, value).select(
            *spec.columns
        )

    def _dated(
        self, spec: TableSpec, column: str, first: date, last: date | None
    ) -> DataFrame:
        return filter_date_range(self.data.scan(spec), column, first, last).select(
            *spec.columns
        )
