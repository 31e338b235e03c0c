"""Data quality reports for the tables and feeds in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline import schema
from stayline.functions.dates import DEFAULT_AS_OF
from stayline.operators.rows import union_all
from stayline.plans.warehouse import Warehouse
from stayline.quality import checks, profile, rules
from stayline.schema import TableSpec
from stayline.sources.dataset import Dataset


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed rows with a null in a column that the target table requires."""
    return _feed_violations(Dataset(spark, data_dir), rules.REQUIRED)


def check_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values that overflow their target column, including NaN and infinities."""
    return _feed_violations(Dataset(spark, data_dir), rules.WIDTH)


def check_ranges_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed rows with a malformed or invalid age, score, signup date or contract period."""
    return _feed_violations(Dataset(spark, data_dir), rules.RANGE)


def check_enum_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categorical values in services and feeds that do not exactly match an enum value."""
    data = Dataset(spark, data_dir)
    specs = _specs_with_rule_kind((schema.SERVICES, *schema.FEEDS), rules.LABEL)
    return union_all(
        checks.find_enum_violations(data.read(spec), spec) for spec in specs
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table, feed and change log rows with an unknown customer, service or subscription."""
    data = Dataset(spark, data_dir)
    children = {
        spec: data.read(spec) for spec in schema.SPECS.values() if spec.foreign_keys
    }
    parents = dict.fromkeys(parent for spec in children for parent in spec.parents)
    return checks.find_foreign_key_violations(
        children, {p.name: data.read(p) for p in parents}
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs within each feed, and duplicate unique keys in the feed or its target.

    The unique keys are email and (customer, date).
    """
    data = Dataset(spark, data_dir)
    violation_dfs = []
    for spec in schema.FEEDS:
        feed_df = data.read(spec)
        violation_dfs.append(checks.find_redelivered_ids(feed_df, spec))
        if spec.target.unique:
            violation_dfs.append(
                checks.find_unique_key_violations(feed_df, spec, data.read(spec.target))
            )
    return union_all(violation_dfs)


def check_primary_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the primary key of each stored table and log; write duplicates to `repeated_ids`."""
    data = Dataset(spark, data_dir)
    tables = {spec: data.read(spec) for spec in (*schema.STORED_TABLES, *schema.LOGS)}
    duplicates_df = union_all(
        checks.find_duplicate_ids(df, spec) for spec, df in tables.items()
    )
    persisted_df = Warehouse.over(spark, data_dir, output_dir).store(
        "repeated_ids", duplicates_df
    )
    return checks.build_primary_key_report(tables, persisted_df)


def stored_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each rule in the stored tables, since files enforce no constraints."""
    data = Dataset(spark, data_dir)
    return union_all(
        checks.audit_table(data.read(spec), spec, data.parents_of(spec))
        for spec in schema.STORED_TABLES
    )


def churn_signal_conflicts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report subscriptions whose active flag, churn date and churn reason are inconsistent."""
    return profile.find_churn_signal_conflicts(
        Dataset(spark, data_dir).subscriptions, as_of
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for every column of the stored tables."""
    data = Dataset(spark, data_dir)
    return profile.profile_columns(
        {spec: data.read(spec) for spec in schema.STORED_TABLES}
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the customer, subscription, usage and payment tables."""
    data = Dataset(spark, data_dir)
    return profile.row_counts(
        {spec.name: data.read(spec) for spec in schema.GROWING_TABLES}
    )


def _feed_violations(data: Dataset, kind: str) -> DataFrame:
    specs = _specs_with_rule_kind(schema.FEEDS, kind)
    return union_all(
        checks.find_rule_violations(data.read(spec), spec, kind) for spec in specs
    )


def _specs_with_rule_kind(specs: tuple[TableSpec, ...], kind: str) -> list[TableSpec]:
    return [
        spec
        for spec in specs
        if any(rule.kind == kind for rule in rules.row_rules(spec))
    ]
