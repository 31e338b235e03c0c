"""Full refresh: validate and rewrite every stored table, then produce a build report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from stayline import schema
from stayline.analytics import risk, views
from stayline.analytics.billing import total_charges
from stayline.functions.numbers import sum_money
from stayline.operators.rows import union_all
from stayline.plans.warehouse import Warehouse
from stayline.quality.rules import is_valid, validate_stored
from stayline.schema import TableSpec
from stayline.session import run_concurrently
from stayline.sources.dataset import Dataset, CustomerRecords
from stayline.sources.inline import create_arrow_dataframe
from stayline.sources.versions import FULL, RESET

# The column summed as each table's or view's control total, used to reconcile two builds.
CONTROL_COLUMNS = {
    "services": "monthly_price",
    "customers": "age",
    "subscriptions": "total_charges",
    "usage_metrics": "data_usage_gb",
    "payments": "amount",
    views.LIFETIME_VALUE_VIEW: "total_revenue",
    views.SEGMENT_VIEW: "churned_customers",
    views.RISK_VIEW: "failed_payments_count",
}


def rebuild_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date
) -> DataFrame:
    """Replace the five tables in `output_dir` and the three views, and return the build report.

    Parent tables are written first so that rejections cascade to child rows. The result depends
    only on the input, so an interrupted build can simply be rerun. Primary keys are assumed to be
    unique; other unique constraints are validated.
    """
    source = Dataset(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    for level in schema.DEPENDENCY_LEVELS:
        tasks = [
            partial(_rebuild_table, warehouse, s, source.read(s), as_of) for s in level
        ]
        run_concurrently(spark, tasks)
    table_names = (spec.name for spec in schema.STORED_TABLES)
    tables = dict(zip(table_names, warehouse.scan_together(schema.STORED_TABLES)))
    records = CustomerRecords(*(tables[spec.name] for spec in schema.GROWING_TABLES))
    view_dfs = views.create_views(records, as_of)
    # The view returns null for counts that overflow bigint, but the control total can hold them.
    view_dfs[views.RISK_VIEW] = risk.build_fanout_features(
        records, as_of, exact_counts=True
    )
    rejected_dfs = {
        spec.name: warehouse.quarantine(spec).read() for spec in schema.STORED_TABLES
    }
    return warehouse.store(
        "build_report", _build_report(spark, tables | view_dfs, rejected_dfs)
    )


def _rebuild_table(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, as_of: date
) -> None:
    """Validate and write the rows in one pass, partitioned into valid and rejected directories."""
    validated_df = validate_stored(rows, spec, warehouse.parents_of(spec))
    if spec == schema.SUBSCRIPTIONS:
        charges = when(is_valid(), total_charges(as_of)).otherwise(col("total_charges"))
        validated_df = validated_df.withColumn("total_charges", charges)
    table = warehouse.table(spec)
    quarantine = warehouse.quarantine(spec)
    # A table rebuilt from its own files retains previously loaded rows, so it keeps its epoch.
    version_kind = (
        FULL if set(rows.inputFiles()) == set(table.read().inputFiles()) else RESET
    )
    with table.files.temporary_folder() as staging_dir:
        flagged_df = validated_df.withColumn("kept", is_valid())
        table.writer(flagged_df, regroup=True, above=["kept"]).parquet(
            f"{staging_dir}/rows"
        )
        valid_dir, rejected_dir = (
            f"{staging_dir}/rows/kept={value}" for value in ("true", "false")
        )
        for partition_dir in (valid_dir, rejected_dir):
            table.files.make_folder(partition_dir)
        quarantine.replace(
            warehouse.spark.read.schema(quarantine.schema).parquet(rejected_dir)
        )
        with table.new_version(version_kind) as version_path:
            table.files.move(valid_dir, version_path)


def _build_report(
    spark: SparkSession,
    output_dfs: dict[str, DataFrame],
    rejected_dfs: dict[str, DataFrame],
) -> DataFrame:
    """Union all tables and views to compute row counts and control totals in one aggregation."""
    dfs = [create_arrow_dataframe(spark, zip(output_dfs), "object_name string")]
    for name, df in output_dfs.items():
        value = col(CONTROL_COLUMNS[name]).cast(schema.MONEY_TOTAL)
        dfs.append(
            df.select(lit(name), lit(1), value).toDF("object_name", "kept", "value")
        )
    for name, df in rejected_dfs.items():
        dfs.append(df.select(lit(name), lit(1)).toDF("object_name", "rejected"))
    return (
        union_all(dfs)
        .groupBy("object_name")
        .agg(
            count("kept").alias("record_count"),
            count("rejected").alias("rejected_count"),
            sum_money("value").alias("control_total"),
        )
    )
