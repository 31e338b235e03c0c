"""Test CSV import and export, partition pruning and predicate pushdown."""

import re
import uuid
from datetime import date
from operator import methodcaller
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from stayline import schema
from stayline.analytics.queries import risk_features
from stayline.plans.queries import risk_report
from stayline.plans.warehouse import Warehouse
from stayline.sources.csv_files import export_csv, read_csv
from stayline.sources.dataset import Dataset
from stayline.sources.inline import create_arrow_dataframe
from stayline.sources.lookups import TableLookups
from stayline.sources.versions import VersionedFolder
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_tuples,
    write_dataset,
)


def test_csv_round_trip_preserves_edge_case_strings_in_first_and_last_columns(
    spark, tmp_path
):
    texts = [None, *EDGE_CASE_TEXTS, "\0", "\r", '"\n"', '\\"', "x" * 50_000]
    df = create_arrow_dataframe(
        spark, [(a, b) for a in texts for b in texts], "first string, last string"
    )
    df = df.select("first", lit(1).alias("middle"), "last")
    assert_same_rows(read_csv(spark, export_csv(df, str(tmp_path)), df.schema), df)


def test_csv_export_replaces_previous_version(spark, tmp_path):
    for count in (3, 1):
        export_csv(spark.range(count), str(tmp_path))
    latest_path = VersionedFolder(spark, str(tmp_path)).latest_path()
    assert to_sorted_tuples(read_csv(spark, latest_path, "id bigint")) == [(0,)]


@pytest.mark.parametrize(
    "content",
    [
        # These files are intentionally malformed.
        "id,day\none,2024-06-30\n",
        "id,day\n1,2024-02-30\n",
        "id,day\n1\n",
        "id,day\n1,2024-06-30,extra\n",
        "day,id\n1,2024-06-30\n",
    ],
)
def test_csv_import_fails_on_malformed_record(spark, tmp_path, content):
    Path(tmp_path, "rows.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "id bigint, day date").collect()


def test_lookups_prune_partitions_and_push_down_filters_without_losing_rows(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    warehouse.adopt_all(schema.GROWING_TABLES)
    for spec in schema.GROWING_TABLES:
        assert_same_rows(warehouse.read(spec), dataset.read(spec))
    june = date(2024, 6, 1), date(2024, 6, 30)
    expected_filters = {
        methodcaller(
            "customers_in_segment", "Premium"
        ): r"PartitionFilters: [^\]]*Premium",
        methodcaller(
            "customers_in_segment", ""
        ): r"PartitionFilters: [^\]]*declared_segment",
        methodcaller("subscriptions_of", 7): r"PartitionFilters: [^\]]*customer_bucket",
        methodcaller(
            "usage_since", date(2024, 3, 30)
        ): r"PartitionFilters: [^\]]*>= 2024-03-01",
        methodcaller(
            "payments_between", *june
        ): r"PartitionFilters: [^\]]*<= 2024-06-01",
        methodcaller(
            "subscriptions_by_activity", False
        ): r"Not\(EqualTo\(is_active,true\)\)",
        methodcaller(
            "churned_between", *june
        ): r"GreaterThanOrEqual\(churn_date,2024-06-01\)",
        methodcaller("payments_of", 7): r"EqualTo\(customer_id,7\)",
    }
    for lookup, filter_pattern in expected_filters.items():
        result_df = lookup(TableLookups(warehouse))
        assert re.search(filter_pattern, get_physical_plan(result_df)), filter_pattern
        assert_same_rows(result_df, lookup(TableLookups(dataset)))
    view_plan = get_physical_plan(risk_features(spark, warehouse.folder))
    assert re.search(
        r"PartitionFilters: [^\]]*record_month#\d+ >= 2024-03-01", view_plan
    )


def test_risk_report_overwrites_single_file_at_fixed_path(spark, awkward, tmp_path):
    for data_dir in (awkward, write_dataset(tmp_path / "empty")):
        risk_report(spark, data_dir, output_dir=str(tmp_path))
    assert to_sorted_tuples(
        spark.read.csv(f"{tmp_path}/risk_report", header=True), "level"
    ) == [("total",)]
    assert [path.name for path in tmp_path.glob("risk_report/[!.]*")] == [
        "risk_report.csv"
    ]
