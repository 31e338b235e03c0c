"""Test which stored row is kept when a unique key is duplicated, using hand-derived cases."""

from datetime import date

import pytest

from stayline.quality.rules import BROKEN_RULES, validate_stored
from stayline.schema import USAGE_METRICS


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_uniqueness_check_considers_only_otherwise_valid_rows(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    cases = [
        (1, 7, may, 11, ["range:satisfaction_score"]),
        (2, 7, may, None, []),
        (3, 7, may, 5, ["unique:customer_date"]),
        (4, 7, june, 5, []),
        (5, 8, may, 5, ["foreign_key:customer_id"]),
        (6, 8, may, 5, ["foreign_key:customer_id"]),
        (7, 9, None, 5, ["required:record_date", "foreign_key:customer_id"]),
        (8, None, may, 5, []),
        (9, None, may, 5, []),
    ]
    columns = "metric_id", "customer_id", "record_date", "satisfaction_score"
    usage_df = spark.createDataFrame(
        [dict(zip(columns, case)) for case in cases], USAGE_METRICS.ddl
    )
    parent_tables = {"customers": spark.range(7, 8).toDF("customer_id")}
    validated_df = validate_stored(usage_df, USAGE_METRICS, parent_tables).select(
        "metric_id", BROKEN_RULES
    )
    assert sorted(map(tuple, validated_df.collect())) == [
        (case[0], case[-1]) for case in cases
    ]
