"""Test that streaming jobs match their batch SQL regardless of arrival order or interruptions."""

import re
from datetime import date, datetime, timedelta

import pytest

from stayline import schema
from stayline.plans.queries import subscription_merge
from stayline.plans.warehouse import Warehouse
from stayline.sources.dataset import Dataset
from stayline.sources.files import HadoopFileSystem
from stayline.sql_text import load_sql
from stayline.streaming import queries
from stayline.streaming.arrivals import read_backlog_stream
from stayline.streaming.landing import follow_arrivals
from tests.support import (
    assert_same_rows,
    records,
    run_duckdb_sql,
    to_sorted_tuples,
    write_dataset,
    write_parquet_file,
)

AS_OF = date(2024, 6, 30)

# The last table each query writes. Failing on that write leaves a micro-batch partially committed.
LAST_OUTPUT_TABLES = {
    "stream_customer_load": "added_customers",
    "stream_payment_summary": "quarantine/payment_intake",
    "stream_failed_payment_episodes": "failure_episodes",
    "stream_usage_windows": "usage_windows",
    "stream_risk_monitor": "customer_risk",
    "stream_risk_moving_lookback": "daily_risk",
    "stream_subscription_churn": "segment_churn",
}


def test_multi_file_backlog_is_not_copied(spark, awkward, awkward_rows, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_parquet_file(
        data_dir / "customers.parquet", schema.CUSTOMERS, awkward_rows["customers"]
    )
    for part in range(6):
        rows = awkward_rows["usage_intake"][part::6]
        write_parquet_file(
            data_dir / f"usage_intake.parquet/{part}.parquet", schema.USAGE_INTAKE, rows
        )
    windows_df = queries.stream_usage_windows(spark, str(data_dir), str(output_dir))
    assert_same_rows(
        windows_df, run_duckdb_sql(load_sql("stream_usage_windows"), awkward)
    )
    assert not list(output_dir.glob("backlog/**/*.parquet"))


def test_processed_ids_and_customers_are_not_broadcast(
    spark, tmp_path, configure, row_counts
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    data_dir = tmp_path / "data"
    customers = records("customer_id", *zip(range(2, 9_000)))
    write_parquet_file(data_dir / "customers.parquet", schema.CUSTOMERS, customers)
    for first_id in (0, 2_500, 5_000):
        rows = (
            (n, n, datetime(2024, 6, 1), 10) for n in range(first_id, first_id + 4_000)
        )
        payments = records("intake_id customer_id payment_date amount", *rows)
        path = data_dir / f"payment_intake.parquet/{first_id}.parquet"
        write_parquet_file(path, schema.PAYMENT_INTAKE, payments)
    summary_df = queries.stream_payment_summary(spark, str(data_dir))
    assert to_sorted_tuples(summary_df, "payments", "total_amount") == [(8_998, 89_980)]
    assert (
        max(
            count
            for _, count in row_counts("BroadcastExchange", "number of output rows")
        )
        == 2
    )


def write_payment_file(data_dir, file_stem, *intake_ids):
    """Write a payment intake file with a payment of 10 per ID, plus an empty customers table."""
    rows = ((intake_id, datetime(2024, 6, 1), 10) for intake_id in intake_ids)
    payments = records("intake_id payment_date amount", *rows)
    write_parquet_file(data_dir / "customers.parquet", schema.CUSTOMERS, [])
    write_parquet_file(
        data_dir / f"payment_intake.parquet/{file_stem}.parquet",
        schema.PAYMENT_INTAKE,
        payments,
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_new_file_is_ingested_despite_clock_skew(spark, tmp_path, files):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for file_index in range(files):
        write_payment_file(data_dir, file_index, file_index)
    queries.stream_payment_summary(spark, str(data_dir), str(output_dir))
    # Rewrite the checkpoint offsets so that earlier batches appear to have run in the year 2100.
    for offset_file in output_dir.glob("checkpoints/*/offsets/[0-9]*"):
        future_offsets = re.sub(
            r'(?<="batchTimestampMs":)\d+', "4102444800000", offset_file.read_text()
        )
        HadoopFileSystem(spark, str(output_dir)).write(
            str(offset_file), future_offsets.encode()
        )
    write_payment_file(data_dir, "later", 0, 99)
    summary_df = queries.stream_payment_summary(spark, str(data_dir), str(output_dir))
    assert to_sorted_tuples(summary_df, "payments", "total_amount") == [
        (files + 1, 10 * files + 10)
    ]


def test_micro_batches_respect_byte_limit(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for file_index in range(9):
        write_payment_file(data_dir, file_index, file_index)
    file_bytes = (data_dir / "payment_intake.parquet/0.parquet").stat().st_size
    stream_df = read_backlog_stream(
        Dataset(spark, data_dir),
        schema.PAYMENT_INTAKE,
        str(output_dir),
        file_bytes * 5 // 2,
    )
    batch_sizes = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output_dir}/state"
    ).awaitTermination()
    assert batch_sizes == [2, 2, 2, 2, 1]


def test_warehouse_is_streamed_in_place_including_later_appends(spark, tmp_path):
    header = "payment_id customer_id payment_date payment_status"
    source_dir = write_dataset(
        tmp_path / "origin",
        customers=records("customer_id", (1,)),
        payments=records(header, (1, 1, AS_OF, "Failed")),
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", source_dir)
    output_dir = tmp_path / "output"
    warehouse.adopt_all(schema.GROWING_TABLES)
    for expected_failures in (1, 2):
        labels_df = queries.stream_risk_monitor(
            spark, warehouse.folder, AS_OF, str(output_dir)
        )
        assert to_sorted_tuples(labels_df, "failed_payments_count") == [
            (expected_failures,)
        ]
        warehouse.table(schema.PAYMENTS).append(warehouse.origin.payments)
    assert not list(output_dir.glob("backlog/**/*.parquet"))


def test_readings_expire_when_as_of_advances_after_interrupted_run(
    spark, tmp_path, stopped_before
):
    static_dir = write_dataset(
        tmp_path / "stored", customers=records("customer_id", (1,))
    )
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    header = "customer_id record_date satisfaction_score support_tickets"
    (landing_dir / "payments").mkdir(parents=True)

    def run_risk_job(as_of, *readings):
        if readings:
            path = landing_dir / f"usage_metrics/{readings[0][1]}.parquet"
            write_parquet_file(path, schema.USAGE_METRICS, records(header, *readings))
        return to_sorted_tuples(
            follow_arrivals(
                spark, "risk_labels", landing_dir, static_dir, output_dir, as_of
            )
        )

    assert run_risk_job(AS_OF, (1, date(2024, 4, 29), 1, 3)) == [
        (1, 1, 1.0, 3, 0, "High Risk")
    ]
    with stopped_before("*/daily_risk/*"):
        run_risk_job(AS_OF, (1, date(2024, 4, 30), 6, 1))
    assert run_risk_job(date(2024, 7, 31)) == [(1, 1, 6.0, 1, 0, "Medium Risk")]
    assert (
        run_risk_job(date(2024, 8, 1))
        == run_risk_job(AS_OF)
        == [(1, 0, 7.0, 0, 0, "Low Risk")]
    )


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes a file to the landing directory, runs a job and returns its table."""
    static_dir = write_dataset(tmp_path / "static")
    landing_dir = tmp_path / "landing"

    def write_and_run(job_name, table_spec, rows):
        write_parquet_file(
            landing_dir
            / table_spec.name
            / f"{len(list(landing_dir.rglob('*')))}.parquet",
            table_spec,
            rows,
        )
        return follow_arrivals(
            spark, job_name, str(landing_dir), static_dir, f"{tmp_path}/output", AS_OF
        )

    return write_and_run


def test_late_arriving_failure_merges_two_episodes(land):
    def ingest_failures(*hour_offsets):
        rows = (
            (n, 1, datetime(2024, 1, 1) + timedelta(hours=n), "Failed")
            for n in hour_offsets
        )
        failures = records("intake_id customer_id payment_date payment_status", *rows)
        episodes_df = land("failure_episodes", schema.PAYMENT_INTAKE, failures)
        return [
            (start.day, n)
            for start, n in to_sorted_tuples(episodes_df, "first_failure", "failures")
        ]

    assert ingest_failures(0, 144, 700) == [(1, 1), (7, 1), (30, 1)]
    assert ingest_failures(72, 0) == [(1, 3), (30, 1)]


def test_signup_deduplication_keeps_lowest_intake_id_across_batches(land):
    def ingest_signups(*signups):
        # Synthetic test data, not real people.
        rows = ((*signup, "Name", "2024-06-01") for signup in signups)
        intake_records = records("intake_id email customer_name signup_date", *rows)
        return to_sorted_tuples(
            land("signups", schema.CUSTOMER_INTAKE, intake_records), "intake_id"
        )

    assert ingest_signups((5, "a@example.com"), (6, None)) == [(5,), (6,)]
    assert ingest_signups((2, "a@example.com"), (6, None), (7, None)) == [
        (2,),
        (6,),
        (7,),
    ]


def test_advancing_as_of_drops_readings_outside_lookback_window(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        customers=records("customer_id", (1,)),
        usage_metrics=records(
            "metric_id customer_id record_date satisfaction_score",
            (1, 1, date(2024, 4, 1), 1),
            (2, 1, date(2024, 6, 1), 9),
        ),
    )
    for as_of, expected_label in (
        (AS_OF, "Medium Risk"),
        (date(2024, 7, 31), "Low Risk"),
    ):
        labels_df = queries.stream_risk_monitor(
            spark, data_dir, as_of, f"{tmp_path}/output"
        )
        assert to_sorted_tuples(labels_df, "risk_category") == [(expected_label,)]


def test_risk_labels_combine_streamed_and_stored_payments(spark, tmp_path):
    header = "payment_id customer_id payment_status"
    static_dir = write_dataset(
        tmp_path / "stored",
        customers=records("customer_id", (1,), (2,)),
        payments=records(header, (1, 1, "Failed")),
    )
    new_payments = records(header, (2, 1, "Failed"), (3, 2, "Failed"))
    landing_dir = tmp_path / "landing"
    write_parquet_file(
        landing_dir / "payments/first.parquet", schema.PAYMENTS, new_payments
    )
    (landing_dir / "usage_metrics").mkdir()
    labels_df = follow_arrivals(
        spark, "risk_labels", str(landing_dir), static_dir, f"{tmp_path}/out", AS_OF
    )
    assert to_sorted_tuples(labels_df, "customer_id", "risk_category") == [
        (1, "Medium Risk"),
        (2, "Low Risk"),
    ]


def test_churn_rates_include_previously_merged_changes(spark, awkward, tmp_path):
    subscription_merge(spark, awkward, str(tmp_path))
    churn_rates_df = queries.stream_subscription_churn(spark, awkward, str(tmp_path))
    assert_same_rows(
        churn_rates_df, run_duckdb_sql(load_sql("stream_subscription_churn"), awkward)
    )


def test_resume_fails_on_changed_source_or_missing_checkpoint(spark, awkward, tmp_path):
    empty_data_dir = write_dataset(tmp_path / "empty")
    output_dir = tmp_path / "output"
    assert queries.stream_usage_windows(
        spark, empty_data_dir, str(output_dir)
    ).isEmpty()
    with pytest.raises(ValueError, match="another backlog"):
        queries.stream_usage_windows(spark, awkward, str(output_dir))
    (output_dir / "checkpoints").rename(output_dir / "mislaid")
    with pytest.raises(FileNotFoundError, match="is gone"):
        queries.stream_usage_windows(spark, empty_data_dir, str(output_dir))


def test_rejects_unknown_job_name(land):
    with pytest.raises(ValueError, match="choose from signups"):
        land("nothing", schema.CUSTOMER_INTAKE, [])
