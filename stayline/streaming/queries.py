"""Entry points that run each streaming job in micro-batches until the input backlog is processed.

Tables and the checkpoint are written to `output_dir`, which defaults to a new subdirectory of the
session's shared directory. Rerunning with the same `output_dir` resumes from the checkpoint and
picks up newly arrived files. Each micro-batch reads up to `batch_bytes` per input, or a single file
if that file exceeds the limit.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayline.functions.dates import DEFAULT_AS_OF, month_end, shift_months
from stayline.operators.rows import union_all
from stayline.plans.warehouse import Warehouse
from stayline.streaming.arrivals import BATCH_BYTES, read_backlog_stream
from stayline.streaming.churn import ChurnRateStream
from stayline.streaming.job import StreamJob
from stayline.streaming.moving_risk import OUTPUT_COLUMNS, RollingRiskStream
from stayline.streaming.payments import FailureEpisodeStream, PaymentTotalsStream
from stayline.streaming.risk import RiskStream
from stayline.streaming.signups import SignupStream
from stayline.streaming.usage import UsageWindowStream


def stream_customer_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest sign-ups as they arrive, deduplicating by email, and return the added customers."""
    added_df = _process_backlog(
        SignupStream(Warehouse.over(spark, data_dir, output_dir)), batch_bytes
    )
    return added_df.select(
        "intake_id", "customer_name", "email", "age", "signup_date", "country"
    )


def stream_payment_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain daily payment totals per status, handling duplicate and late-arriving records."""
    return _process_backlog(
        PaymentTotalsStream(Warehouse.over(spark, data_dir, output_dir)), batch_bytes
    )


def stream_failed_payment_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize failed payment attempts into episodes, each representing one collection case."""
    return _process_backlog(
        FailureEpisodeStream(Warehouse.over(spark, data_dir, output_dir)), batch_bytes
    )


def stream_usage_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate satisfaction and support tickets per segment over seven-day sliding windows."""
    return _process_backlog(
        UsageWindowStream(Warehouse.over(spark, data_dir, output_dir)), batch_bytes
    )


def stream_risk_monitor(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each customer's risk label as usage readings and payments arrive."""
    return _process_backlog(
        RiskStream(Warehouse.over(spark, data_dir, output_dir), as_of), batch_bytes
    )


def stream_risk_moving_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    idle_months: int = 2,
) -> DataFrame:
    """Return risk snapshots for `as_of` and the following month ends, as usage readings expire.

    The job's simulated clock starts at the previous month end and returns `as_of` from the second
    micro-batch onwards. It then advances `idle_months` months with no new input. Use
    `follow_arrivals` to run the job on the system clock.
    """
    snapshot_dates = [
        as_of,
        *(month_end(shift_months(as_of, n + 1)) for n in range(idle_months)),
    ]
    job = RollingRiskStream(Warehouse.over(spark, data_dir, output_dir))
    job.clock = lambda: (
        as_of if job.table.exists() else month_end(shift_months(as_of, -1))
    )
    _process_backlog(job, batch_bytes)
    snapshot_dfs = []
    for day in snapshot_dates:
        job.clock = lambda day=day: day
        job.tick()
        snapshot_dfs.append(
            job.table_on(day).read().select(lit(day).alias("as_of"), *OUTPUT_COLUMNS)
        )
    return union_all(snapshot_dfs)


def stream_subscription_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update the churn rate and open charges per segment as subscription changes arrive."""
    return _process_backlog(
        ChurnRateStream(Warehouse.over(spark, data_dir, output_dir)), batch_bytes
    )


def _process_backlog(job: StreamJob, batch_bytes: int) -> DataFrame:
    source = job.warehouse.origin
    output_dir = job.warehouse.folder
    return job.catch_up(
        *(
            read_backlog_stream(source, spec, output_dir, batch_bytes)
            for spec in job.inputs
        )
    )
