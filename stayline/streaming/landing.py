"""Run a streaming job on the files in a landing directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayline.plans.warehouse import Warehouse
from stayline.streaming.arrivals import BATCH_BYTES, read_file_stream
from stayline.streaming.churn import ChurnRateStream
from stayline.streaming.job import StreamJob
from stayline.streaming.moving_risk import RollingRiskStream
from stayline.streaming.payments import FailureEpisodeStream, PaymentTotalsStream
from stayline.streaming.signups import SignupStream
from stayline.streaming.usage import UsageWindowStream

# Interval between `tick` calls on a running job, whether or not new files arrive.
TRIGGER_INTERVAL_SECONDS = 60


def follow_arrivals(
    spark: SparkSession,
    job: str,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    as_of: date | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run a streaming job that updates its tables from the files in `landing_dir/<feed name>/`.

    `job` is signups, payment_totals, failure_episodes, usage_windows, risk_labels or churn_rates,
    and `data_dir` holds the static tables. With a trigger interval `every`, such as '1 minute', the
    job runs until stopped. Otherwise it processes the available files and exits, and the next run
    resumes from the checkpoint. Risk labels use the current date unless `as_of` is set.
    """
    stream_job = _create_job(job, Warehouse(spark, output_dir, data_dir), as_of)
    streams = (
        read_file_stream(spark, f"{landing_dir}/{spec.name}", spec, batch_bytes)
        for spec in stream_job.inputs
    )
    query = stream_job.start(*streams, every=every)
    while not query.awaitTermination(TRIGGER_INTERVAL_SECONDS):
        stream_job.tick()
    return stream_job.current()


def _create_job(name: str, warehouse: Warehouse, as_of: date | None) -> StreamJob:
    jobs = (
        SignupStream(warehouse),
        PaymentTotalsStream(warehouse),
        FailureEpisodeStream(warehouse),
        UsageWindowStream(warehouse),
        RollingRiskStream(warehouse, lambda: as_of or date.today(), after_stored=True),
        ChurnRateStream(warehouse),
    )
    jobs_by_name = {job.name: job for job in jobs}
    if name not in jobs_by_name:
        raise ValueError(
            f"There is no streaming job {name!r}; choose from {', '.join(jobs_by_name)}."
        )
    return jobs_by_name[name]
