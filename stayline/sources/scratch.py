"""Working space in the folder that all machines share, named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayline.session import is_local
from stayline.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root in the checkpoint directory. Local sessions default to a temp dir."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stayline-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/stayline"


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once by writing it to Parquet on shared storage and reading it back.

    The result survives executor loss, and downstream steps get accurate size statistics and column
    pruning. A returned DataFrame may depend on the files, so they are kept until the application
    exits.
    """
    spark = rows.sparkSession
    temp_dir = HadoopFileSystem(spark, get_scratch_root(spark)).folder_until_exit(
        purpose
    )
    return _write_and_read(spark, rows, f"{temp_dir}/rows")


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but read back in `spark` and delete the files when the context exits."""
    with HadoopFileSystem(
        spark, get_scratch_root(spark)
    ).temporary_folder() as temp_dir:
        yield _write_and_read(spark, rows, f"{temp_dir}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes the intermediate results of a multi-step job.

    Each step's shuffle files are cleaned up as soon as its result is written, and the results are
    deleted when the context exits. Use `materialize` for anything that must outlive the context.
    """
    with _shuffle_cleanup(spark), HadoopFileSystem(
        spark, get_scratch_root(spark)
    ).temporary_folder() as temp_dir:
        yield lambda rows: _write_and_read(
            spark, rows, f"{temp_dir}/{uuid.uuid4().hex}"
        )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    With nested or concurrent contexts, only the one that enabled the setting disables it.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
