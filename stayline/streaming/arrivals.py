"""Parquet file stream sources with size-limited micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from stayline.schema import TableSpec
from stayline.sources.dataset import Dataset
from stayline.sources.files import escape_glob
from stayline.sources.versions import VersionedFolder, fingerprint_values

# Maximum input per stream in a micro-batch, which also bounds reprocessing after a restart. A
# micro-batch always reads whole files, and at least one.
BATCH_BYTES = 32 * 1024**3
# Smaller backlogs are still split into several micro-batches, so output tables populate early.
MIN_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    batch_bytes: int = BATCH_BYTES,
    **options: bool,
) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, using the declared schema."""
    reader = spark.readStream.schema(spec.ddl)
    return reader.options(maxBytesPerTrigger=batch_bytes, **options).parquet(path)


def read_backlog_stream(
    dataset: Dataset, spec: TableSpec, job_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an existing table or feed as a stream. Later runs resume with newly added files.

    A directory or versioned table is streamed in place, regardless of file count. A single-file
    table can neither grow nor span several micro-batches, so it is split into files in `job_dir`.
    Raises `ValueError` if the source has been replaced, since its rows would be double-counted.
    """
    plain_path = dataset.plain_path(spec)
    table = dataset.table(spec)
    paths = [plain_path] if plain_path else [version.path for version in table.live()]
    total_bytes = sum(map(dataset.files.size, paths))
    is_file = dataset.files.is_file(paths[0])
    label = fingerprint_values(
        dataset.files.facts(plain_path) if is_file else paths[:1]
    )
    backlog = VersionedFolder(dataset.spark, f"{job_dir}/backlog/{spec.name}")
    if not backlog.exists():
        with backlog.new_version(label=label) as version_dir:
            if is_file:
                _split_into_files(
                    dataset.read(spec),
                    max(math.ceil(total_bytes / batch_bytes), MIN_BATCHES),
                    version_dir,
                )
    elif not backlog.find(label):
        raise ValueError(
            f"{backlog.folder} holds another backlog; use a new output folder."
        )
    if is_file:
        plain_path = backlog.latest_path()
        total_bytes = backlog.files.size(plain_path)

    batch_bytes = min(batch_bytes, total_bytes // MIN_BATCHES + 1)
    if plain_path:
        return read_file_stream(dataset.spark, plain_path, spec, batch_bytes)
    version_names = ",".join(path.rpartition("/")[2] for path in paths)
    committed_glob = f"{escape_glob(table.folder)}/{{{version_names}}}"
    return read_file_stream(
        dataset.spark, committed_glob, spec, batch_bytes, recursiveFileLookup=True
    )


def _split_into_files(df: DataFrame, num_files: int, output_dir: str) -> None:
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
        output_dir
    )
