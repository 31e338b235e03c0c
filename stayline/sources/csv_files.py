"""Lossless CSV export and import.

Nulls are written as empty fields and empty strings as "", so no string is reserved as a null marker.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayline.sources.files import HadoopFileSystem
from stayline.sources.versions import VersionedFolder

# Multiline CSV files are not splittable, so each is read by a single task; keep files small.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, folder: str) -> str:
    """Write `df` as a new version of `folder` and return that version's path."""
    with VersionedFolder(df.sparkSession, folder).new_version() as path:
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)
    return path


def publish_csv(summary_df: DataFrame, path: str) -> str:
    """Write a small summary to a single CSV file at `path`, overwriting any existing file."""
    fs = HadoopFileSystem(summary_df.sparkSession, path.rsplit("/", 2)[0])
    with fs.temporary_folder() as temp_dir:
        summary_df.repartition(1).write.options(**_CSV_OPTIONS).csv(f"{temp_dir}/rows")
        (part_file,) = fs.names(f"{temp_dir}/rows", "*.csv")
        fs.copy(f"{temp_dir}/rows/{part_file}", path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read exported files, failing on a header mismatch or malformed value in a referenced column."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
        "enableDateTimeParsingFallback": False,
    }
    # Spark substitutes `nullValue` for missing values, then converts every matching string to null,
    # which by default includes empty strings. Use a random sentinel that no file contains.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel)
