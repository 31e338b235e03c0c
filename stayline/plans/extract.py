"""Extract tables from the operational database into a warehouse."""

import os

from pyspark.sql import DataFrame, SparkSession

from stayline import schema
from stayline.sources.database import DEFAULT_PIECES, Database, extract_table


def extract_from_database(
    spark: SparkSession,
    url: str,
    table: str,
    output_dir: str,
    database_table: str | None = None,
    user: str | None = None,
    password_variable: str | None = None,
    pieces: int = DEFAULT_PIECES,
) -> DataFrame:
    """Copy one of the declared tables from the database at a JDBC `url` into a warehouse.

    `database_table` is the source table name, if it differs from `table`. The password is read from
    the environment variable named by `password_variable` to keep it out of command lines and logs.
    """
    if table not in schema.SPECS:
        raise ValueError(
            f"There is no table {table!r}; choose from {', '.join(schema.SPECS)}."
        )
    credentials = {"user": user} if user else {}
    if password_variable:
        credentials["password"] = os.environ[password_variable]
    database = Database(url, credentials)
    spec = schema.SPECS[table]
    return extract_table(
        spark, database, database_table or table, spec, output_dir, pieces
    )
