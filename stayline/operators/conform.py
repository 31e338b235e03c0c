"""Operators that conform a DataFrame to a table's declared schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, localtimestamp, when

from stayline.functions.numbers import round_to_int
from stayline.schema import LOAD_TIME, Field, TableSpec

# Strings must match these exact formats; a plain cast would also accept ' 51' or '2024-6'.
_TEXT_PATTERNS = {
    "int": r"\A[0-9]+\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def cast_field(field: Field, source_type: str) -> Column:
    """Cast the field's column to its declared type, giving null for unconvertible values.

    Decimals are rounded half away from zero, doubles are rounded to ints half to even, and
    timestamps are truncated to dates.
    """
    value = col(field.name)
    if source_type == field.type:
        return value
    if source_type == "string" and field.type in _TEXT_PATTERNS:
        return when(value.rlike(_TEXT_PATTERNS[field.type]), value.try_cast(field.type))
    if source_type == "double" and field.type == "int":
        return round_to_int(value)
    return value.try_cast(field.type)


def cast_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns of `df` that `spec` declares, leaving the others unchanged."""
    source_types = dict(df.dtypes)
    mismatched_fields = [
        f for f in spec.fields if source_types.get(f.name, f.type) != f.type
    ]
    return df.withColumns(
        {f.name: cast_field(f, source_types[f.name]) for f in mismatched_fields}
    )


def with_defaults(
    df: DataFrame, spec: TableSpec, loaded_at: date | None = None
) -> DataFrame:
    """Add the declared columns missing from `df`, with their defaults. Explicit nulls stay null.

    The load time is `loaded_at` if given, and the current timestamp otherwise.
    """
    load_time = lit(loaded_at.isoformat()) if loaded_at else localtimestamp()
    missing_fields = [field for field in spec.fields if field.name not in df.columns]
    return df.withColumns(
        {
            f.name: (load_time if f.default is LOAD_TIME else lit(f.default)).cast(
                f.type
            )
            for f in missing_fields
        }
    )


def conform_to_schema(
    df: DataFrame, spec: TableSpec, loaded_at: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then all the table's columns in their declared order and types."""
    conformed_df = with_defaults(cast_columns(df, spec), spec, loaded_at)
    return conformed_df.select(*keep, *spec.columns)
