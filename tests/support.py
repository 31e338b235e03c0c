"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stayline import schema
from stayline.schema import TableSpec

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,4)": pa.decimal128(14, 4),
}

Rows = Sequence[Mapping[str, object]]


def write_parquet_file(path: Path, spec: TableSpec, rows: Rows) -> None:
    """Write rows to a Parquet file with the spec's schema, filling omitted columns with null."""
    arrow_schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in spec.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_dataset(data_dir: Path, **tables: Rows) -> str:
    """Write every table and feed to `data_dir` and return its path. Omitted tables are empty."""
    assert set(tables) <= set(schema.SPECS)
    for name, spec in schema.SPECS.items():
        write_parquet_file(data_dir / f"{name}.parquet", spec, tables.get(name, []))
    return str(data_dir)


def records(columns: str, *rows: Sequence[object]) -> list[dict[str, object]]:
    """Convert row tuples to dicts keyed by the whitespace-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def parse_csv_rows(table_name: str, csv_text: str) -> list[dict[str, object]]:
    """Parse CSV with a header of any subset of the table's columns into typed rows. `_` is null."""
    type_parsers = {
        "bigint": int,
        "int": int,
        "double": float,
        "string": str,
        "boolean": "true".__eq__,
    }
    type_parsers |= {
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
    }
    column_parsers = {
        field.name: type_parsers.get(field.type, Decimal)
        for field in schema.SPECS[table_name].fields
    }
    reader = csv.DictReader(
        map(str.strip, csv_text.strip().splitlines()), skipinitialspace=True
    )
    return [
        {k: None if v == "_" else column_parsers[k](v) for k, v in row.items()}
        for row in reader
    ]


def assert_matches_csv(df: DataFrame, expected_csv: str) -> None:
    """Assert that `df` matches the CSV rows on the columns in the CSV header, in any row order."""

    def format_value(value: object) -> str:
        if isinstance(value, Decimal | float):
            return f"{value + 0:.4f}".rstrip("0").rstrip(".")
        if isinstance(value, bool):
            return str(value).lower()
        return "_" if value is None else str(value)

    header, *expected = csv.reader(
        map(str.strip, expected_csv.strip().splitlines()), skipinitialspace=True
    )
    actual = sorted([*map(format_value, row)] for row in to_sorted_tuples(df, *header))
    assert actual == sorted(expected), "\n".join(["", *map(", ".join, actual)])


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = _to_arrow(data)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*values))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring lists and floats (which may differ by rounding error)."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (v is not None, v) if not isinstance(v, float | list) else (True, 0)
            for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, in any row order. Doubles use a 1e-9 relative tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return (
        np.sign(np.subtract.outer(scores[is_positive], scores[~is_positive])).mean() + 1
    ) / 2


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
