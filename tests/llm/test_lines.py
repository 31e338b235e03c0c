"""Tests for line deduplication, checked against an in-memory reference implementation."""

import re

import duckdb
import pytest

from stayline.llm.lines import drop_repeated_lines, build_keep_bitmaps
from stayline.llm.queries import repeated_lines
from stayline.sql_text import load_sql
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import (
    assert_same_rows,
    sort_rows,
    get_physical_plan,
    to_sorted_tuples,
)


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        ), "theirs"


@pytest.mark.usefixtures("as_if_large")
def test_keeps_repeated_lines_only_in_first_document(spark):
    rows = [
        (n, f"All Rights Reserved\n{random_text(n % 40, 6)}\nshort\n")
        for n in range(100, 400)
    ]
    rows += [
        (
            1,
            "\x0b ALL rights reserved\r\nÉcole normale\nninechars\nall rights reserved",
        ),
        (
            2,
            "école normale\n all rights reserved\nninechars\n😀😀😀😀😀😀😀😀😀\nÉCOLE NORMALE",
        ),
        (3, "\n".join(random_text(n % 9_000, 6) for n in range(20, 20_000))),
        (
            4,
            "\n".join(random_text(n, 6) for n in range(8_800, 9_200))
            + "\n😀😀😀😀😀😀😀😀😀",
        ),
        *edge_case_rows("a line of the repeated row\nall rights reserved\nlast"),
    ]
    result = drop_repeated_lines(make_documents_df(spark, rows))
    columns = "doc_id", "text", "n_lines", "n_dropped", "position"
    assert to_sorted_tuples(result, *columns) == sort_rows(reference_line_dedup(rows))


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    rows = [(1, "a repeated line"), (2, "\n" * 191 + "a repeated line\n")]
    (bitmap,) = build_keep_bitmaps(make_documents_df(spark, rows)).collect()
    assert (bitmap.key.doc_id, bitmap.keep_bitmap, bitmap.n_dropped) == (
        2,
        {2: 2**63 - 1},
        1,
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(load_sql("repeated_lines")).to_arrow_table()
    result = repeated_lines(spark, sample)
    assert_same_rows(result, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
