"""End-to-end pipeline tests, with known test cases injected into the sample corpus."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_rows,
    random_text,
    read_rows,
    with_colliding_columns,
)
from tests.support import to_sorted_tuples

CLEAN, TOXIC, EXACT_COPY, SHARES_A_LINE, NEAR_COPY, LEAK, QUOTE, LONG = range(
    100_000, 100_008
)


@pytest.fixture(scope="module")
def planted(sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    shutil.copyfile(Path(sample, "labels.parquet"), data_dir / "labels.parquet")
    benchmark_text = random_text(1, 20)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    texts = {
        CLEAN: f"{random_text(2, 300)}\n{random_text(3, 8)}",
        # The abusive text is synthetic test data.
        TOXIC: f"{random_text(4, 100)} you stupid worthless idiot, pathetic trash",
        EXACT_COPY: f"{random_text(2, 300)}\n{random_text(3, 8)}",
        SHARES_A_LINE: f"{random_text(5, 100)}\n{random_text(3, 8)}",
        NEAR_COPY: apply_random_edits(random_text(2, 300), seed=1, edits=2),
        LEAK: f"{random_text(6, 100)} {benchmark_text}",
        QUOTE: f"{random_text(7, 1_000)} {benchmark_text}",
        LONG: random_text(8, 60_000),
    }
    sample_table = pq.read_table(Path(sample, "documents.parquet"))
    rows = [
        {"doc_id": n, "text": text}
        for n, text in [*texts.items(), *edge_case_rows(random_text(9, 90))]
    ]
    injected_table = pa.Table.from_pylist(rows, sample_table.schema)
    pq.write_table(
        pa.concat_tables([sample_table, injected_table]), data_dir / "documents.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, planted, tmp_path):
    docs_df, ids_by_stage = spark.read.parquet(f"{planted}/documents.parquet"), {}
    for name, stage in PIPELINE_STAGES:
        stage(spark, with_colliding_columns(docs_df), planted).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
        docs_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        ids_by_stage[name] = [
            doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")
        ]
        assert docs_df.columns == DOCUMENT_COLUMNS or name == "packing"

    expected_ids = {*range(CLEAN, LONG + 1), 9001, 9002, 9003, 9004, 9005}
    for name, removed_id in zip(
        ids_by_stage, (TOXIC, EXACT_COPY, NEAR_COPY, LEAK, None)
    ):
        expected_ids.discard(removed_id)
        assert {
            doc_id for doc_id in ids_by_stage[name] if (doc_id or 0) > 9000
        } == expected_ids, name
    assert (
        ids_by_stage["line_dedup"].count(9004),
        ids_by_stage["jaccard_join"].count(9004),
    ) == (2, 1)
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["decontamination"])

    cleaned_rows = read_rows(tmp_path, "decontamination", "doc_id", "text", "n_chars")
    for doc_id, text in (
        (SHARES_A_LINE, random_text(5, 100)),
        (QUOTE, random_text(7, 1_000) + " "),
    ):
        assert (doc_id, text, len(text)) in cleaned_rows
    columns = "doc_id", "start", "ids_crc32"
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, planted), *columns
    ) == to_sorted_tuples(docs_df, *columns)


@pytest.mark.parametrize(("name", "stage"), PIPELINE_STAGES)
def test_handles_empty_input(spark, planted, name, stage):
    empty_df = spark.read.parquet(f"{planted}/documents.parquet").filter("false")
    assert stage(spark, empty_df, planted).collect() == []
