"""Test what versioned tables return after committed, retried and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stayline.sources import scratch, versions
from stayline.sources.inline import create_arrow_dataframe
from stayline.sources.versions import PartitionedTable, VersionedTable
from tests.support import to_sorted_tuples

SCHEMA_DDL = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/a table", SCHEMA_DDL, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_arrow_dataframe(spark, values, SCHEMA_DDL)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert to_sorted_tuples(table.read()) == []
    with pytest.raises(FileNotFoundError):
        table.latest_path()


def test_labelled_write_is_idempotent(table, rows):
    table.replace(rows(("a", 1)))
    for _ in range(2):
        table.append(rows(("b", 2)), "monday")
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert to_sorted_tuples(table.read(before="monday")) == [("a", 1)]


def test_interrupted_write_preserves_previous_version(table, rows, stopped_before):
    table.replace(rows(("a", 1)))
    with stopped_before("*"):
        table.replace(rows(("b", 2)), "tuesday")
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(rows(("b", 2)), "tuesday")
    assert to_sorted_tuples(table.read()) == [("b", 2)]


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(rows(("a", 5), ("c", 6)))
    table.upsert(rows(("c", 7), ("c", 8), (None, 9)))
    assert to_sorted_tuples(table.read()) == [
        (None, 9),
        ("a", 5),
        ("b", 3),
        ("c", 7),
        ("c", 8),
    ]


def test_compaction_preserves_table_contents_and_labelled_writes(
    table, rows, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_UPSERTS", 2)
    for value, key in enumerate("abac"):
        table.upsert(rows((key, value)), f"step-{value}")
    assert [version.kind for version in table.live()] == [
        versions.FULL,
        versions.UPSERT,
    ]
    assert to_sorted_tuples(table.read()) == [("a", 2), ("b", 1), ("c", 3)]
    assert to_sorted_tuples(table.read_written("step-3")) == [("c", 3)]


def test_small_upserts_are_compacted_without_rewriting_large_base_version(
    table, rows, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_UPSERTS", 2)
    table.replace(rows(*((str(number), number) for number in range(9_000))))
    for value, key in enumerate("12123"):
        table.upsert(rows((key, -value)))
    assert [version.kind for version in table.live()] == ["full", "merged", "upsert"]
    assert table.live()[0].number == 1 and table.read().count() == 9_000
    assert to_sorted_tuples(table.read().filter("value < 0")) == [
        ("1", -2),
        ("2", -3),
        ("3", -4),
    ]


def test_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(("a", 1)), "../elsewhere")


def test_replace_values_overwrites_only_listed_partitions(spark, tmp_path, rows):
    table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA_DDL, "key")
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    table.replace_values(rows(("a", 4)), ["a", "b"])
    assert to_sorted_tuples(table.read()) == [("a", 4), ("c", 3)]
    assert table.values() == {"a", "b", "c"}


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    [path] = scratch.materialize(rows(("a", 1)), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_materialized_cleans_up_only_its_own_files(spark, rows):
    source_df = scratch.materialize(rows(("a", 1)), "example")
    paths_before = set(Path(scratch.get_scratch_root(spark)).iterdir())
    with scratch.materialized(spark, source_df) as temp_df:
        assert to_sorted_tuples(temp_df) == [("a", 1)]
    assert set(Path(scratch.get_scratch_root(spark)).iterdir()) == paths_before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
