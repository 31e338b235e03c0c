"""Test skew-resistant operators for equivalence with plain Spark and for even row distribution."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    first,
    last,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from stayline.operators.components import connected_components
from stayline.operators.confusion import area_under_roc, class_histogram
from stayline.operators.duplicates import first_id_per_new_key, find_duplicate_rows
from stayline.operators.numbering import (
    assign_row_numbers,
    sort_into_ranges,
    with_decile,
    with_global_row_number,
)
from stayline.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    RunningTotal,
    with_window_columns,
)
from stayline.operators.orphans import find_distinct_orphans, with_orphan_flag
from stayline.operators.rows import filter_to_range_of
from stayline.operators.skew import salted_join
from stayline.sources.inline import create_arrow_dataframe
from stayline.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the rows have key 7 and a sixth have a null key."""
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice([7, 7, None, *rng.sample(range(40), 3)]),
            rng.choice([None, None, n]),
        )
        for n in range(600)
    ]
    return create_arrow_dataframe(spark, rows, "id bigint, key bigint, value bigint")


@pytest.fixture
def many_skewed(spark, configure):
    """Return a skewed DataFrame large enough to exceed the production thresholds.

    AQE is disabled so that shuffle partitions are not coalesced or split.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    return spark.range(1_200_000).withColumn(
        "key", expr("if(id % 3 = 0, 7, id % 5000)")
    )


def largest_task_share(df, computed_column):
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(computed_column))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    keys = [7, None, *range(20)]
    lookup_df = create_arrow_dataframe(spark, enumerate(keys), "detail bigint, key int")
    salted_df = salted_join(skewed, lookup_df, ["key"], how, row_id=["id"])
    assert "_slice" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, many_skewed):
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS detail")
    assert (
        largest_task_share(many_skewed.join(lookup_df, "key", "left"), "detail") > 0.33
    )
    salted_df = salted_join(many_skewed, lookup_df, ["key"], "left", row_id=["id"])
    assert largest_task_share(salted_df, "detail") < 0.2


def test_salted_join_avoids_shuffling_large_lookup_for_small_batch(spark, skewed):
    lookup_df = spark.range(10, 2_000_000).selectExpr("id AS key", "-id AS detail")
    joined_df = salted_join(skewed, lookup_df, ["key"], "left", row_id=["id"])
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_with_orphan_flag_does_not_shuffle_child_table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    child_df = spark.range(30_000).withColumn("key", expr("nullif(id % 10003, 5)"))
    flagged_df = with_orphan_flag(
        child_df, spark.range(10_000).toDF("key"), "is_orphan", "id"
    )
    assert "hashpartitioning" not in get_physical_plan(flagged_df)
    assert (
        flagged_df.filter("is_orphan = ifnull(key >= 10000, false)").count() == 30_000
    )


def test_find_distinct_orphans_broadcasts_only_orphan_keys(
    spark, configure, row_counts
):
    configure("spark.sql.autoBroadcastJoinThreshold", "200k")
    child_df = spark.range(10_003).withColumn("key", col("id"))
    orphans_df = find_distinct_orphans(child_df, spark.range(10_000).toDF("key"), "id")
    assert to_sorted_tuples(orphans_df, "id") == [(10_000,), (10_001,), (10_002,)]
    assert [
        count for _, count in row_counts("BroadcastExchange", "number of output rows")
    ] == [3]


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="copied lookup rows"):
        salted_join(skewed, skewed, ["key"], "full", row_id=["id"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("group", [["key"], []])
def test_with_window_columns_matches_plain_window_functions(skewed, group):
    value = col("value")
    window = Window.partitionBy(*group).orderBy("id")
    # Values are so sparse that most ranges are all null and must carry one over from another range.
    sparse_value = when(value % 50 == 0, value)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_columns = {
        "total": F.sum(coalesce(value, lit(0))).over(window),
        "previous": last(sparse_value, ignorenulls=True).over(preceding_window),
        "next": first(sparse_value, ignorenulls=True).over(following_window),
    }
    actual_df = with_window_columns(
        skewed,
        group,
        ["id"],
        total=RunningTotal(value),
        previous=PreviousNonNull(sparse_value),
        next=NextNonNull(sparse_value),
    )
    assert "_carried_total" in get_physical_plan(actual_df)
    assert_same_rows(actual_df, skewed.withColumns(expected_columns))


def test_with_window_columns_distributes_large_group_across_partitions(many_skewed):
    running_count_df = with_window_columns(
        many_skewed, ["key"], ["id"], n=RunningTotal(lit(1))
    )
    assert largest_task_share(running_count_df, "n") < 0.2


def test_global_row_numbers_are_consecutive_and_avoid_single_partition(many_skewed):
    numbered_df = with_global_row_number(many_skewed, ["id"], "position")
    assert numbered_df.filter("position != id + 1").isEmpty()
    assert largest_task_share(numbered_df, "position") < 0.2


def test_row_numbers_are_consecutive_after_filtering(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(1_000).repartition(3)
    ranges_df = sort_into_ranges(df.filter("id >= 500 AND id % 2 = 0"), ["id"])
    expected = {n: position for position, n in enumerate(range(500, 1_000, 2), 1)}
    numbered_df = df.join(
        assign_row_numbers(materialize(ranges_df, "example"), "position"), "id", "left"
    )
    assert to_sorted_tuples(numbered_df) == [(n, expected.get(n)) for n in range(1_000)]


def test_with_decile_breaks_ties_by_id(spark):
    df = spark.range(20).withColumn("value", expr("if(id = 19, 1, 0)"))
    expected = [(n, (n + 1) % 20 // 2 + 1) for n in range(20)]
    assert to_sorted_tuples(with_decile(df, "value", "id"), "id", "decile") == expected


def test_range_filter_is_pushed_down_and_returns_no_rows_for_empty_range(spark):
    history_df = materialize(spark.range(10), "example")
    filtered_df = filter_to_range_of(history_df, spark.range(3, 6, 2), "id")
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,5)" in get_physical_plan(
        filtered_df
    )
    assert to_sorted_tuples(filtered_df) == [(3,), (4,), (5,)]
    assert to_sorted_tuples(filter_to_range_of(history_df, spark.range(0), "id")) == []


def test_deduplication_ignores_null_keys(spark):
    df = create_arrow_dataframe(
        spark, enumerate(["a", None, "b", "a", None, "c"]), "id bigint, key string"
    )
    duplicates_df = find_duplicate_rows(df, ["key"], "id")
    assert to_sorted_tuples(duplicates_df, "id", "first_id", "occurrences") == [
        (0, 0, 2),
        (3, 0, 2),
    ]
    existing_df = create_arrow_dataframe(spark, zip(["b", "z", None]), "key string")
    assert to_sorted_tuples(first_id_per_new_key(df, existing_df, ["key"], "id")) == [
        (0,),
        (5,),
    ]


@pytest.mark.parametrize("links_per_batch", ["7", "10000"])
def test_connected_components_handles_chain_star_and_ring_graphs(
    spark, configure, links_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    nodes = random.Random(1).sample(range(-500, 500), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:]
    edges = [
        *pairwise(chain),
        *product(star[:1], star),
        *pairwise(ring * 2),
        (900, 900),
    ]
    components_df = connected_components(
        create_arrow_dataframe(spark, edges, "a bigint, b bigint")
    )
    components = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, (chain, star, ring))
    )
    assert all(component_id in members for component_id, members in components)


@pytest.mark.usefixtures("as_if_large")
def test_area_under_roc_matches_pairwise_comparison(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(60) + 10 * (n % 3 == 0), n % 3 == 0) for n in range(300)]
    positives, negatives = (
        [s for s, label in rows if label is target] for target in (True, False)
    )
    pair_scores = [(p > n) + (p == n) / 2 for p, n in product(positives, negatives)]
    scored_df = create_arrow_dataframe(
        spark, [*rows, (None, True)], "score int, label boolean"
    )
    auc_df = area_under_roc(
        class_histogram(scored_df, [], "score", col("label")), [], "score"
    )
    assert auc_df.first().auc == pytest.approx(sum(pair_scores) / len(pair_scores))
