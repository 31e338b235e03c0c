"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the lowest-hash node among itself and its neighbours. This
shrinks any graph by a constant factor, so even a long chain needs few iterations. Before the
shuffle, each batch of edges is replaced by star graphs that connect the same nodes, much like a
map-side combine. Iteration stops when no edges remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from stayline.operators.skew import salted_join
from stayline.sources.scratch import materialize, workspace
from stayline.sources.shipping import ship_package


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges between bigint nodes `a` and `b`.

    A component's id is one of its node ids. Nodes that have only self-loops are excluded.
    """
    ship_package(edges.sparkSession)
    with workspace(edges.sparkSession) as checkpoint:
        edges = checkpoint(_deduplicate_edges(edges))
        mappings = []
        while not mappings or not edges.isEmpty():
            star_edges = checkpoint(_build_star_edges(edges, seed=len(mappings)))
            mapping = checkpoint(_min_hash_neighbours(star_edges, seed=len(mappings)))
            mappings.append(mapping)
            edges = checkpoint(
                _deduplicate_edges(
                    _relabel_nodes(
                        _relabel_nodes(star_edges, "a", mapping), "b", mapping
                    )
                )
            )
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = checkpoint(_relabel_nodes(mapping, "component", components))
        return materialize(components, "components")


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each zero-indexed node with the lowest node it reaches within one batch of edges."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _build_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Connect each node `b` to `a`, the lowest-hash node that it reaches within its batch."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, hash_a, hash_b = (column.to_numpy() for column in batch.columns)
            hashes = np.concatenate([hash_a, hash_b])
            _, first_indices, ranks = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            roots = nodes[label_local_components(len(nodes), *np.split(ranks, 2))]
            yield pa.record_batch(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )

    # For a given seed, xxhash64 has no collisions between bigints.
    hashes = (
        xxhash64(lit(seed), endpoint).alias(f"hash_{endpoint}") for endpoint in "ab"
    )
    return edges.select("a", "b", *hashes).mapInArrow(
        contract_batches, "a bigint, b bigint"
    )


def _min_hash_neighbours(star_edges: DataFrame, seed: int) -> DataFrame:
    return (
        star_edges.select(explode(array("a", "b")).alias("node"), "a")
        .groupBy("node")
        .agg(min_by("a", xxhash64(lit(seed), "a")).alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.select(
        col("node").alias(node_col), col("component").alias("_name")
    )
    joined_df = salted_join(df, lookup_df, [node_col], "left", row_id=df.columns)
    return joined_df.withColumn(node_col, coalesce("_name", node_col)).drop("_name")
