"""Verify similarity join candidates without materializing the candidate pairs.

A join assigns each node (a distinct text or vector) to one group on the build side (`RESIDENT`) and
to any number of groups on the probe side (`VISITOR`). Both sides of each group are split into
blocks. A tile pairs one build block with one probe block, and a single task compares them as a
matrix. The task emits only an edge count and one spanning tree edge per node, regardless of how
many edges the tile has.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stayline.llm.frames import map_batches, align_batches_to_groups
from stayline.operators.components import connected_components, label_local_components
from stayline.operators.skew import salted_join
from stayline.sources.scratch import Materializer

RESIDENT, VISITOR = 0, 1
# Self-join role: a build-side node that also probes its own group, with each pair counted once.
NEIGHBOUR_ROLE = 2

Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

_TILE_KEY = ["group", "row", "column"]


def verify_in_tiles(
    assignments: DataFrame, nodes: DataFrame, compare: Comparison, store: Materializer
) -> DataFrame:
    """Return each tile's matched nodes: `node`, its edge count `links` and its local root `hub`.

    `assignments` has `group`, `node`, `role` and `load`, the fraction of a block the node fills.
    `nodes` has `node`, `copies` and any columns that `compare` needs to decide which build and
    probe pairs match. An edge counts once for each copy of the other node.
    """
    is_build_side = col("role") == RESIDENT
    grid_sizes = assignments.groupBy("group").agg(
        ceil(F.sum(when(is_build_side, col("load")))).alias("rows"),
        ceil(F.sum(when(~is_build_side, col("load")))).alias("columns"),
    )
    with_grid_sizes = salted_join(
        assignments, store(grid_sizes.dropna()), ["group"], "inner", row_id=["node"]
    )

    def explode_block_ids(count_col: str, is_partitioned: Column) -> Column:
        hashed_block = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(is_partitioned, hashed_block).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch, bounds in align_batches_to_groups(batches, *_TILE_KEY):
            build_counts = np.add.reduceat(
                batch["role"].to_numpy() == RESIDENT, bounds[:-1]
            )
            tiles = zip(
                bounds.tolist(),
                (bounds[:-1] + build_counts).tolist(),
                bounds[1:].tolist(),
            )
            edges = [
                _compute_tile_edges(batch[start:mid], batch[mid:end], compare)
                for start, mid, end in tiles
                if start < mid < end
            ]
            if edges:
                yield dict(zip(("node", "links", "hub"), np.concatenate(edges, axis=1)))

    tiled = (
        nodes.join(with_grid_sizes.drop("load").hint("shuffle_hash"), "node")
        .withColumn("row", explode_block_ids("rows", is_build_side))
        .withColumn("column", explode_block_ids("columns", ~is_build_side))
        .drop("rows", "columns")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "role")
    )
    return map_batches(tiled, verify_batches, "node bigint, links bigint, hub bigint")


def compute_clique_edges(
    members: DataFrame, clique_keys: list[str], store: Materializer
) -> DataFrame:
    """Like `verify_in_tiles`, for nodes known to match all others with the same `clique_keys`."""
    totals = members.groupBy(*clique_keys).agg(
        F.sum("copies").alias("all"), F.min("node").alias("hub")
    )
    with_totals = salted_join(
        members, store(totals), clique_keys, "inner", row_id=["node"]
    )
    return with_totals.select(
        "node", (col("all") - col("copies")).alias("links"), "hub"
    )


def with_duplicate_clusters(
    nodes: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Add each node's edge count and cluster representative.

    `n_links` includes the node's own duplicates. `leader` is the minimum `first` in its connected
    component.
    """
    edges = store(edges)
    components = connected_components(edges.selectExpr("node AS a", "hub AS b"))
    edge_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    matched_nodes = store(
        components.join(edge_counts, "node").join(nodes.select("node", "first"), "node")
    )
    leaders = store(
        matched_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    )
    with_leaders = salted_join(
        matched_nodes.drop("first"), leaders, ["component"], "inner", row_id=["node"]
    )
    return nodes.join(with_leaders, "node", "left").select(
        *nodes.columns,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("leader", "first").alias("leader"),
    )


def _compute_tile_edges(
    build_block: pa.RecordBatch, probe_block: pa.RecordBatch, compare: Comparison
) -> np.ndarray:
    build_ids = build_block["node"].to_numpy()
    probe_ids = probe_block["node"].to_numpy()
    rows, columns = np.nonzero(compare(build_block, probe_block))
    is_unique_pair = (probe_block["role"].to_numpy()[columns] == VISITOR) | (
        build_ids[rows] < probe_ids[columns]
    )
    rows = rows[is_unique_pair]
    columns = columns[is_unique_pair]
    nodes, node_indices = np.unique(
        np.concatenate([build_ids, probe_ids]), return_inverse=True
    )
    src = node_indices[rows]
    dst = node_indices[len(build_ids) + columns]
    edge_counts = np.zeros(len(nodes), np.int64)
    np.add.at(edge_counts, src, probe_block["copies"].to_numpy()[columns])
    np.add.at(edge_counts, dst, build_block["copies"].to_numpy()[rows])
    return np.array(
        [nodes, edge_counts, nodes[label_local_components(len(nodes), src, dst)]]
    )[:, edge_counts > 0]
