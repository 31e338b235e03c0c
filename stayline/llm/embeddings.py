"""Find near-duplicate embeddings using an inverted multi-index.

The index is fitted on a bounded sample and broadcast. Each distinct vector is then assigned to one
cell within its label and probes the nearest other cells. Candidate pairs are verified with exact
cosine similarity, so there are no false positives, and `target_recall` controls the miss rate.

Dense clusters of near duplicates skip pairwise comparison. By the triangle inequality, vectors that
are close enough to the cluster centre are all linked to each other, so they only need counting.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from stayline.llm.arrays import counts_to_run_ids, concat_ranges
from stayline.llm.frames import (
    sample_within_budget,
    map_batches,
    temp_column_name,
    hash128,
)
from stayline.llm.multi_index import NO_DENSE_CLUSTER, MultiIndex, l2_normalize
from stayline.llm.tiles import (
    NEIGHBOUR_ROLE,
    RESIDENT,
    VISITOR,
    Comparison,
    compute_clique_edges,
    verify_in_tiles,
    with_duplicate_clusters,
)
from stayline.operators.skew import salted_join
from stayline.sources.scratch import Materializer, materialize, workspace

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.98
# Approximate total number of vector components sampled to fit the index (16 MB of doubles).
SAMPLE_COMPONENTS = 2_000_000
# Codebooks are sized for this many vectors per cell in the largest label, within the bounds below.
VECTORS_PER_CELL = 512
MIN_CODES, MAX_CODES = 8, 1_024
# Approximate number of vectors in each block of a tile.
BLOCK_VECTORS = 1_024

_VECTOR_BATCH_SIZE = 2_000


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    target_recall: float = TARGET_RECALL,
    sample_components: int = SAMPLE_COMPONENTS,
    seed: int = 0,
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows of `vec_id`, `embedding` and `label`.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least `threshold`. `component_id` is the smallest id in the connected component, and
    `kept` flags the rows with that id.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Identical vectors and duplicate rows are always linked. Null ids
    sort last and are never kept in preference to a non-null id.
    """
    with workspace(embeddings.sparkSession) as store:
        nodes = store(_deduplicate_vectors(embeddings))
        index = _fit_index(nodes, threshold, target_recall, sample_components, seed)
        vectors = nodes.select("node", "copies", "kind", "embedding")
        probes = store(_assign_probe_cells(nodes, index))
        edges = verify_in_tiles(
            _seats(probes, store), vectors, _make_cosine_comparison(threshold), store
        )
        dense_nodes = probes.filter(
            (F.col("role") == RESIDENT) & (F.col("crowd") != NO_DENSE_CLUSTER)
        )
        edges = edges.union(compute_clique_edges(dense_nodes, ["kind", "crowd"], store))
        clusters = with_duplicate_clusters(
            nodes.select("node", "digest", "copies", "first"), edges, store
        )
        clusters = materialize(
            clusters.select("digest", "n_links", "leader"), "vector-classes"
        )
    digest_col = temp_column_name()
    cluster_col = temp_column_name()
    lookup = clusters.select("digest", struct("n_links", "leader")).toDF(
        digest_col, cluster_col
    )
    keyed_df = embeddings.withColumn(
        digest_col, when(_is_valid_vector(), _vector_digest())
    )
    joined_df = salted_join(keyed_df, lookup, [digest_col], "left", row_id=["vec_id"])
    component_id = coalesce(F.col(cluster_col)["leader"], "vec_id")
    return joined_df.withColumns(
        {
            "n_links": coalesce(F.col(cluster_col)["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }
    ).drop(digest_col, cluster_col)


def measure_recall(
    linked_df: DataFrame, threshold: float = COSINE_THRESHOLD, every: int = 50
) -> float:
    """Return the fraction of true links found by `find_near_duplicate_vectors`, or 1 if none exist.

    Rows whose id is divisible by `every` are compared, in blocks, with all rows of the same label.
    """
    valid_df = linked_df.filter(_is_valid_vector()).select(
        "vec_id", "embedding", _blocking_key(), "n_links"
    )
    with workspace(linked_df.sparkSession) as store:
        corpus = store(valid_df.withColumn("node", monotonically_increasing_id()))
        # Each query gets its own node id, so it also matches its source row.
        queries = corpus.filter(F.col("vec_id") % every == 0).withColumn(
            "node", -1 - F.col("node")
        )
        nodes = corpus.union(queries).withColumn("copies", lit(1))
        assignments = nodes.select(
            F.col("kind").alias("group"),
            "node",
            when(F.col("node") < 0, VISITOR).otherwise(RESIDENT).alias("role"),
            lit(1 / BLOCK_VECTORS).alias("load"),
        )
        edges = verify_in_tiles(
            assignments, nodes, _make_cosine_comparison(threshold), store
        )
        num_matches = (
            edges.filter(F.col("node") < 0).agg(F.sum("links")).first()[0] or 0
        )
        num_queries, num_found = queries.agg(count("*"), F.sum("n_links")).first()
    return num_found / (num_matches - num_queries) if num_matches > num_queries else 1.0


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _vector_digest() -> Column:
    return struct(*hash128("label", "embedding"))


def _blocking_key() -> Column:
    """Hash the label and dimension, which two vectors must share to be compared."""
    return xxhash64("label", size("embedding")).alias("kind")


def _deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        embeddings.filter(_is_valid_vector())
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
        .select("*", _vector_digest().alias("digest"), _blocking_key())
        .withColumn("node", monotonically_increasing_id())
    )


def _fit_index(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    sample_components: int,
    seed: int,
) -> MultiIndex:
    max_group_size = nodes.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    num_codes = min(
        max(math.ceil(math.sqrt(max_group_size / VECTORS_PER_CELL)), MIN_CODES),
        MAX_CODES,
    )
    sample = sample_within_budget(
        nodes.select("embedding"), size("embedding"), sample_components
    )
    vectors = sample.toArrow().sort_by("draw")["embedding"].combine_chunks()
    if len(vectors):
        most_common_dim = int(np.bincount(vectors.value_lengths().to_numpy()).argmax())
        matrix = _to_unit_matrix(vectors, most_common_dim)
    else:
        matrix = np.ones((1, 1))
    return MultiIndex(matrix, num_codes, threshold, target_recall, seed)


def _to_unit_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return L2-normalized rows of `width`, zero-padding short vectors and wrapping long ones."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    if (lengths == width).all():
        return l2_normalize(values.reshape(-1, width))
    matrix = np.zeros((len(vectors), width))
    np.add.at(
        matrix, (counts_to_run_ids(lengths), concat_ranges(0, lengths) % width), values
    )
    return l2_normalize(matrix)


def _assign_probe_cells(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Assign home and probe cells, skipping lower-numbered cells so no pair is compared twice."""
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch[start : start + _VECTOR_BATCH_SIZE]
                vectors = _to_unit_matrix(
                    chunk["embedding"], broadcast_index.value.dimensions
                )
                cells = broadcast_index.value.nearest_cells(vectors)
                cells = np.column_stack([cells[:, 0], cells])
                roles = np.array(
                    [RESIDENT, NEIGHBOUR_ROLE, *[VISITOR] * (cells.shape[1] - 2)],
                    np.int32,
                )
                row, col = np.nonzero(cells >= cells[:, :1])
                dim_matches = (
                    chunk["embedding"].value_lengths().to_numpy() == vectors.shape[1]
                )
                cluster_ids = np.where(
                    dim_matches,
                    broadcast_index.value.crowd_of(vectors),
                    NO_DENSE_CLUSTER,
                )
                probes = {
                    "crowd": cluster_ids[row],
                    "cell": cells[row, col],
                    "role": roles[col],
                }
                yield probes | {
                    name: chunk[name].take(row) for name in passthrough_cols
                }

    passthrough_cols = "node", "kind", "copies"
    bigint_ddl = ", ".join(
        f"{name} bigint" for name in (*passthrough_cols, "crowd", "cell")
    )
    return map_batches(
        nodes.select(*passthrough_cols, "embedding"),
        assign_cells,
        f"{bigint_ddl}, role int",
    )


def _seats(probes: DataFrame, store: Materializer) -> DataFrame:
    """Assign vectors to comparison groups.

    Each cell has one group per dense cluster and one for its remaining vectors. Members of a dense
    cluster never probe that cluster's own groups.
    """
    is_resident = F.col("role") == RESIDENT
    cluster = F.col("crowd")
    target = F.col("host")
    targets = store(
        probes.filter(is_resident)
        .select("kind", "cell", cluster.alias("host"))
        .distinct()
    )
    in_group = when(is_resident, cluster == target).otherwise(
        (cluster != target) | (cluster == NO_DENSE_CLUSTER)
    )
    group_key = xxhash64("kind", "cell", "host")
    load = lit(1 / BLOCK_VECTORS)
    return (
        salted_join(probes, targets, ["kind", "cell"], "inner", row_id=["node"])
        .filter(in_group)
        .select(group_key.alias("group"), "node", "role", load.alias("load"))
    )


def _make_cosine_comparison(threshold: float) -> Comparison:
    def compare(indexed: pa.RecordBatch, queries: pa.RecordBatch) -> np.ndarray:
        sides = indexed["embedding"], queries["embedding"]
        width = max(side.value_lengths().to_numpy().max() for side in sides)
        indexed_matrix, query_matrix = (_to_unit_matrix(side, width) for side in sides)
        same_blocking_key = np.equal.outer(
            indexed["kind"].to_numpy(), queries["kind"].to_numpy()
        )
        return same_blocking_key & (indexed_matrix @ query_matrix.T >= threshold)

    return compare
