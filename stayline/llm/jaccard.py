"""Exact Jaccard similarity self-join on word shingles, using partition filters (Deng et al., 2015).

Shingles are hash-partitioned into segments, with more segments for larger sets. If two sets differ
in at most H shingles and a budget of H + 1 units is allocated across the segments, then by the
pigeonhole principle some segment differs in fewer shingles than it has units. A segment with one
unit must match exactly, and one with two must match after at most one deletion. The segments and
their one-deletion neighbourhoods are therefore indexed, each set allocates its budget to the
shortest inverted lists, and the resulting candidates are verified. There are no false negatives.

Identical sets are deduplicated into a single node. Most sets are pruned before indexing, because
more than H of their segments occur in no other set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from stayline.llm.arrays import slices_by_size
from stayline.llm.frames import (
    hint_hash_join,
    map_batches,
    bloom_prefilter,
    repartition_small_input,
    row_key,
    make_text_udf,
    temp_column_name,
    join_results,
)
from stayline.llm.shingles import ShinglePartitioner, Sets
from stayline.llm.tiles import (
    NEIGHBOUR_ROLE,
    RESIDENT,
    VISITOR,
    compute_clique_edges,
    verify_in_tiles,
    with_duplicate_clusters,
)
from stayline.llm.words import CHUNK_BYTES, to_utf8_bytes, iter_chunk_slices
from stayline.operators.skew import salted_join
from stayline.sources.scratch import Materializer, materialize, workspace

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PCT = 80
# Approximate limits on the sets and shingles in one block of a tile, whichever is reached first.
BLOCK_SETS = 512
SHINGLES_PER_BLOCK = 500_000
# Cost multiplier for an empty subset's inverted list, since sharing one implies no actual overlap.
EMPTY_SUBSET_COST = 1_000

_DIGEST_COLUMNS = ["high", "low"]
_INVERTED_LIST_KEYS = ["signature", "whole"]


def jaccard_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_pct: int = SIMILARITY_THRESHOLD_PCT,
    count_links: bool = True,
) -> DataFrame:
    """Add `n_shingles`, `component_id`, `kept` and, with `count_links`, the exact `n_links`.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set
    of distinct shingles, or by a single shingle of all its words if it is too short. Shingles are
    compared by 64-bit hash. Two documents are linked if their Jaccard similarity is at least
    `similarity_pct` percent. `component_id` is the smallest id in the connected component, and
    `kept` flags the document with that id.

    Null, empty and blank texts have no links and are kept. Duplicate rows are linked to each other
    and get the same result. Rows that share only an id are separate documents, and null ids sort
    last. Disabling `count_links` makes large near-duplicate clusters much cheaper to process.
    """
    join = _JaccardJoin(ShinglePartitioner(similarity_pct), shingle_words, count_links)
    with workspace(documents.sparkSession) as store:
        clusters = materialize(join.classes(documents, store), "jaccard-classes")
    joined = join_results(
        documents, clusters if count_links else clusters.drop("n_links")
    )
    is_unmatched = col("kept").isNull()
    defaults = {
        "n_shingles": 0,
        "n_links": 0,
        "component_id": col("doc_id"),
        "kept": True,
    }
    return joined.withColumns(
        {
            name: when(is_unmatched, value).otherwise(col(name))
            for name, value in defaults.items()
            if count_links or name != "n_links"
        }
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_pct: int = SIMILARITY_THRESHOLD_PCT,
) -> DataFrame:
    """Return the row with the smallest id in each `jaccard_classes` cluster, unchanged."""
    join = _JaccardJoin(
        ShinglePartitioner(similarity_pct), shingle_words, count_links=False
    )
    keep_col = temp_column_name()
    with workspace(documents.sparkSession) as store:
        linked = join.classes(documents, store).filter(col("n_links") > 0)
        keep_flags = materialize(
            linked.select("key", col("kept").alias(keep_col)), "near-copies"
        )
    flagged = join_results(documents, keep_flags)
    representatives = flagged.filter(keep_col).dropDuplicates(["doc_id", "text"])
    return flagged.filter(col(keep_col).isNull()).union(representatives).drop(keep_col)


class _JaccardJoin:
    """The stages of the similarity join, defined in the order that `classes` runs them."""

    def __init__(
        self, partitioner: ShinglePartitioner, width: int, count_links: bool
    ) -> None:
        self.partition = partitioner
        self.width = width
        self.count_links = count_links
        self.percent = partitioner.similarity_pct

    def classes(self, documents: DataFrame, store: Materializer) -> DataFrame:
        """Return the cluster assignment for each `key` whose text has at least one word."""
        texts = repartition_small_input(documents.select("doc_id", "text"))
        texts = texts.select(row_key().alias("key"), "text")
        summaries = store(self._described(texts))
        sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
        sets = store(
            summaries.groupBy(*_DIGEST_COLUMNS, "size", "lowest_band", "band")
            .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
            .withColumn("node", monotonically_increasing_id())
        )
        candidates = store(
            self._with_shingles(store(self._suspects(texts, sets)), texts)
        )
        entries = self._entries(self._index(candidates, store), store)
        members = self._grouped(entries, candidates, store)
        edges = verify_in_tiles(
            store(self._seats(entries, members, store)),
            candidates.select("node", "copies", "shingles"),
            self._compare,
            store,
        )
        edges = edges.union(
            compute_clique_edges(members.filter("core"), ["home"], store)
        )
        clusters = with_duplicate_clusters(sets, edges, store)
        clusters = store(clusters.select(*_DIGEST_COLUMNS, "n_links", "leader"))
        summaries = summaries.select("key", "size", *_DIGEST_COLUMNS).distinct()
        return salted_join(
            summaries, clusters, _DIGEST_COLUMNS, "inner", row_id=["key"]
        ).select(
            "key",
            col("size").alias("n_shingles"),
            col("leader.key.doc_id").alias("component_id"),
            "n_links",
            (col("key") == col("leader.key")).alias("kept"),
        )

    def _described(self, texts: DataFrame) -> DataFrame:
        names = [*_DIGEST_COLUMNS, "size", "lowest_band", "band"]

        def summarize_sets(chunk: list[bytes]) -> pa.Array:
            sets = Sets.of_texts(chunk, self.width)
            columns = [*sets.digests(), sets.sizes, *self.partition.bands(sets.sizes)]
            return pa.StructArray.from_arrays(columns, names)

        fields = ", ".join(f"{name} bigint" for name in names)
        summary = make_text_udf(
            texts.sparkSession, summarize_sets, f"struct<{fields}>"
        )("text")
        return texts.select("key", inline(array(summary))).filter(col("size") > 0)

    def _distance(self, size: Column) -> Column:
        return floor(size * (100 - self.percent) / self.percent)

    def _suspects(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return candidate sets: those with too few unique segments in some band to be pruned."""

        def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"]):
                    chunk_sets = Sets.of_texts(
                        to_utf8_bytes(batch["text"][chunk]), self.width
                    )
                    full_segments = next(self.partition.subsets(chunk_sets))
                    owners = (
                        chunk_sets.digests()[0][full_segments.sets]
                        ^ full_segments.bands
                    )
                    yield {"signature": full_segments.signatures, "owner": owners}

        unshared_counts = (
            map_batches(
                texts.select("text"),
                compute_signatures,
                "signature bigint, owner bigint",
            )
            .groupBy("signature")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
            .filter(col("owner") == col("other"))
            .groupBy("owner")
            .agg(count("*").alias("unshared"))
        )
        band_max_size = lit(self.partition.tops.tolist())[col("band").cast("int")]
        # If two sets collide on the 64-bit owner hash, the count is invalid, so neither is pruned.
        has_collision = count("*").over(Window.partitionBy("owner")) > 1
        return (
            sets.withColumn("band", explode(sequence("lowest_band", "band")))
            .withColumn("owner", col("high").bitwiseXOR(col("band")))
            .join(unshared_counts, "owner", "left")
            .withColumn("unshared", when(~has_collision, col("unshared")))
            .filter(
                coalesce("unshared", lit(0))
                <= self._distance(least("size", band_max_size))
            )
            .select("node", "copies", "size", "first.key")
            .distinct()
        )

    def _with_shingles(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        def compute_shingles(chunk: list[bytes]) -> pa.Array:
            return Sets.of_texts(chunk, self.width).to_arrow()

        shingles = make_text_udf(texts.sparkSession, compute_shingles, "array<bigint>")(
            "text"
        )
        prefiltered = bloom_prefilter(texts, candidates, "key.doc_id")
        candidate_texts = (
            prefiltered.join(hint_hash_join(candidates), "key").drop("key").distinct()
        )
        return candidate_texts.withColumn("shingles", shingles).drop("text")

    def _index(self, candidates: DataFrame, store: Materializer) -> DataFrame:
        """Build an inverted index of the subsets that match another subset.

        Each posting carries the lengths of its signature's two lists: full segments (`wholes`) and
        one-deletion variants (`others`). `surplus` is how many of its two units per segment the set
        can leave unallocated. It is null outside the set's own band, where the set is indexed but
        does not probe.
        """

        def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                for chunk in slices_by_size(batch["size"].to_numpy(), CHUNK_BYTES // 8):
                    sets = Sets.from_arrow(batch["shingles"][chunk])
                    nodes, (_, own_bands) = batch["node"][chunk], self.partition.bands(
                        sets.sizes
                    )
                    required_units = self.partition.distance(sets.sizes) + 1
                    surplus = 2 * self.partition.counts[own_bands] - required_units
                    for is_whole, subsets in zip(
                        (True, False), self.partition.subsets(sets)
                    ):
                        in_other_band = subsets.bands != own_bands[subsets.sets]
                        yield {
                            "signature": subsets.signatures,
                            "whole": np.full(len(subsets.sets), is_whole),
                            "node": nodes.take(subsets.sets),
                            "segment": subsets.segments,
                            "surplus": pa.array(
                                surplus[subsets.sets], mask=in_other_band
                            ),
                        }

        postings = map_batches(
            candidates,
            emit_postings,
            "signature bigint, whole boolean, node bigint, segment bigint, surplus bigint",
        )
        list_lengths = store(
            postings.groupBy("signature")
            .agg(
                count_if("whole").alias("wholes"),
                count_if(~col("whole")).alias("others"),
            )
            .filter((col("wholes") > 0) & (col("wholes") + col("others") > 1))
        )
        return store(
            salted_join(
                postings,
                hint_hash_join(list_lengths),
                ["signature"],
                "inner",
                row_id=["node"],
            )
        )

    def _entries(self, index: DataFrame, store: Materializer) -> DataFrame:
        """Return the probing (`searching`) and indexed nodes of each probed inverted list."""
        cost_factor = when(col("signature") % 2 != 0, EMPTY_SUBSET_COST).otherwise(1)

        def make_lookup(unit: int, whole: bool, length: Column) -> Column:
            fields = {
                "unit": lit(unit),
                "whole": lit(whole),
                "cost": length * cost_factor,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        # A segment's first unit finds identical segments. Its second finds segments with one extra
        # shingle and, through its own one-deletion variants, those with one fewer.
        whole_count = col("wholes")
        deletion_count = col("others")
        segment_lookups = array(
            make_lookup(1, True, whole_count - 1), make_lookup(2, False, deletion_count)
        )
        deletion_lookups = array(make_lookup(2, True, whole_count))
        lookups = (
            index.filter(col("surplus").isNotNull())
            .select(
                "node",
                "segment",
                "surplus",
                "signature",
                inline(when(col("whole"), segment_lookups).otherwise(deletion_lookups)),
            )
            .repartition("node")
        )
        # Skip the most expensive units. Cost is cumulative, since a second unit requires the first.
        cumulative_cost = F.sum("cost").over(
            Window.partitionBy("node", "segment").orderBy("unit")
        )
        cost_desc_window = Window.partitionBy("node").orderBy(
            desc("so_far"), "segment", desc("unit")
        )
        probes = store(
            lookups.withColumn("so_far", cumulative_cost)
            .withColumn("place", dense_rank().over(cost_desc_window))
            .filter((col("place") > col("surplus")) & (col("cost") > 0))
            .select(*_INVERTED_LIST_KEYS, "node")
        )
        probed_lists = probes.select(*_INVERTED_LIST_KEYS).distinct()
        postings = salted_join(
            index, probed_lists, _INVERTED_LIST_KEYS, "left_semi", row_id=["node"]
        )
        postings = postings.select(
            *_INVERTED_LIST_KEYS, "node", lit(False).alias("searching")
        )
        return store(postings.union(probes.withColumn("searching", lit(True))))

    def _grouped(
        self, entries: DataFrame, candidates: DataFrame, store: Materializer
    ) -> DataFrame:
        """Assign each candidate a `home` and a `group` within that home.

        `home` is the most common minimum node id across the candidate's inverted lists. A home with
        more than `BLOCK_SETS` members is split into two groups. The `core` group holds the members
        close enough to the most representative one to skip pairwise comparison with each other.
        Within half the distance threshold they are all linked, by the triangle inequality, and
        within the full threshold they are at least in the same connected component.
        """
        is_posting = ~col("searching")
        aggregates = F.min("node").alias("home"), count_if(is_posting).alias("length")
        list_stats = store(entries.groupBy(*_INVERTED_LIST_KEYS).agg(*aggregates))
        homes = store(
            salted_join(
                entries, list_stats, _INVERTED_LIST_KEYS, "inner", row_id=["node"]
            )
            .groupBy("node")
            .agg(
                mode("home", deterministic=True).alias("home"),
                F.sum(when(col("whole") & is_posting, col("length"))).alias(
                    "agreement"
                ),
            )
        )
        centre_nodes = (
            homes.groupBy("home")
            .agg(
                count("*").alias("members"),
                F.max(struct("agreement", "node")).alias("best"),
            )
            .filter(col("members") > BLOCK_SETS)
            .select("home", "best.node")
        )
        centres = store(
            centre_nodes.join(candidates, "node").selectExpr(
                "home", "shingles AS centre"
            )
        )
        members = homes.join(candidates, "node")
        members = salted_join(members, centres, ["home"], "left", row_id=["node"])
        overlap = F.size(array_intersect("shingles", "centre")).cast("bigint")
        union_size = col("size") + F.size("centre") - overlap
        doubled_threshold_pct = (
            100 + self.percent if self.count_links else 2 * self.percent
        )
        is_core = col("centre").isNotNull() & (
            200 * overlap >= doubled_threshold_pct * union_size
        )
        load = greatest(lit(1 / BLOCK_SETS), col("size") / SHINGLES_PER_BLOCK)
        return store(
            members.select(
                "node", "copies", "home", is_core.alias("core"), load.alias("load")
            )
            .withColumn("load", least("load", lit(1.0)))
            .withColumn("group", 2 * col("home") + col("core").cast("int"))
        )

    def _seats(
        self, entries: DataFrame, members: DataFrame, store: Materializer
    ) -> DataFrame:
        """Assign tile roles. When one group probes another, replicate the smaller to the larger."""
        group_weights = members.groupBy("group").agg(F.sum("load").alias("weight"))
        weighted_members = salted_join(
            members, store(group_weights), ["group"], "inner", row_id=["node"]
        )
        group_entries = store(
            entries.join(weighted_members.select("node", "weight", "group"), "node")
            .select(
                *_INVERTED_LIST_KEYS,
                "searching",
                struct("weight", "group").alias("party"),
            )
            .distinct()
        )
        postings = group_entries.filter(~col("searching")).select(
            *_INVERTED_LIST_KEYS, col("party").alias("found")
        )
        group_pairs = store(
            group_entries.filter("searching")
            .join(postings, _INVERTED_LIST_KEYS)
            .select(
                least("party", "found")["group"].alias("group"),
                greatest("party", "found")["group"].alias("host"),
            )
            .distinct()
        )
        is_same_group = col("group") == col("host")
        role = when(is_same_group, NEIGHBOUR_ROLE).otherwise(VISITOR)
        replicas = salted_join(
            members, group_pairs, ["group"], "inner", row_id=["node"]
        )
        replicas = replicas.filter(~(is_same_group & col("core"))).select(
            "host", "node", "load", role
        )
        return members.select(
            "group", "node", "load", lit(RESIDENT).alias("role")
        ).union(replicas)

    def _compare(
        self, build_batch: pa.RecordBatch, probe_batch: pa.RecordBatch
    ) -> np.ndarray:
        build_sets, probe_sets = (
            Sets.from_arrow(side["shingles"]) for side in (build_batch, probe_batch)
        )
        overlap = build_sets.overlaps(probe_sets)
        return 100 * overlap >= self.percent * (
            np.add.outer(build_sets.sizes, probe_sets.sizes) - overlap
        )
