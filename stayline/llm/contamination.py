"""Detect and remove benchmark contamination in training text.

The benchmark items are compiled into a suffix automaton, which is broadcast. Each document's words
are streamed through it, so the corpus is scanned once with no shuffle. A benchmark that is too
large to broadcast is split into shards. An extra pass then prefilters the corpus to documents that
may contain an n-gram from any item. Each task builds one shard's automaton and matches it against
blocks of those candidates, so the items are never collected to the driver and the corpus is scanned
at most twice.
"""

import math
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stayline.llm.arrays import find_run_boundaries
from stayline.llm.automaton import SuffixAutomaton
from stayline.llm.frames import (
    map_batches,
    repartition_small_input,
    prepare_workers,
    row_key,
    with_struct_fields,
    join_results,
)
from stayline.llm.sieve import MAX_FILTER_BYTES, build_bloom_filter, prefilter_documents
from stayline.llm.words import WordSpans, alphabet, to_utf8_bytes, iter_chunk_slices
from stayline.sources.scratch import materialize, workspace

WINDOW_WORDS = 13
COVERAGE_THRESHOLD_PCT = 5
# In each Python worker, an automaton uses up to about 100x the size of its items' text in memory.
SHARD_BYTES = 2 * 1024 * 1024
# Approximate number of shard-sized text blocks per task, to amortize building the automaton.
BLOCKS_PER_TASK = 16

_ALPHABET = alphabet(set(range(128)) - set((ascii_letters + digits).encode()))
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
        "clean_text": pa.string(),
    }
)
# Per-document matches aggregated across shards, which the final full-corpus pass builds on.
_MATCH_COLUMNS = "hit_spans", "item_ids", "longest_match"

BenchmarkItem = tuple[str | None, bytes]
Span = tuple[int, int]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_pct: int = COVERAGE_THRESHOLD_PCT,
    shard_bytes: int = SHARD_BYTES,
    sieve_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Match documents against `benchmark` (`item_id`, `text`) and add contamination columns.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A
    word is a hit if it is part of `window` consecutive words that also appear in an item, or part
    of a full match of a shorter item.

    Adds `n_words`, `n_hit`, `hit_spans` (maximal runs of hit words, end exclusive), `longest_match`
    (the longest contiguous match with a single item, in words), `item_ids` (sorted strings),
    `clean_text` (the text with the spans removed) and `contaminated` (whether hits cover at least
    `coverage_pct` percent of the words). `shard_bytes` and `sieve_bytes` limit per-task memory and
    do not affect the result.

    Null and empty texts have no words and are never contaminated. Rows are evaluated independently,
    so ids may be null or duplicated. Items with no words are ignored, items that share an id are
    listed once, and items with a null id produce hits but are not listed.
    """
    documents = repartition_small_input(documents)
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    if _total_text_bytes(items) <= shard_bytes:
        local_items = [
            (item_id, text.encode()) for item_id, text in items.distinct().collect()
        ]
        prematched_df = _with_null_matches(documents)
    else:
        bloom_filter = build_bloom_filter(items, window, _ALPHABET, sieve_bytes)
        candidates = prefilter_documents(
            documents.select("doc_id", "text"), bloom_filter
        )
        local_items = []
        prematched_df = join_results(
            documents, _find_matches(candidates, items, window, shard_bytes)
        )
    matched_df = _with_matches(prematched_df, _BenchmarkShard(local_items, window))
    meets_threshold = 100 * col("n_hit") >= coverage_pct * col("n_words")
    return matched_df.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (col("n_hit") > 0) & meets_threshold,
        }
    )


def _with_null_matches(documents: DataFrame) -> DataFrame:
    types = {name: from_arrow_type(_RESULT_TYPE[name].type) for name in _MATCH_COLUMNS}
    return documents.withColumns(
        {name: lit(None).cast(types[name]) for name in _MATCH_COLUMNS}
    )


def _find_matches(
    candidates: DataFrame, items: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return `_MATCH_COLUMNS` aggregated over all items, with one row per matching `key`."""

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cached_items = shard = None
        for batch in batches:
            for shard_rows, block in zip(batch["shard"], batch["block"]):
                item_ids, texts = shard_rows.values.flatten()
                if (
                    shard_items := list(zip(item_ids.to_pylist(), to_utf8_bytes(texts)))
                ) != cached_items:
                    # Release the previous automaton first so that two are never in memory at once.
                    shard = None
                    cached_items = shard_items
                    shard = _BenchmarkShard(shard_items, window)
                yield from _match_block(shard, *block.values.flatten())

    keyed_df = candidates.select(row_key().alias("key"), "text")
    output_schema = _with_null_matches(keyed_df).drop("text").schema.simpleString()
    with workspace(candidates.sparkSession) as store:
        shards = _batch_by_bytes(
            store(items.distinct()), "shard", shard_bytes, per_task=1
        )
        blocks = _batch_by_bytes(
            store(keyed_df.distinct()), "block", shard_bytes, BLOCKS_PER_TASK
        )
        # One task per pair of partitions; neither side is broadcast or written more than once.
        pairs = shards.hint("shuffle_replicate_nl").crossJoin(blocks)
        aggregations = (
            flatten(collect_list("hit_spans")).alias("hit_spans"),
            flatten(collect_list("item_ids")).alias("item_ids"),
            F.max("longest_match").alias("longest_match"),
        )
        hits = map_batches(pairs, match_blocks, output_schema)
        return materialize(hits.groupBy("key").agg(*aggregations), "benchmark-hits")


def _total_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def _batch_by_bytes(
    df: DataFrame, output_col: str, batch_bytes: int, per_task: int
) -> DataFrame:
    """Pack distinct rows into arrays of `batch_bytes` of text; only the last row may overflow."""
    num_partitions = max(math.ceil(_total_text_bytes(df) / (per_task * batch_bytes)), 1)
    partition_id = pmod(xxhash64(*df.columns), lit(num_partitions)).cast("int")
    row_bytes = octet_length("text")
    offset = (
        F.sum(row_bytes).over(Window.partitionBy("task").orderBy(*df.columns))
        - row_bytes
    )
    return (
        df.withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
        .withColumn("number", floor(offset / batch_bytes))
        .groupBy("task", "number")
        .agg(collect_list(struct(*df.columns)).alias(output_col))
        .select(output_col)
    )


class _BenchmarkShard:
    """A suffix automaton over a set of items, with a vocabulary to skip text that cannot match."""

    def __init__(self, items: list[BenchmarkItem], window: int) -> None:
        words = WordSpans([text for _, text in items], _ALPHABET)
        tokens = map(words.spelled, map(slice, words.bounds, words.bounds[1:]))
        self.automaton = SuffixAutomaton(
            list(zip((item_id for item_id, _ in items), tokens)), window
        )
        self.vocabulary = pd.Index(np.unique(words.hashes))
        self.shortest = words.counts[words.counts > 0].min(initial=window)

    def hits(
        self, words: WordSpans
    ) -> Iterator[tuple[int, list[Span], set[str | None], int]]:
        """Yield (text index, spans, item ids, longest match) for each run of words with a match.

        An out-of-vocabulary word resets the automaton to its root, so only runs of in-vocabulary
        words need to be scanned, and only those long enough to contain a match.
        """
        in_vocab = self.vocabulary.get_indexer(words.hashes) >= 0
        bounds = find_run_boundaries(in_vocab, words.text_numbers)
        can_match = in_vocab[bounds[:-1]] & (np.diff(bounds) >= self.shortest)
        for start, end in zip(
            bounds[:-1][can_match].tolist(), bounds[1:][can_match].tolist()
        ):
            matches = list(self.automaton.occurrences(words.spelled(slice(start, end))))
            if matches:
                text_idx = int(words.text_numbers[start])
                offset = start - int(words.bounds[text_idx])
                spans = [
                    (match.start + offset, match.end + offset) for match in matches
                ]
                states = {match.state for match in matches}
                item_ids = set().union(
                    *(self.automaton.owners[state] for state in states)
                )
                yield text_idx, spans, item_ids, max(match.matched for match in matches)


def _with_matches(documents: DataFrame, shard: _BenchmarkShard) -> DataFrame:
    """Add the `_RESULT_TYPE` fields, merging this shard's matches with any existing ones."""
    prepare_workers(documents.sparkSession)
    broadcast_shard = documents.sparkSession.sparkContext.broadcast(shard)

    def match_benchmark(texts: pa.Array, *match_columns: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunk_slices(texts):
            prior_matches = (column[chunk].to_pylist() for column in match_columns)
            results += _match_chunk(
                broadcast_shard.value, to_utf8_bytes(texts[chunk]), *prior_matches
            )
        return pa.array(results, _RESULT_TYPE)

    match_udf = arrow_udf(match_benchmark, from_arrow_type(_RESULT_TYPE))
    return with_struct_fields(documents, match_udf("text", *_MATCH_COLUMNS))


def _match_block(
    shard: _BenchmarkShard, keys: pa.Array, texts: pa.Array
) -> Iterator[dict]:
    """Yield `key` and `_MATCH_COLUMNS`, as dicts of columns, for texts that match the shard."""
    for chunk in iter_chunk_slices(texts):
        nulls = [None] * len(texts[chunk])
        results = list(
            _match_chunk(shard, to_utf8_bytes(texts[chunk]), nulls, nulls, nulls)
        )
        matches = {
            name: [row[name] for row in results if row["n_hit"]]
            for name in _MATCH_COLUMNS
        }
        yield {
            "key": keys[chunk].filter([row["n_hit"] > 0 for row in results])
        } | matches


def _match_chunk(
    shard: _BenchmarkShard,
    texts: list[bytes],
    prior_spans: list,
    prior_ids: list,
    prior_longest: list,
) -> Iterator[dict]:
    words = WordSpans(texts, _ALPHABET)
    spans = [
        [(span["start"], span["end"]) for span in prior or ()] for prior in prior_spans
    ]
    item_ids = [set(prior or ()) for prior in prior_ids]
    longest = [prior or 0 for prior in prior_longest]
    for text_idx, new_spans, new_ids, match_length in shard.hits(words):
        spans[text_idx] += new_spans
        item_ids[text_idx] |= new_ids
        longest[text_idx] = max(longest[text_idx], match_length)
    for text_idx, text in enumerate(texts):
        merged = _merge_spans(spans[text_idx])
        yield {
            "n_words": words.counts[text_idx],
            "n_hit": sum(end - start for start, end in merged),
            "longest_match": longest[text_idx],
            "hit_spans": merged,
            "item_ids": sorted(item_ids[text_idx] - {None}),
            "clean_text": (
                _remove_spans(text, merged, words, text_idx) if merged else None
            ),
        }


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, spans: list[Span], words: WordSpans, text_idx: int
) -> str:
    """Remove each span, first word through last, from `text` (entry `text_idx` in `words`)."""
    word_starts, word_ends = (np.array(spans) + words.bounds[text_idx]).T
    byte_starts = words.starts[word_starts] - words.origins[text_idx]
    byte_ends = words.ends[word_ends - 1] - words.origins[text_idx]
    segments = (
        text[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(text)])
    )
    return b"".join(segments).decode(errors="replace")
