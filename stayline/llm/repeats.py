"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so windows are partitioned into
buckets that co-locate identical windows. The bucket key is the window's anchor: its minimizer, or
lowest-hash substring. Consecutive windows with the same anchor form a piece.

Pieces are first shuffled as hashes. A piece with a unique anchor cannot contain a repeat, and
identical pieces are deduplicated into one row with a count. Only the remaining pieces have their
bytes fetched and suffix-sorted by anchor. A skewed anchor with too many distinct pieces is not
sorted. Its pieces are split again with longer anchors until, in the worst case, the anchor is the
whole window and has only one distinct piece.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from stayline.llm.arrays import (
    counts_to_offsets,
    combine_hashes,
    sliding_uint64_view,
    mix64,
    find_run_boundaries,
    slices_by_size,
)
from stayline.llm.frames import (
    hint_hash_join,
    map_batches,
    repartition_small_input,
    row_key,
    align_batches_to_groups,
    join_results,
)
from stayline.llm.suffixes import find_repeated_windows
from stayline.llm.words import CHUNK_BYTES, to_utf8_bytes, iter_chunk_slices
from stayline.operators.rows import union_all
from stayline.operators.skew import salted_join
from stayline.sources.scratch import Materializer, materialize, workspace

WINDOW_BYTES = 400
# Maximum number of distinct pieces sorted per anchor. Each piece is shorter than two windows.
PIECES_PER_BUCKET = 2_000

_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_PIECE_KEY_COLUMNS = ["anchor", "high", "low"]


def remove_repeated_substrings(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_pieces: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that occurs more than once.

    Adds `repeated_spans`, the `start` and exclusive `end` of each maximal run of such bytes;
    `kept_bytes`, the remaining bytes; and `clean_text`, those bytes decoded with U+FFFD replacing
    any split character. All occurrences are removed, including the first. Occurrences may overlap
    and may be in the same document, but never cross a document boundary.

    Null texts and texts shorter than the window have nothing removed. Every row counts as an
    occurrence regardless of its id, so duplicate rows are repeats of each other.
    """
    if not 8 <= window <= 1 << 20:
        raise ValueError("The window must be from 8 bytes to 1 MiB.")
    with_spans = join_results(
        documents, _find_repeated_spans(documents, window, bucket_pieces)
    )
    spans = col("repeated_spans")
    data = coalesce("text", lit("")).cast("binary")
    remaining_bytes = arrow_udf(_remove_spans, "binary")(
        when(spans.isNotNull(), data), spans
    )
    cleaned = with_spans.withColumns(
        {
            "repeated_spans": coalesce(spans, array()),
            "kept_bytes": coalesce(remaining_bytes, data),
        }
    )
    return cleaned.withColumn(
        "clean_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(offset for span in text_spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    pairs = (
        (text.as_py(), text_spans.as_py()) for text, text_spans in zip(texts, spans)
    )
    return pa.array(
        (
            text_spans and remove_from_text(text, text_spans)
            for text, text_spans in pairs
        ),
        pa.binary(),
    )


def _find_repeated_spans(
    documents: DataFrame, window: int, bucket_pieces: int
) -> DataFrame:
    # Each row holds `data` from byte offset `origin` of a document and has `copies` occurrences.
    strings = repartition_small_input(documents.select("doc_id", "text")).select(
        row_key().alias("key"),
        lit(0).cast("bigint").alias("origin"),
        lit(1).cast("bigint").alias("copies"),
        col("text").cast("binary").alias("data"),
    )
    strings = strings.filter(length("data") >= window)
    span_dfs, slack = [], window - max(window // 4, 8)
    with workspace(documents.sparkSession) as store:
        while True:
            candidates = _find_candidate_pieces(
                store(_split_into_pieces(strings, window, slack)), store
            )
            span_dfs.append(
                candidates.filter(col("copies") > 1).select("key", "start", "end")
            )
            fetched = store(_with_piece_bytes(candidates.filter("wanted"), strings))
            is_skewed = col("variants") > bucket_pieces
            span_dfs.append(
                _find_spans_by_suffix_array(fetched.filter(~is_skewed), window)
            )
            strings = fetched.filter(is_skewed).select(*strings.columns)
            if strings.isEmpty():
                return materialize(_merge_spans(union_all(span_dfs)), "repeated-spans")
            slack //= 8


def _split_into_pieces(strings: DataFrame, window: int, slack: int) -> DataFrame:
    """Return one row per piece, using anchors that are `slack` bytes shorter than the window.

    A piece covers `length` bytes from offset `start` of its document, and `pivot` is the anchor's
    offset within the piece. Consecutive identical pieces, as in a line of dashes, are collapsed
    into one row that extends to `end`.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["data"]):
                rows = batch[chunk]
                origins = rows["origin"].to_numpy()
                copies = rows["copies"].to_numpy()
                for text_indices, pieces in _iter_piece_blocks(
                    to_utf8_bytes(rows["data"]), window, slack
                ):
                    yield pieces | {
                        "key": rows["key"].take(text_indices),
                        "origin": origins[text_indices],
                        "start": origins[text_indices] + pieces["start"],
                        "end": origins[text_indices] + pieces["end"],
                        "copies": copies[text_indices] * pieces["copies"],
                    }

    bigint_columns = (
        "origin",
        "start",
        "end",
        "length",
        "pivot",
        "copies",
        *_PIECE_KEY_COLUMNS,
    )
    schema = ", ".join(
        [_key_column_ddl(strings), *(f"{name} bigint" for name in bigint_columns)]
    )
    return map_batches(strings, split_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _iter_piece_blocks(
    texts: list[bytes], window: int, slack: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield the text indices and columns of the pieces, one block of windows at a time."""
    data = b"".join(texts)
    offsets = counts_to_offsets([len(text) for text in texts])
    breaks = np.concatenate([offsets, offsets - window + 1])
    for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        hashes = _hash_substrings(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1],
            window - slack,
        )
        minimizers = _find_minimizer_positions(hashes, slack + 1)
        block_breaks = breaks[
            (breaks > block_start) & (breaks < block_start + len(minimizers))
        ]
        run_bounds = np.union1d(
            block_start + find_run_boundaries(minimizers), block_breaks
        )
        starts = run_bounds[:-1]
        ends = run_bounds[1:] + window - 1
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[text_indices + 1]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        text_indices = text_indices[in_bounds]

        spans = zip(starts.tolist(), ends.tolist())
        digests = b"".join([xxh3_128_digest(data[start:end]) for start, end in spans])
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        duplicate_bounds = find_run_boundaries(text_indices, high, low)
        first = duplicate_bounds[:-1]
        last = duplicate_bounds[1:] - 1
        anchors = minimizers[starts[first] - block_start]
        columns = {
            "start": starts[first] - offsets[text_indices[first]],
            "end": ends[last] - offsets[text_indices[first]],
            "length": ends[first] - starts[first],
            "pivot": block_start + anchors - starts[first],
            "copies": np.diff(duplicate_bounds),
            "anchor": hashes[anchors].view(np.int64),
            "high": high[first],
            "low": low[first],
        }
        yield text_indices[first], columns


def _hash_substrings(data: bytes, size: int) -> np.ndarray:
    """Hash every `size`-byte substring by prefix doubling, starting from 8-byte hashes."""
    hashes = mix64(sliding_uint64_view(data))
    covered = 8
    while covered < size:
        step = min(covered, size - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of `width` hashes.

    Only the high bits are compared, and ties resolve to the leftmost position.
    """
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def _find_candidate_pieces(pieces: DataFrame, store: Materializer) -> DataFrame:
    """Return the pieces that may contain a repeat, with their total `copies`.

    An anchor is unresolved if it has several distinct pieces and at least one occurs only once.
    For these anchors, `variants` counts the distinct pieces, and `wanted` flags one row of each
    for suffix sorting.
    """
    distinct_pieces = store(
        pieces.groupBy(*_PIECE_KEY_COLUMNS).agg(
            F.sum("copies").alias("copies"), F.min("row").alias("first")
        )
    )
    unresolved_anchors = store(
        distinct_pieces.groupBy("anchor")
        .agg(count("*").alias("variants"), F.min("copies").alias("fewest"))
        .filter((col("variants") > 1) & (col("fewest") == 1))
        .drop("fewest")
    )
    is_unresolved = col("variants").isNotNull()
    piece_stats = salted_join(
        distinct_pieces, unresolved_anchors, ["anchor"], "left", row_id=["first"]
    )
    piece_stats = store(piece_stats.filter(is_unresolved | (col("copies") > 1)))
    candidates = salted_join(
        pieces.drop("copies"), piece_stats, _PIECE_KEY_COLUMNS, "inner", row_id=["row"]
    )
    needs_sorting = is_unresolved & (col("row") == col("first"))
    return store(
        candidates.withColumn("wanted", needs_sorting).drop(
            "high", "low", "row", "first"
        )
    )


def _with_piece_bytes(pieces: DataFrame, strings: DataFrame) -> DataFrame:
    """Fetch each piece's bytes from `strings`, returning one row per piece with its own `data`."""
    metadata_columns = ("anchor", "pivot", "copies", "variants")
    requests = pieces.groupBy("key", "origin").agg(
        collect_list(struct("start", "length", *metadata_columns)).alias("requests")
    )

    def fetch_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["data"]):
                rows, texts = batch[chunk], to_utf8_bytes(batch["data"][chunk])
                requested, text_indices = (
                    rows["requests"].flatten(),
                    rows["requests"].value_parent_indices(),
                )
                starts = pc.subtract(
                    requested.field("start"), rows["origin"].take(text_indices)
                )
                spans = zip(
                    *(
                        c.to_pylist()
                        for c in (text_indices, starts, requested.field("length"))
                    )
                )
                yield {name: requested.field(name) for name in metadata_columns} | {
                    "key": rows["key"].take(text_indices),
                    "origin": requested.field("start"),
                    "data": [
                        texts[index][start : start + size]
                        for index, start, size in spans
                    ],
                }

    joined = strings.drop("copies").join(hint_hash_join(requests), ["key", "origin"])
    bigint_fields = (f"{name} bigint" for name in ("origin", *metadata_columns))
    return map_batches(
        joined,
        fetch_bytes,
        ", ".join([_key_column_ddl(strings), "data binary", *bigint_fields]),
    )


def _find_spans_by_suffix_array(pieces: DataFrame, window: int) -> DataFrame:
    """Find the spans of repeated windows, with one suffix array per chunk of whole buckets."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch, bucket_bounds in align_batches_to_groups(batches, "anchor"):
            bucket_sizes = np.add.reduceat(
                pc.binary_length(batch["data"]).to_numpy(), bucket_bounds[:-1]
            )
            for chunk in slices_by_size(bucket_sizes, CHUNK_BYTES):
                rows = batch[bucket_bounds[chunk.start] : bucket_bounds[chunk.stop]]
                texts = to_utf8_bytes(rows["data"])
                pivots = rows["pivot"].to_numpy()
                piece_indices, starts = find_repeated_windows(texts, pivots, window)
                starts += rows["origin"].to_numpy()[piece_indices]
                run_bounds = find_run_boundaries(
                    piece_indices, starts - np.arange(len(starts))
                )
                yield {
                    "key": rows["key"].take(piece_indices[run_bounds[:-1]]),
                    "start": starts[run_bounds[:-1]],
                    "end": starts[run_bounds[1:] - 1] + window,
                }

    buckets = pieces.select("anchor", "key", "origin", "pivot", "data").repartition(
        "anchor"
    )
    buckets = buckets.distinct().sortWithinPartitions("anchor")
    return map_batches(
        buckets, find_spans, f"{_key_column_ddl(pieces)}, start bigint, end bigint"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", col("start") > coalesce(previous_max_end, lit(-1)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("repeated_spans"))
    )


def _key_column_ddl(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"
