"""A Bloom filter over the word n-grams of reference items, used to prefilter candidate texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, octet_length

from stayline.llm.arrays import combine_hashes
from stayline.llm.frames import map_batches, make_text_udf
from stayline.llm.words import WordSpans, to_utf8_bytes, iter_chunk_slices

# Maximum filter size to collect and broadcast. Enough for about 130 MB of items; beyond that, the
# false positive rate rises.
MAX_FILTER_BYTES = 128 * 1024 * 1024
# Each n-gram sets a few bits in each of a few 64-bit cells. With one filter byte per byte of items,
# the false positive rate on prose is below one in a million n-grams.
CELLS_PER_WINDOW = 4
BITS_PER_CELL = 4

_CELL_BYTES = 8


class NgramBloomFilter(NamedTuple):
    """A Bloom filter's `cells`, its n-gram `lengths` in words, and the word-splitting `alphabet`."""

    cells: np.ndarray
    lengths: frozenset[int]
    alphabet: bytes

    def passes(self, texts: list[bytes]) -> np.ndarray:
        """Return a mask of the texts that contain an indexed n-gram, with rare false positives."""
        words = WordSpans(texts, self.alphabet)
        is_candidate = np.zeros(len(texts), bool)
        for length, text_indices, hashes in _iter_ngram_hashes(
            words, max(self.lengths, default=0)
        ):
            if length in self.lengths:
                for probe in range(CELLS_PER_WINDOW):
                    cell_indices, bitmasks = _marks(hashes, probe, len(self.cells))
                    is_hit = self.cells[cell_indices] & bitmasks == bitmasks
                    text_indices = text_indices[is_hit]
                    hashes = hashes[is_hit]
                is_candidate[text_indices] = True
        return is_candidate


def build_bloom_filter(
    items: DataFrame,
    ngram_size: int,
    alphabet: bytes,
    max_bytes: int = MAX_FILTER_BYTES,
) -> NgramBloomFilter:
    """Build a Bloom filter of the word n-grams in `text`, indexing shorter texts whole."""
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_cells = max(min(total_bytes, max_bytes) // _CELL_BYTES, 1)

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words = WordSpans(to_utf8_bytes(batch["text"][chunk]), alphabet)
                for length, text_indices, hashes in _iter_ngram_hashes(
                    words, ngram_size
                ):
                    ngram_hashes = hashes[
                        np.minimum(words.counts, ngram_size)[text_indices] == length
                    ]
                    for probe in range(CELLS_PER_WINDOW):
                        yield dict(
                            zip(("place", "bits"), _marks(ngram_hashes, probe, n_cells))
                        )

    def compute_ngram_lengths(texts: list[bytes]) -> pa.Array:
        return pa.array(np.minimum(WordSpans(texts, alphabet).counts, ngram_size))

    cell_updates = map_batches(
        items.select("text"), compute_bitmasks, "place bigint, bits bigint"
    )
    cell_indices, bitmasks = (
        cell_updates.groupBy("place").agg(bit_or("bits")).toArrow().columns
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_indices.to_numpy()] = bitmasks.to_numpy()
    length_col = make_text_udf(items.sparkSession, compute_ngram_lengths, "bigint")(
        "text"
    )
    lengths = frozenset(row[0] for row in items.select(length_col).distinct().collect())
    return NgramBloomFilter(cells, lengths, alphabet)


def prefilter_documents(
    documents: DataFrame, bloom_filter: NgramBloomFilter
) -> DataFrame:
    """Keep rows whose `text` passes the Bloom filter. Null or wordless texts are always dropped."""
    spark = documents.sparkSession
    broadcast_filter = spark.sparkContext.broadcast(bloom_filter)
    might_match = make_text_udf(
        spark, lambda texts: pa.array(broadcast_filter.value.passes(texts)), "boolean"
    )
    return documents.filter(might_match("text"))


def _iter_ngram_hashes(
    words: WordSpans, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length up to `max_length` with the text indices and hashes of its n-grams."""
    text_indices = words.text_numbers
    hashes = words.hashes
    for length in range(1, max_length + 1):
        in_same_text = text_indices == words.text_numbers[length - 1 :]
        yield length, text_indices[in_same_text], hashes[in_same_text]
        text_indices = text_indices[:-1]
        hashes = combine_hashes(hashes[:-1], words.hashes[length:])


def _marks(
    hashes: np.ndarray, probe: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask of each n-gram hash for the given probe."""
    probe_hashes = combine_hashes(hashes, probe)
    bitmasks = np.zeros(len(hashes), np.uint64)
    for _ in range(BITS_PER_CELL):
        bitmasks |= np.uint64(1) << (probe_hashes & 63)
        probe_hashes >>= 6
    return probe_hashes.view(np.int64) % n_cells, bitmasks.view(np.int64)
