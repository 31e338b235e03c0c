"""Pack examples into training sequences under three simultaneous capacity limits.

Each sequence has a limit on tokens, segments and loss tokens (those that contribute to the loss).
This is vector bin packing, solved with the dot-product heuristic (Panigrahy et al., 2011): the open
sequence takes the example whose demand vector best aligns with its remaining capacity.

Each task tokenizes and packs its own partition through a bounded pool, so packing needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, lit

from stayline.llm.frames import map_batches, repartition_small_input
from stayline.llm.tokens import TOKEN_TYPE, Encoder, Vocabulary
from stayline.llm.words import to_utf8_bytes, iter_chunk_slices

EOS_TOKEN_ID = 2
# Number of pieces the heuristic chooses from. Each piece is at most one sequence long.
PIECES_PER_POOL = 2_000
# Try a second strategy only if the sequence count exceeds its lower bound by more than this ratio.
WASTE_TOLERANCE = 0.01
# The second strategy scores items by direction, weighted by their size raised to this power.
SIZE_PREFERENCE = 0.1
SEQUENCES_PER_TASK = 2**32

_SEQUENCES_PER_BATCH = 64
_PIECE_COLUMNS_DDL = (
    "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "loss_tokens bigint, token_ids binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Piece(NamedTuple):
    doc_id: object
    start: int
    doc_tokens: int
    loss_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // TOKEN_TYPE.itemsize


def pack_sequences(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    vocabulary: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack examples and return one row per piece, with its assigned `sequence_id` and `offset`.

    An example consists of the tokens of the column named by `prompt` (masked from the loss), then
    those of `text`, then `eos_token_id`. It is split only if it cannot fit in a single sequence. A
    piece covers `length` of its example's `doc_tokens` tokens, beginning at `start`, and its last
    `loss_tokens` tokens contribute to the loss. `token_ids` holds the piece's tokens as
    little-endian 32-bit integers.

    Null and empty texts produce only `eos_token_id`. Every row is packed, including duplicates and
    rows with a null id; other columns are dropped. Ties go to the earlier row. Sequence ids are
    unique but not consecutive, and retrying a task on the same rows produces the same sequences.
    """
    if min(limits) < 1:
        raise ValueError(f"Every limit must be at least 1: {limits}")
    broadcast_vocab = examples.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pieces = _tokenize_into_pieces(
            batches, broadcast_vocab.value.encoder, limits, eos_token_id
        )
        first_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        packed = chain.from_iterable(_pack_pools(pieces, limits))
        while sequences := list(islice(packed, _SEQUENCES_PER_BATCH)):
            yield _sequences_to_columns(sequences, first_id)
            first_id += len(sequences)

    prompt_col = col(prompt) if prompt else lit("")
    inputs = examples.select("doc_id", "text", prompt_col.alias("prompt"))
    if (repartitioned := repartition_small_input(inputs)) is not inputs:
        inputs = repartitioned.sortWithinPartitions(*inputs.columns)
    id_type = inputs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        inputs, pack_partition, f"doc_id {id_type}, {_PIECE_COLUMNS_DDL}"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so that readers can verify the token ids."""
    leading_cols = ["doc_id", "start", "length"]
    other_cols = (name for name in pieces.columns if name not in leading_cols)
    return pieces.select(
        *leading_cols, crc32("token_ids").alias("ids_crc32"), *other_cols
    )


def pack_by_dot_product(demands: np.ndarray, limits: SequenceLimits) -> list[list[int]]:
    """Return the item indices in each bin, given one demand row per item. Each item must fit a bin.

    The plain dot product picks large items first, which works best when only one limit is binding.
    When several are, it leaves only small items for the last bins, so direction-based scoring is
    also tried.
    """
    capacity = np.array(limits, float)
    normalized = demands / capacity
    # Weight each dimension by the items' mean normalized demand for it.
    weighted = normalized * normalized.mean(axis=0)
    bins_by_size = _fill_bins(demands, weighted, capacity)
    if len(bins_by_size) <= normalized.sum(axis=0).max() * (1 + WASTE_TOLERANCE) + 1:
        return bins_by_size
    sizes = np.sqrt((weighted * normalized).sum(axis=1, keepdims=True))
    bins_by_direction = _fill_bins(
        demands, weighted / sizes ** (1 - SIZE_PREFERENCE), capacity
    )
    return min(bins_by_size, bins_by_direction, key=len)


def _fill_bins(
    demands: np.ndarray, vectors: np.ndarray, capacity: np.ndarray
) -> list[list[int]]:
    """Greedily fill one bin at a time, scoring items that fit against the remaining capacity."""
    pending = demands.T.astype(float, order="C")
    vectors = np.ascontiguousarray((vectors / capacity).T)
    bins, n_pending = [], len(demands)
    while n_pending:
        remaining_capacity = capacity.copy()
        bin_items = []
        while (fits := (pending <= remaining_capacity[:, None]).all(axis=0)).any():
            best = int(np.where(fits, remaining_capacity @ vectors, -1).argmax())
            bin_items.append(best)
            remaining_capacity -= pending[:, best]
            pending[:, best] = capacity + 1
        bins.append(bin_items)
        n_pending -= len(bin_items)
    return bins


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    limits: SequenceLimits,
    eos_token_id: int,
) -> Iterator[Piece]:
    eos = np.array([eos_token_id], TOKEN_TYPE)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], batch["prompt"]):
            rows = batch[chunk]
            prompts, texts = (
                encoder.encode(to_utf8_bytes(rows[name])) for name in ("prompt", "text")
            )
            for doc_id, prompt, text in zip(rows["doc_id"].to_pylist(), prompts, texts):
                yield from _split_example(
                    doc_id, np.concatenate([prompt, text, eos]), len(prompt), limits
                )


def _split_example(
    doc_id: object, token_ids: np.ndarray, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[Piece]:
    start = 0
    while start < len(token_ids):
        loss_start = max(start, prompt_tokens)
        end = min(
            len(token_ids), start + limits.tokens, loss_start + limits.loss_tokens
        )
        yield Piece(
            doc_id,
            start,
            len(token_ids),
            max(end - loss_start, 0),
            token_ids[start:end].tobytes(),
        )
        start = end


def _pack_pools(
    pieces: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[list[Piece]]]:
    """Yield each pool's sequences, carrying pieces of the least-filled ones into the next pool."""

    def pack_pool(pool: list[Piece]) -> list[list[Piece]]:
        demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pool])
        bins = sorted(
            pack_by_dot_product(demands, limits), key=lambda b: -demands[b, 0].sum()
        )
        return [[pool[index] for index in bin_items] for bin_items in bins]

    pool = []
    for piece in pieces:
        pool.append(piece)
        if len(pool) == PIECES_PER_POOL:
            sequences, pool = pack_pool(pool), []
            while len(pool) + len(sequences[-1]) <= PIECES_PER_POOL // 8:
                pool += sequences.pop()
            yield sequences
    if pool:
        yield pack_pool(pool)


def _sequences_to_columns(sequences: list[list[Piece]], first_id: int) -> dict:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            rows.append((*piece, piece.length, sequence_id, offset))
            offset += piece.length
    return dict(zip((*Piece._fields, "length", "sequence_id", "offset"), zip(*rows)))
