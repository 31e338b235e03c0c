"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from stayline.llm.arrays import counts_to_offsets, concat_ranges
from stayline.llm.words import WHITE_SPACE, WordSpans, alphabet

TOKEN_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Word and token id cache capacities per Python worker. Together they take 32 to 48 MB.
CACHED_WORDS = 1 << 20
CACHED_TOKENS = 1 << 23

_ALPHABET = alphabet(WHITE_SPACE, lower=False)
_PROBE_TEXT = "It's  a\ttest,\n\n of 12 \r\n Wörter. camelCase . "
_LATIN_END = 0x250


class Vocabulary:
    """The contents of a vocabulary file, read by default from the `TOKENIZER_DIR` directory.

    When broadcast, its `encoder` stays cached in a Python worker until the worker runs another job.
    """

    def __init__(self, path: str | None = None) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a vocabulary file, or set TOKENIZER_DIR."
            )
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.content = file.read_bytes()

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def encoder(self) -> "Encoder":
        tokenizer = self.tokenizer()
        per_word_ids = list(
            chain.from_iterable(_ids(tokenizer, word) for word in _PROBE_TEXT.split())
        )
        return (
            CachedWordEncoder(tokenizer)
            if per_word_ids == _ids(tokenizer, _PROBE_TEXT)
            else Encoder(tokenizer)
        )


class Encoder:
    """Encodes whole texts, without special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        return [np.array(_ids(self._tokenizer, text), TOKEN_TYPE) for text in decoded]


class CachedWordEncoder(Encoder):
    """Caches token ids per word, for vocabularies that discard whitespace.

    The cache is direct-mapped: a word's 64-bit hash selects one slot, evicting any previous entry.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._slots = np.zeros(
            CACHED_WORDS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = np.empty(
            CACHED_TOKENS, np.min_scalar_type(tokenizer.get_vocab_size())
        )
        self._used = 0
        self._speller = _SubwordEncoder(tokenizer)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._used > 0.9 * CACHED_TOKENS:
            self._slots[:], self._used = 0, 0
        words = WordSpans(texts, _ALPHABET)
        slot_indices = (words.hashes & np.uint64(CACHED_WORDS - 1)).astype(np.intp)
        entries = self._slots.take(slot_indices)
        cache_misses = np.flatnonzero(entries["hash"] != words.hashes)
        if len(cache_misses):
            _, unique_indices, inverse = np.unique(
                words.hashes[cache_misses], True, True
            )
            new_entries = self._learn(words, cache_misses[unique_indices])
            self._slots[slot_indices[cache_misses[unique_indices]]] = new_entries
            entries[cache_misses] = new_entries[inverse]
        ids = self._ids.take(concat_ranges(entries["start"], entries["count"])).astype(
            TOKEN_TYPE
        )
        return np.split(ids, counts_to_offsets(entries["count"])[words.bounds[1:-1]])

    def _learn(self, words: WordSpans, word_indices: np.ndarray) -> np.ndarray:
        decoded = (
            b" ".join(words.spelled(word_indices)).decode(errors="replace").split(" ")
        )
        encoded = [self._speller.ids(word) for word in decoded]
        entries = np.empty(len(word_indices), self._slots.dtype)
        entries["hash"] = words.hashes[word_indices]
        entries["count"] = [len(ids) for ids in encoded]
        offsets = self._used + counts_to_offsets(entries["count"])
        entries["start"], end = offsets[:-1], offsets[-1]
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._used : end] = list(chain.from_iterable(encoded))
        self._used = end
        return entries


class _SubwordEncoder:
    """Encodes single words, skipping costly normalization and pre-tokenization where possible.

    The result of those steps is precomputed for each Latin letter. A word of such letters, with an
    optional trailing full stop or comma, is then passed directly to the model. This fast path is
    enabled only if it agrees with the full tokenizer on a probe text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._marks = {
            punctuation: _ids(tokenizer, punctuation) for punctuation in ("", ".", ",")
        }
        self._letters: dict[int, str] = {}
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
                normalized = tokenizer.normalizer.normalize_str(letter)
                if (
                    len(parts := tokenizer.pre_tokenizer.pre_tokenize_str(normalized))
                    == 1
                ):
                    self._letters[ord(letter)] = parts[0][0]
        letters = "".join(map(chr, self._letters))
        self._plain = re.compile(f"([{letters}]+)([.,]?)") if letters else None
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if any(set(content) <= {*letters, *self._marks} for content in added_tokens):
            self._plain = None
        if any(self.ids(word) != _ids(tokenizer, word) for word in _PROBE_TEXT.split()):
            self._plain = None

    def ids(self, word: str) -> list[int]:
        if self._plain and (match := self._plain.fullmatch(word)):
            tokens = self._tokenize(match[1].translate(self._letters))
            return [token.id for token in tokens] + self._marks[match[2]]
        return _ids(self._tokenizer, word)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
