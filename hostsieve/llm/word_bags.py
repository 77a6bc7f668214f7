"""Vectorized word tokenization and bag-of-words counts for batches of texts.

A word is a lowercased run of letters, marks and digits. In scripts that are written without
spaces, every character is a word.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hostsieve.llm.batches import (
    split_at_offsets,
    to_bytes_and_offsets,
    find_run_starts,
)

# Inclusive code point ranges for Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x3FFFF),
)

_BETWEEN, _JOINING, _ALONE = range(3)


@dataclass(frozen=True)
class Bags:
    """A sparse document-term matrix for one batch, with its distinct `words` in byte order.

    Each entry has a text index (`texts`), a word index (`places`) and a count (`counts`). Entries
    are sorted by text, then by word.
    """

    words: pa.Array
    texts: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Count the words in each text. Texts must be non-null, valid UTF-8."""
        data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
        char_classes = classify_bytes(data, _classify_character)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = (
            (char_classes[1:] != _JOINING) | (char_classes[:-1] != _JOINING)
        ) & is_lead_byte(data[1:])
        is_start[offsets] = True
        in_word = char_classes != _BETWEEN
        is_start = is_start[:-1] & in_word
        n_words = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
        tokens = split_at_offsets(
            data[in_word], np.flatnonzero(np.append(is_start[in_word], True))
        )
        encoded = tokens.view(pa.string()).dictionary_encode()
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        keys = np.repeat(np.arange(len(texts)) << 32, n_words)
        keys = np.sort(keys | np.argsort(sort_order)[encoded.indices.to_numpy()])
        run_starts = find_run_starts(keys)
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
        return cls(
            encoded.dictionary.take(sort_order),
            keys >> 32,
            keys & 2**32 - 1,
            counts,
            len(texts),
        )

    @cached_property
    def edges(self) -> np.ndarray:
        """The start offset of each text's entries, followed by the final end offset."""
        return np.searchsorted(self.texts, np.arange(self.n_texts + 1)).astype(np.int32)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, matching Spark's `xxhash64`."""
        word_bytes = self.words.view(pa.binary()).to_pylist()
        return np.array(
            [xxhash.xxh64_intdigest(word, 42) for word in word_bytes], "u8"
        ).view("i8")

    def only(self, word_mask: np.ndarray) -> "Bags":
        """Filter the entries to the words selected by `word_mask`."""
        indices = np.flatnonzero(word_mask[self.places])
        entries = self.texts[indices], self.places[indices], self.counts[indices]
        return Bags(self.words, *entries, self.n_texts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry `values` for each text."""
        return np.bincount(self.texts, values, self.n_texts).astype(values.dtype)


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    classes = np.array(
        [classify(chr(byte % 128)) for byte in range(256)], np.uint8
    ).take(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        str(non_ascii_bytes, "utf-8").encode("utf-32-le"), "<u4"
    )
    encoded = pa.array(code_points).dictionary_encode()
    class_lookup = np.array(
        [classify(chr(code)) for code in encoded.dictionary.to_pylist()], np.uint8
    )
    classes[non_ascii_indices] = class_lookup[encoded.indices.to_numpy()][
        np.cumsum(is_lead_byte(non_ascii_bytes)) - 1
    ]
    return classes


def is_lead_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _BETWEEN
    is_unspaced = any(
        first <= ord(character) <= last for first, last in UNSPACED_SCRIPTS
    )
    return _ALONE if is_unspaced else _JOINING
