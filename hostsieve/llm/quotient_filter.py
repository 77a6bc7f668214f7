"""Counting quotient filters that store full keys and therefore give exact counts.

The word ids of a phrase are packed into 64-bit limbs, and the first limb is hashed with an
invertible permutation keyed by the other limbs. The top bits of the result are the shard id, the
next bits are the quotient, and the rest is the remainder. A filter stores only the sorted
remainders, plus three bit vectors that mark occupied quotients, run ends, and slots with a count
above one. The encoding is lossless, so inverting the permutation recovers the phrases.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017).
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hostsieve.llm.batches import find_run_starts

# SplitMix64 finalizer multipliers. They are odd, so they are invertible at any bit width.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Slot count, quotient width in bits, and counter width in bytes.
_HEADER_FORMAT = "<IBB"


class Counts(NamedTuple):
    """Distinct permuted keys in ascending order (one row per limb) and their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "Counts":
        """Count the occurrences of each key in an unsorted array."""
        keys = np.sort(keys) if len(keys) == 1 else keys[:, np.lexsort(keys[::-1])]
        starts = find_run_starts(*keys)
        return cls(keys[:, starts], np.diff(starts, append=keys.shape[1]))

    @classmethod
    def merged(cls, parts: Sequence["Counts"]) -> "Counts":
        """Sum counts by key. The parts are presorted, so the stable sort only has to merge them."""
        keys = np.concatenate([part.keys for part in parts], axis=1)
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        counts = np.concatenate([part.counts for part in parts])[order]
        starts = find_run_starts(*keys)
        return cls(keys[:, starts], np.add.reduceat(counts, starts))


@dataclass(frozen=True)
class PhraseKeySpace:
    """Key encoding and filter serialization for phrases of `n_words` ids below `2 ** id_bits`."""

    n_words: int
    id_bits: int

    @property
    def limb_bits(self) -> list[int]:
        """The bit width of each limb. An id never spans two limbs."""
        ids_per_limb = 64 // self.id_bits
        limb_starts = range(0, self.n_words, ids_per_limb)
        return [
            self.id_bits * min(ids_per_limb, self.n_words - start)
            for start in limb_starts
        ]

    def permute(self, word_ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode phrases, given as one array of ids per word position, as permuted keys."""
        keys = np.zeros((len(self.limb_bits), len(word_ids[0])), np.uint64)
        for position, ids in enumerate(word_ids):
            limb, index = divmod(position, 64 // self.id_bits)
            keys[limb] |= ids.astype(np.uint64) << index * self.id_bits
        for limb in (*keys[1:], 0):
            keys[0] ^= limb
            for multiplier in _HASH_MULTIPLIERS:
                keys[0] = self._fold(self._times(keys[0], multiplier))
        return keys

    def restore(self, keys: np.ndarray) -> np.ndarray:
        """Invert `permute`, returning one row of ids per word position."""
        keys = keys.copy()
        for limb in (0, *keys[:0:-1]):
            for multiplier in _HASH_MULTIPLIERS[::-1]:
                keys[0] = self._times(self._fold(keys[0]), pow(multiplier, -1, 1 << 64))
            keys[0] ^= limb
        locations = (
            divmod(position, 64 // self.id_bits) for position in range(self.n_words)
        )
        mask = (1 << self.id_bits) - 1
        return np.stack(
            [keys[limb] >> index * self.id_bits & mask for limb, index in locations]
        )

    def top(self, keys: np.ndarray, bits: int) -> np.ndarray:
        """Return the top `bits` bits of each key, or the whole first limb if it is narrower."""
        return (keys[0] >> self._bits_below(bits)).astype(np.int64)

    def filters(
        self, key_counts: Counts, shard_bits: int
    ) -> Iterator[tuple[int, bytes]]:
        """Yield the shard id and serialized filter of each non-empty shard."""
        shards = self.top(key_counts.keys, shard_bits)
        starts = find_run_starts(shards)
        for start, end in zip(starts, [*starts[1:], len(shards)]):
            shard_counts = Counts(
                key_counts.keys[:, start:end], key_counts.counts[start:end]
            )
            yield int(shards[start]), self._write(
                shard_counts, self._bits_below(shard_bits)
            )

    def read(self, content: bytes, shard: int, shard_bits: int) -> Counts:
        """Deserialize a filter's keys and counts. The n-th run maps to the n-th occupied quotient."""
        n_slots, quotient_bits, counter_bytes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        reader = _SectionReader(
            np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        )
        occupied, run_ends, has_counter = map(
            reader.flags, (1 << quotient_bits, n_slots, n_slots)
        )
        run_lengths = np.diff(np.flatnonzero(run_ends), prepend=-1)
        quotients = np.repeat(
            np.flatnonzero(occupied) + (shard << quotient_bits), run_lengths
        )
        widths = [self._bits_below(shard_bits) - quotient_bits, *self.limb_bits[1:]]
        keys = np.stack([reader.numbers(n_slots, bits) for bits in widths])
        keys[0] |= quotients.astype(np.uint64) << widths[0]
        counts = np.ones(n_slots, np.int64)
        counts[has_counter] = reader.numbers(int(has_counter.sum()), 8 * counter_bytes)
        return Counts(keys, counts)

    def _write(self, shard_counts: Counts, key_bits: int) -> bytes:
        keys, counts = shard_counts
        quotient_bits = min(len(counts).bit_length(), key_bits)
        widths = [key_bits - quotient_bits, *self.limb_bits[1:]]
        quotients = keys[0] >> widths[0] & (1 << quotient_bits) - 1
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        run_ends = np.append(quotients[1:] != quotients[:-1], True)
        has_counter = counts > 1
        counter_bytes = _bits_to_bytes(int(counts.max()).bit_length())
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, len(counts), quotient_bits, counter_bytes),
                *map(np.packbits, (occupied, run_ends, has_counter)),
                *map(_pack_low_bytes, keys, widths),
                _pack_low_bytes(
                    counts[has_counter].astype(np.uint64), 8 * counter_bytes
                ),
            ]
        )

    def _bits_below(self, bits: int) -> int:
        return max(self.limb_bits[0] - bits, 0)

    def _times(self, first_limbs: np.ndarray, multiplier: int) -> np.ndarray:
        return first_limbs * np.uint64(multiplier) & (1 << self.limb_bits[0]) - 1

    def _fold(self, first_limbs: np.ndarray) -> np.ndarray:
        """XOR the upper half into the lower half. This operation is its own inverse."""
        return first_limbs ^ first_limbs >> (self.limb_bits[0] + 1) // 2


class _SectionReader:
    """Sequential reader for the sections of a serialized filter."""

    def __init__(self, content: np.ndarray):
        self._rest = content

    def flags(self, count: int) -> np.ndarray:
        return np.unpackbits(self._take(_bits_to_bytes(count)), count=count).view(bool)

    def numbers(self, count: int, bits: int) -> np.ndarray:
        width = _bits_to_bytes(bits)
        padded = np.zeros((count, 8), np.uint8)
        padded[:, :width] = self._take(count * width).reshape(count, width)
        return padded.view("<u8").ravel()

    def _take(self, n_bytes: int) -> np.ndarray:
        section, self._rest = self._rest[:n_bytes], self._rest[n_bytes:]
        return section


def _pack_low_bytes(numbers: np.ndarray, bits: int) -> bytes:
    masked = (numbers & (1 << bits) - 1).astype("<u8")
    return masked.view(np.uint8).reshape(-1, 8)[:, : _bits_to_bytes(bits)].tobytes()


def _bits_to_bytes(bits: int) -> int:
    return -(-bits // 8)
