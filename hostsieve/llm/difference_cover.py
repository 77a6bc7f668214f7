"""Suffix array construction for a single shard, using the difference cover {1, 2} modulo 3.

The algorithm is DC3 from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array
Construction" (2006).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols or ranks are packed into one 63-bit integer for comparison.
MAX_SYMBOLS = 2**21 - 4


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must be integers from 1 to `MAX_SYMBOLS`."""
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"a shard holds {MAX_SYMBOLS} symbols at most, not {n}")
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # The first half of the sample must end in padding, or its suffixes would run into the second.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _pack_triple(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if ranks.max() < len(ranks):
        order = build_suffix_array(ranks)
    sample = sample[order]
    return _merge_nonsample_suffixes(text, sample[sample < n], n)


def find_repeat_starts(
    text: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of duplicate `length`-byte substrings.

    Only `eligible` positions are compared, and the first occurrence of each substring is excluded.
    """
    suffixes = build_suffix_array(text.astype(np.int64) + 1)
    suffixes = suffixes[eligible[suffixes]]
    prefixes = sliding_window_view(text, length)[suffixes]
    is_group_start = np.concatenate(
        [[True], (prefixes[1:] != prefixes[:-1]).any(axis=1)]
    )
    first_occurrences = np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
    return np.sort(
        suffixes[suffixes != first_occurrences[np.cumsum(is_group_start) - 1]]
    )


def _merge_nonsample_suffixes(
    text: np.ndarray, sample: np.ndarray, n: int
) -> np.ndarray:
    """Merge the suffixes starting at multiples of three into the sorted sample.

    Any non-sample suffix and any sample suffix both reach sample positions after a common offset
    of one or two symbols, so they can be compared by those symbols and the sample ranks.
    """
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return _pack_triple(0, text[starts], rank[starts + 1])

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return _pack_triple(text[starts], text[starts + 1], rank[starts + 2])

    nonsample = np.arange(0, n, 3)
    nonsample = nonsample[np.argsort(one_symbol_key(nonsample))]
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(nonsample))
        + np.searchsorted(one_symbol_key(sample[is_mod1]), one_symbol_key(nonsample))
        + np.searchsorted(two_symbol_key(sample[~is_mod1]), two_symbol_key(nonsample))
    )
    merged = np.full(n, -1)
    merged[merge_positions] = nonsample
    merged[merged < 0] = sample
    return merged


def _pack_triple(
    first: np.ndarray | int, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return first << 42 | second << 21 | third
