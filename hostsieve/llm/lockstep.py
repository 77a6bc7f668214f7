"""Vectorized two-pointer merge of the token boundaries of many texts.

The tokens of a batch are concatenated, so a boundary is a byte offset into the whole batch. A state
array holds an A pointer, a B pointer and the last token index for every text. Each iteration links
the two current tokens, advances whichever ends first, records a cut where both end at the same
offset, and drops finished texts. The iteration count equals the link count of the longest text, so
long texts are split at shared boundaries into segments that are merged in parallel.
"""

from typing import NamedTuple

import numpy as np

# Interval, in A tokens, between candidate split points. A split requires a B token to end there too.
ENTRY_TOKENS = 256


class Links(NamedTuple):
    """Pairs of overlapping tokens in text order, as token indices into the batch."""

    a: np.ndarray
    b: np.ndarray
    cuts: np.ndarray


def merge_boundaries(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_text_offsets: np.ndarray,
    split_interval: int = ENTRY_TOKENS,
) -> Links:
    """Align two tokenizations, A and B, of the same texts.

    `a_ends` and `b_ends` are the ascending token end offsets, and `a_text_offsets` delimits each
    text's A tokens. In the result, `cuts` flags the links whose two tokens end at the same offset.
    """
    a_candidates = np.union1d(
        a_text_offsets[a_text_offsets > 0] - 1,
        np.arange(len(a_ends), step=split_interval),
    )
    b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
    is_cut = b_ends[b_candidates] == a_ends[a_candidates]
    segment_ends = np.stack([a_candidates, b_candidates])[:, is_cut]
    state = np.vstack(
        [np.hstack([[[0], [0]], segment_ends + 1])[:, :-1], segment_ends[0]]
    )

    # The sum of the two pointers increases with every link, so it is an order-preserving output slot.
    a_by_slot = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    cut_by_slot = np.zeros(len(a_by_slot), bool)
    while state.shape[1]:
        a, b, last_a = state
        end_diff, slots = a_ends[a] - b_ends[b], a + b
        a_by_slot[slots], cut_by_slot[slots] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        if not (is_active := a <= last_a).all():
            state = state.compress(is_active, axis=1)
    slots = np.flatnonzero(a_by_slot >= 0)
    return Links(a_by_slot[slots], slots - a_by_slot[slots], cut_by_slot[slots])
