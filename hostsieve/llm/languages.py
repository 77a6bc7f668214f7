"""Reference histograms for languages, and Jensen-Shannon distances between texts and references.

Each text has one histogram over character classes and one over common words, whose last bin counts
all remaining words. Two kinds of reference describe the expected distributions for prose. General
references are language-independent constants that treat a text's own most frequent short words as
its common words. Fitted references each cover one corpus language and have an explicit vocabulary.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hostsieve.llm.batches import find_run_starts
from hostsieve.llm.block_max import concat_ranges

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")
# Typical distributions per writing system: first over the character classes, then over a text's
# most frequent short word, its other common words and all remaining words.
GENERAL_REFERENCES = {
    "alphabet with capitals": (
        (0.780, 0.025, 0.005, 0.160, 0.028, 0.002),
        (0.06, 0.24, 0.70),
    ),
    "alphabet without capitals": (
        (0.785, 0.002, 0.005, 0.180, 0.026, 0.002),
        (0.04, 0.21, 0.75),
    ),
    "ideographs": ((0.860, 0.005, 0.015, 0.020, 0.095, 0.005), (0.04, 0.26, 0.70)),
    "alphabet without spaces": (
        (0.930, 0.003, 0.010, 0.050, 0.005, 0.002),
        (0.07, 0.63, 0.30),
    ),
}


@dataclass(frozen=True)
class Tolerance:
    """Thresholds on the distance between a text and a reference."""

    # Maximum distances, from 0 to 1, for an infinitely long text. They form the axes of an ellipse,
    # so a text that is close to both limits also counts as divergent.
    max_char_distance: float = 0.20
    max_word_distance: float = 0.22
    # Guards for short texts. Below these lengths a histogram is ignored. Above them its limit is
    # widened by `noise_margin` times the divergence expected from sampling noise at that length.
    min_histogram_chars: int = 200
    min_histogram_words: int = 50
    noise_margin: float = 1.5
    common_words: int = 20


class Histograms(NamedTuple):
    """Per-text counts of character classes, all terms and whitespace-delimited words.

    The last four arrays are parallel, with one entry per text and short word. Each text's entries
    are ordered by descending frequency.
    """

    classes: np.ndarray
    n_terms: np.ndarray
    n_words: np.ndarray
    rows: np.ndarray
    ranks: np.ndarray
    words: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Histograms":
        """Build histograms from the columns `classes`, `n_terms`, `n_words`, `words` and `counts`."""
        rows = pc.list_parent_indices(batch["counts"]).to_numpy()
        return cls(
            batch["classes"].flatten().to_numpy().reshape(-1, len(CHARACTER_CLASSES)),
            batch["n_terms"].to_numpy(),
            batch["n_words"].to_numpy(),
            rows,
            np.arange(len(rows)) - np.searchsorted(rows, rows),
            batch["words"].flatten(),
            batch["counts"].flatten().to_numpy(),
        )

    def word_bins(
        self, entries: np.ndarray, bins: np.ndarray, n_common: int
    ) -> np.ndarray:
        """Assign the counts of `entries` to `bins`, and count all other words in the last bin."""
        bin_counts = np.zeros((len(self.n_terms), n_common + 1), np.int64)
        bin_counts[self.rows[entries], bins] = self.counts[entries]
        bin_counts[:, -1] = self.n_terms - bin_counts.sum(axis=1)
        return bin_counts

    def by_rank(self, n_common: int) -> np.ndarray:
        """Return word histograms over each text's `n_common` most frequent short words."""
        entries = np.flatnonzero(self.ranks < n_common)
        return self.word_bins(entries, self.ranks[entries], n_common)


class Distances(NamedTuple):
    """Per-text character and word distances from a reference.

    `strain` is the combined distance, normalized to be 1 at the tolerance limit.
    """

    by_chars: np.ndarray
    by_words: np.ndarray
    strain: np.ndarray

    def unless(self, mask: np.ndarray, replacements: "Distances") -> "Distances":
        """Return these distances, substituting `replacements` where `mask` is true."""
        return Distances(*np.where(mask, replacements, self))


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of `counts` and its reference."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p, q = (
        x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-9) for x in (counts, reference)
    )
    return np.sqrt((entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2).clip(0, 1))


def compute_general_distances(texts: Histograms, tolerance: Tolerance) -> Distances:
    """Return each text's distances from the general reference with the lowest `strain`."""
    text_word_bins = np.add.reduceat(
        texts.by_rank(tolerance.common_words), [0, 1, tolerance.common_words], axis=1
    )
    nearest = None
    for ref_classes, ref_word_bins in GENERAL_REFERENCES.values():
        distances = _compute_distances(
            texts,
            np.array(ref_classes),
            text_word_bins,
            np.array(ref_word_bins),
            tolerance,
        )
        nearest = (
            nearest.unless(distances.strain < nearest.strain, distances)
            if nearest
            else distances
        )
    return nearest


def compute_nearest_language_distances(
    texts: Histograms, references: Histograms, tolerance: Tolerance
) -> tuple[np.ndarray, Distances]:
    """Return the index of each text's best-matching reference, and the distances from it.

    References are scored by word overlap, with each shared word weighted by its relative frequency
    in the reference. Ties go to the first reference. A text is only compared with references that
    share a word with it; if there are none, its index is -1 and its `strain` is infinite.
    """
    vocabulary = references.words.dictionary_encode()
    ref_word_ids = vocabulary.indices.to_numpy()
    postings = np.argsort(ref_word_ids)
    posting_counts = np.bincount(ref_word_ids)
    text_word_ids = (
        pc.index_in(texts.words, vocabulary.dictionary).fill_null(-1).to_numpy()
    )
    in_vocab = np.flatnonzero(text_word_ids >= 0)
    starts = (np.cumsum(posting_counts) - posting_counts)[text_word_ids[in_vocab]]
    sizes = posting_counts[text_word_ids[in_vocab]]
    text_entries = in_vocab.repeat(sizes)
    ref_entries = postings[concat_ranges(starts, sizes)]

    ref_rows = references.rows[ref_entries]
    pairs, pair_ids = np.unique(
        texts.rows[text_entries] << 32 | ref_rows, return_inverse=True
    )
    overlap_scores = texts.counts[text_entries] * (
        references.counts[ref_entries] / references.n_terms[ref_rows]
    )
    pairs = pairs[np.lexsort((-np.bincount(pair_ids, overlap_scores), pairs >> 32))]
    best_pairs = pairs[find_run_starts(pairs >> 32)]
    best_refs = np.full(len(texts.n_terms), -1)
    best_refs[best_pairs >> 32] = best_pairs & 2**32 - 1

    is_best = best_refs[texts.rows[text_entries]] == ref_rows
    n_common = tolerance.common_words
    text_word_bins = texts.word_bins(
        text_entries[is_best], references.ranks[ref_entries[is_best]], n_common
    )
    ref_classes = references.classes[best_refs]
    ref_word_bins = references.by_rank(n_common)[best_refs]
    distances = _compute_distances(
        texts, ref_classes, text_word_bins, ref_word_bins, tolerance
    )
    return best_refs, distances._replace(
        strain=np.where(best_refs < 0, np.inf, distances.strain)
    )


def _compute_distances(
    texts: Histograms,
    ref_classes: np.ndarray,
    text_word_bins: np.ndarray,
    ref_word_bins: np.ndarray,
    tolerance: Tolerance,
) -> Distances:
    char_distance = jensen_shannon_distance(texts.classes, ref_classes)
    word_distance = jensen_shannon_distance(text_word_bins, ref_word_bins)
    n_chars = texts.classes.sum(axis=1)
    n_words = np.maximum(texts.n_words, texts.n_terms)

    def compute_limit(
        asymptotic_limit: float, n_bins: int, n_samples: np.ndarray
    ) -> np.ndarray:
        sampling_noise = (n_bins - 1) / (8 * math.log(2) * n_samples.clip(1))
        return np.sqrt(asymptotic_limit**2 + tolerance.noise_margin * sampling_noise)

    # Adjacent characters are not independent, so halve the effective sample size.
    char_limit = compute_limit(
        tolerance.max_char_distance, len(CHARACTER_CLASSES), n_chars / 2
    )
    word_limit = compute_limit(
        tolerance.max_word_distance, tolerance.common_words + 1, n_words
    )
    normalized_distance = np.hypot(
        char_distance / char_limit * (n_chars >= tolerance.min_histogram_chars),
        word_distance / word_limit * (n_words >= tolerance.min_histogram_words),
    )
    return Distances(char_distance, word_distance, normalized_distance)
