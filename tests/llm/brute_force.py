"""Brute-force reference implementations of the corpus operators."""

import hashlib
import html
import math
import re
import string
import struct
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import regex
import xxhash

from tests.llm.published_tokenizers import (
    byte_level,
    encode_byte_level,
    sentence_pieces,
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Thai}\p{Lao}\p{Myanmar}\p{Khmer}\p{Hiragana}\p{Katakana}\p{Han}ー]"
)
_TERM_PATTERN = regex.compile(
    rf"(?V1){_UNSPACED_SCRIPT_PATTERN}|[[\p{{L}}\p{{M}}\p{{N}}]--{_UNSPACED_SCRIPT_PATTERN}]+"
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return _TERM_PATTERN.findall((text or "").lower())


def signed_hash(data: bytes, seed: int = 42) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data, seed % 2**64), signed=True)


def positions_to_spans(positions: set[int]) -> list[dict]:
    groups = groupby(enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0])
    runs = [[pos for _, pos in group] for _, group in groups]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def simhash(text: str | None) -> int:
    words = split_words((text or "").translate(_ASCII_LOWER_TABLE))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    roots = {key: key for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        is_near_duplicate = (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance
        if is_near_duplicate and roots[left] != roots[right]:
            low, high = sorted((roots[left], roots[right]))
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def contamination(text: str | None, benchmark_items: list[tuple]) -> tuple:
    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_ASCII_LOWER_TABLE)
            )
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        item_words = tokenize(item_text)
        n = min(len(item_words), 10)
        ngrams = {item_words[i : i + n] for i in range(len(item_words) - n + 1)} - {()}
        for i in range(len(words) - n + 1):
            if words[i : i + n] in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(words),
        positions_to_spans(matched_positions),
        len(matched_positions),
        sorted(matched_ids - {None}),
    )


def find_seed_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        luhn_products = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(n, 10)) for n in luhn_products) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_spans(texts: dict, window_size: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts, key=lambda doc_id: (doc_id is None, doc_id)):
        data, removed_positions = (texts[doc_id] or "").encode(), set()
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(data[start : start + window_size])
        deduplicated = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        results[doc_id] = len(data), positions_to_spans(removed_positions), deduplicated
    return results


def compute_mix_targets(sizes: dict, weights=(5, 2, 1), budget=1.0) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets = {}
    while uncapped_weights:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name in uncapped_weights
            if uncapped_weights[name] * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 3.0 * sizes[name]
            del uncapped_weights[name]
    return targets


def feistel_permute(index: int, n: int, key: str) -> int:
    radix = 2
    while radix * radix < n:
        radix *= 2
    subkeys = hashlib.blake2b(key.encode(), digest_size=48).digest()
    while True:
        left, right = divmod(index, radix)
        for start in range(0, 48, 8):
            mixed = right ^ int.from_bytes(subkeys[start : start + 8], "little")
            mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
            left, right = right, left ^ (mixed ^ mixed >> 31) % radix
        index = left * radix + right
        if index < n:
            return index


def apply_bpe_merges(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while candidates := [
        i for i in range(len(symbols) - 1) if "".join(symbols[i:][:2]) in scores
    ]:
        best = max(candidates, key=lambda i: scores[symbols[i] + symbols[i + 1]])
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    return symbols


def alignment(text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Align two tokenizations by byte overlap and return both token counts, groups and links."""
    if not text or "\u2581" in text:
        return 0, 0, [], []
    processor = sentence_pieces()
    a_ids = encode_byte_level(f" {text}")
    b_ids = processor.encode(text)
    b_pieces = [
        "x" if processor.is_byte(i) else processor.id_to_piece(i).replace("▁", " ")
        for i in b_ids
    ]
    a_byte_to_token = [
        pos for pos, id_ in enumerate(a_ids) for _ in byte_level().id_to_token(id_)
    ]
    b_byte_to_token = [
        pos for pos, piece in enumerate(b_pieces) for _ in piece.encode()
    ]
    links = sorted(set(zip(a_byte_to_token, b_byte_to_token, strict=True)))
    groups = []
    for i, j in links:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
    serialized_groups = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return (
        len(a_ids),
        len(b_ids),
        serialized_groups,
        [(a_ids[i], b_ids[j]) for i, j in links],
    )


def score_alignments(texts: list[str | None]) -> list[tuple]:
    alignments = [alignment(text) for text in texts]
    counts = Counter(link for *_, links in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (n_a, n_b, len(groups), ";".join(groups), len(links))
        + (
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        )
        for n_a, n_b, groups, links in alignments
    ]


def find_collocations(
    rows: list[tuple], min_count: int, subsumption_percent: int = 100
) -> list[tuple]:
    """Rank the collocations of each language, given `(text, lang)` rows."""
    counts_by_lang, ranked = defaultdict(Counter), []
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(_ASCII_LOWER_TABLE)
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(_word_ngrams(words))
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        frequent = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            sub_ngram
            for ngram in frequent
            for sub_ngram in _word_ngrams(ngram)
            if sub_ngram != ngram
            and 100 * counts[ngram] >= subsumption_percent * counts[sub_ngram]
        }
        collocations = []
        for words in frequent - subsumed:
            splits = [
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *part_counts = min(
                (1000 * counts[words] * n_words // (x * y), k, x, y)
                for k, x, y in splits
            )
            collocations.append(
                (" ".join(words), counts[words], *part_counts, n_words, score)
            )
        collocations.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(collocations, 1)]
    return ranked


def _word_ngrams(words: tuple) -> list[tuple]:
    return [words[i : i + n] for n in range(1, 6) for i in range(len(words) - n + 1)]


def toxicity(texts: dict, labels: dict, settings) -> dict:
    """Return each document's nearest neighbors, vote and score using all-pairs cosine similarity."""
    texts = {doc_id: text or "" for doc_id, text in texts.items()}
    ids_by_text = defaultdict(list)
    for doc_id in sorted(labels):
        ids_by_text[texts[doc_id]].append(doc_id)
    sampled_texts = sorted(ids_by_text, key=lambda text: signed_hash(text.encode()))[
        : settings.max_labelled
    ]
    mean_labels = {
        ids_by_text[text][0]: np.mean([labels[id_] for id_ in ids_by_text[text]])
        for text in sampled_texts
    }
    ids_by_class = [
        [id_ for id_ in mean_labels if (mean_labels[id_] >= 0.5) == is_toxic]
        for is_toxic in (True, False)
    ]
    term_counts = {
        doc_id: Counter(extract_terms(text)) for doc_id, text in texts.items()
    }

    weights = {}
    class_sizes = np.array([len(class_ids) for class_ids in ids_by_class])
    for term, doc_freq in Counter(
        term for counts in term_counts.values() for term in counts
    ).items():
        class_doc_freqs = np.array(
            [
                sum(term in term_counts[id_] for id_ in class_ids)
                for class_ids in ids_by_class
            ]
        )
        observed = np.array([class_doc_freqs, class_sizes - class_doc_freqs])
        expected = np.outer(observed.sum(axis=1), class_sizes) / class_sizes.sum()
        g_statistic = (
            2
            * (
                observed[observed > 0]
                * np.log(observed[observed > 0] / expected[observed > 0])
            ).sum()
        )
        lift = np.divide(*(class_doc_freqs / class_sizes + 1 / class_sizes.sum()))
        shrunk_log_lift = math.log(max(lift, 1)) * max(
            1 - settings.min_significance / max(g_statistic, 1), 0
        )
        idf = 1 + math.log((1 + len(texts)) / (1 + doc_freq))
        weights[term] = idf * (1 + settings.emphasis * shrunk_log_lift**2)
    vectors = {}
    for doc_id, counts in term_counts.items():
        vector = np.array(
            [term in counts and 1 + math.log(counts[term]) for term in weights]
        )
        vector = vector * list(weights.values())
        vectors[doc_id] = vector / (np.linalg.norm(vector) or 1)
    example_ids = [
        id_
        for class_ids in ids_by_class
        for id_ in class_ids[: settings.max_examples // 2]
    ]

    def find_neighbors(doc_id: int, exclude_id: int | None = None) -> list[tuple]:
        candidates = [
            (id_, mean_labels[id_], vectors[id_] @ vectors[doc_id])
            for id_ in example_ids
            if id_ != exclude_id
        ]
        candidates.sort(key=lambda neighbor: (-round(neighbor[2], 12), neighbor[0]))
        return [neighbor for neighbor in candidates[: settings.k] if neighbor[2] > 0]

    def compute_vote(neighbors: list[tuple]) -> float:
        vote_weights = [1.1 / (1.1 - cosine) for _, _, cosine in neighbors]
        return np.dot(vote_weights, [label for _, label, _ in neighbors]) / (
            1 + sum(vote_weights)
        )

    votes = np.array(
        [
            round(compute_vote(find_neighbors(id_, exclude_id=id_)), 3)
            for id_ in mean_labels
        ]
    )
    toxic = np.array(list(mean_labels.values()))
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + (1 - toxic) / (
        (1 - toxic).sum() + 2
    )
    slope = intercept = 0.0
    for _ in range(20_000):
        errors = targets - 1 / (1 + np.exp(-(slope * votes + intercept)))
        slope, intercept = (
            slope + 4 * (errors * votes).mean(),
            intercept + 4 * errors.mean(),
        )
    neighbors_by_doc = {doc_id: find_neighbors(doc_id) for doc_id in texts}
    return {
        doc_id: (
            neighbors,
            compute_vote(neighbors),
            1 / (1 + math.exp(-slope * compute_vote(neighbors) - intercept)),
        )
        for doc_id, neighbors in neighbors_by_doc.items()
    }


def two_passes(page: str, stop_words: frozenset) -> str:
    """Extract the main text of a Latin-script page whose body is a sequence of plain `div` tags."""

    def extract_visible_text(markup: str) -> str:
        return " ".join(
            html.unescape(re.sub("<[^>]*>", "", markup.replace("<br>", " "))).split()
        )

    blocks, depth, section = [], 0, 0
    for tag, markup in re.findall(
        r"(?s)<(/?(?:div|p|li))>(.*?)(?=</?(?:div|p|li)>|\Z)", page
    ):
        section += tag == "div" and depth == 0
        depth += {"div": 1, "/div": -1}.get(tag, 0)
        if text := extract_visible_text(markup):
            link_text = extract_visible_text(
                "".join(re.findall("(?s)<a .*?</a>", markup))
            )
            is_link_dense = 2 * len(link_text.replace(" ", "")) > len(
                text.replace(" ", "")
            )
            sibling_key = "top" if (tag, depth) == ("div", 1) else (tag, section)
            blocks.append((text, is_link_dense, sibling_key))

    candidates = [
        text
        for text, is_link_dense, _ in blocks
        if len(text) >= 70 and not is_link_dense
    ]
    words = {
        text: [w.strip(string.punctuation) for w in text.lower().split()]
        for text in candidates
    }
    page_words = [word for text in candidates for word in words[text]]
    if 4 * sum(word in stop_words for word in page_words) < len(page_words):
        stop_words |= {
            word for word in page_words if len(word) <= 3 and word[:1].isalpha()
        }
    prose = {
        t
        for t in candidates
        if sum(w in stop_words for w in words[t]) >= 0.12 * len(words[t])
    }
    prose = prose or set(candidates)

    labels = []
    for text, is_link_dense, sibling_key in blocks:
        if is_link_dense and sibling_key[0] == "p" and text[-1] in ".!?":
            labels.append("short")
        elif is_link_dense or "©" in text or (len(text) >= 200 and text not in prose):
            labels.append("bad")
        else:
            labels.append(
                "short" if text not in prose else "good" if len(text) >= 200 else "near"
            )
    if "good" not in labels:
        labels = ["good" if label == "near" else label for label in labels]
    if "good" not in labels:
        label_tag_pairs = zip(labels, (sibling_key[0] for _, _, sibling_key in blocks))
        labels = [
            "good" if pair == ("short", "p") else pair[0] for pair in label_tag_pairs
        ]
    for ambiguous_label in ("near", "short"):
        resolved = [i for i, label in enumerate(labels) if label in ("good", "bad")]
        for i in [i for i, label in enumerate(labels) if label == ambiguous_label]:
            neighbors = [j for j in resolved if j < i][-1:] + [
                j for j in resolved if j > i
            ][:1]
            good_neighbors = [j for j in neighbors if labels[j] == "good"]
            extends_good_block = any(
                ambiguous_label == "near" or blocks[j][2] == blocks[i][2]
                for j in good_neighbors
            )
            labels[i] = (
                "good" if len(good_neighbors) == 2 or extends_good_block else "bad"
            )
    return "\n".join(
        block[0] for block, label in zip(blocks, labels) if label == "good"
    )


def quality(
    rows: list[tuple], general_references: list[tuple], tolerance
) -> list[tuple]:
    """Return `(kept, nearest_lang, char_distance, word_distance)` for each `(text, lang_tag)` row."""

    def classify_char(char: str) -> int:
        category = unicodedata.category(char)[0]
        conditions = [
            category in "LM" and not char.isupper(),
            category in "LM",
            category == "N",
            char.isspace(),
        ]
        return [*conditions, category == "P" and char not in "#*%&", True].index(True)

    def build_profile(text: str) -> tuple:
        char_counts = Counter(map(classify_char, text))
        terms = Counter(extract_terms(text))
        short_words = [
            word for word in terms if regex.fullmatch(r"(\p{L}\p{M}*){1,4}", word)
        ]
        top_words = sorted(short_words, key=lambda word: (-terms[word], word))[:20]
        return (
            [char_counts[i] for i in range(6)],
            terms,
            top_words + [None] * (20 - len(top_words)),
        )

    def build_word_histogram(terms: Counter, top_words: list) -> list:
        return [
            *(terms[word] for word in top_words),
            terms.total() - sum(terms[w] for w in top_words),
        ]

    def jensen_shannon_distance(left: list, right: list) -> float:
        pairs = [(a / (sum(left) or 1), b / sum(right)) for a, b in zip(left, right)]
        divergence_terms = (
            p / 2 * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p
        )
        return math.sqrt(max(sum(divergence_terms), 0))

    def score_against_reference(
        text: str,
        ref_char_counts: list,
        ref_top_words: list | None,
        ref_word_counts: list,
        strict: bool,
    ) -> tuple:
        char_counts, terms, top_words = profiles[text]
        word_counts = build_word_histogram(terms, ref_top_words or top_words)
        word_counts = (
            word_counts
            if ref_top_words
            else [word_counts[0], sum(word_counts[1:-1]), word_counts[-1]]
        )
        distances = jensen_shannon_distance(
            char_counts, ref_char_counts
        ), jensen_shannon_distance(word_counts, ref_word_counts)
        sample_size = max(terms.total(), len(split_words(text)), 1)
        noise = 0 if strict else tolerance.noise_margin / (8 * math.log(2))
        limits = (
            0.2**2 + noise * 5 / max(len(text) / 2, 1),
            0.22**2 + noise * 20 / sample_size,
        )
        checks_enabled = strict or len(text) >= 200, strict or sample_size >= 50
        checks = zip(distances, checks_enabled, limits)
        return (
            sum(d**2 * is_enabled / limit for d, is_enabled, limit in checks),
            *distances,
        )

    def score_against_general(text: str, strict: bool = False) -> tuple:
        return min(
            score_against_reference(text, chars, None, words, strict)
            for chars, words in general_references
        )

    profiles = {text or "": build_profile(text or "") for text, _ in rows}
    prose_by_lang = defaultdict(set)
    for text, lang_tag in rows:
        if (
            not base_counts(text)[-1]
            and score_against_general(text, strict=True)[0] <= 1
        ):
            primary_subtag = re.split("[-_]", (lang_tag or "").lower())[0]
            prose_by_lang[
                primary_subtag if re.fullmatch("[a-z]{2,3}", primary_subtag) else "und"
            ].add(text)
    references = {}
    for lang in sorted(
        prose_by_lang, key=lambda lang: (-len(prose_by_lang[lang]), lang)
    ):
        pooled_text = " ".join(prose_by_lang[lang])
        profiles[pooled_text] = char_counts, terms, top_words = build_profile(
            pooled_text
        )
        char_counts[3] -= len(prose_by_lang[lang]) - 1
        if score_against_general(pooled_text, strict=True)[0] <= 1:
            references[lang] = (
                char_counts,
                top_words,
                build_word_histogram(terms, top_words),
            )

    results = []
    for text, _ in rows:
        terms = profiles[text or ""][1]
        overlap_by_lang = {
            lang: sum(
                terms[word] * n / sum(counts) for word, n in zip(top_words, counts)
            )
            for lang, (_, top_words, counts) in references.items()
        }
        best_match, lang = score_against_general(text or ""), max(
            overlap_by_lang, key=overlap_by_lang.get, default=None
        )
        lang_match = (
            score_against_reference(text, *references[lang], False)
            if overlap_by_lang.get(lang)
            else (math.inf,)
        )
        best_match, lang = (
            (lang_match, lang)
            if lang_match[0] <= max(best_match[0], 1)
            else (best_match, None)
        )
        is_kept = not base_counts(text)[-1] and best_match[0] <= 1
        results.append((is_kept, lang, *(best_match[1:] if text else (None, None))))
    return results


def compute_pareto_mix(rows: list[tuple], seed: int) -> list[tuple]:
    """Return the inclusion probability and copy count for each `(doc_id, text, source)` row."""
    docs_by_source, results = defaultdict(list), []
    for doc_id, text, source in rows:
        doc_hash = signed_hash(struct.pack("<i", seed))
        for key in (doc_id, signed_hash(text.encode())):
            doc_hash = signed_hash(struct.pack("<q", key), doc_hash)
        docs_by_source[source].append(
            (doc_id, len(split_words(text)), doc_hash % 2**64 / 2**64)
        )
    totals = {
        source: sum(size for _, size, _ in docs)
        for source, docs in docs_by_source.items()
    }
    for source, target in compute_mix_targets(totals).items():
        full_epochs, remainder = divmod(target, totals[source])
        low, high = 0.0, 1.0
        for _ in range(100):
            mid = (low + high) / 2
            expected_size = sum(
                size * min(1, size * mid) for _, size, _ in docs_by_source[source]
            )
            low, high = (mid, high) if expected_size < remainder else (low, mid)
        ranked = []
        for doc_id, size, uniform in docs_by_source[source]:
            p = min(1.0, size * low)
            ranked.append(
                (uniform / (1 - uniform) * (1 - p) / (p or 1), doc_id, size, p)
            )
        ranked.sort()
        cumulative_sizes = np.cumsum([0, *(size for _, _, size, _ in ranked)])
        n_sampled = np.abs(cumulative_sizes - remainder).argmin()
        results += [
            (r[1], r[3], int(full_epochs) + int(i < n_sampled))
            for i, r in enumerate(ranked)
        ]
    return results


def bootstrap_confidences(mentions: list[tuple], settings) -> dict[str, float]:
    """Return the confidence of each discovered value. Mentions have two context words per side."""
    values_by_pattern = defaultdict(set)
    for before, value, _, after in mentions:
        prev_word = before[1]
        for pattern in (
            (prev_word, "_"),
            (*before, "_"),
            ("_", *after),
            (prev_word, "_", after[0]),
        ):
            values_by_pattern[pattern].add(value)
    seeds, discovered = {
        value: (1.0, kind) for _, value, kind, _ in mentions if kind
    }, {}
    for _ in range(settings.iterations):
        known, discovered = seeds | discovered, {}
        for values in values_by_pattern.values():
            support = Counter()
            for confidence, kind in (known[value] for value in values & known.keys()):
                support[kind] += confidence
            max_support, kind = max(
                ((n, kind) for kind, n in support.items()), default=(0, None)
            )
            unknown_penalty = settings.unknown_weight * (len(values) - support.total())
            confidence = max_support / (
                support.total() + settings.doubt + unknown_penalty
            )
            if confidence >= settings.min_confidence:
                for value in values - seeds.keys():
                    discovered[value] = max(
                        discovered.get(value, (0,)), (confidence, kind)
                    )
    return {value: confidence for value, (confidence, _) in discovered.items()}
