"""Reject documents whose character or word distributions do not resemble any language.

The same rule applies to every text regardless of its language tag: by Jensen-Shannon distance, it
must be close to either the fitted reference with the highest word overlap or a general reference.
Tags are used only to group texts for fitting. Junk text cannot form a language reference, because
both the texts used in a fit and the fitted result must be clearly close to a general reference.
"""

import unicodedata
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.llm.batches import to_bytes_and_offsets, rebatch_by_bytes
from hostsieve.llm.documents import select_with_key, text_or_empty
from hostsieve.llm.languages import (
    CHARACTER_CLASSES,
    Histograms,
    Tolerance,
    compute_general_distances,
    compute_nearest_language_distances,
)
from hostsieve.llm.word_bags import Bags, classify_bytes, is_lead_byte
from hostsieve.scale.ordering import top_n_per_group
from hostsieve.scale.scratch import materialize, scratch_scope
from hostsieve.sources.tasks import Batches

COUNTED_SYMBOLS = b"#*$%&|<>"
UNDETERMINED_LANG = "und"
# Function words are short in every language: match up to four letters plus any combining marks.
SHORT_WORD_PATTERN = r"^(\pL\pM*){1,4}$"

_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_HISTOGRAMS_SCHEMA = "classes array<long>, n_terms long, words array<string>, counts array<int>, is_prose boolean"
_COMPARISON_SCHEMA = (
    "nearest_lang string, char_distance double, word_distance double, divergent boolean"
)
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds (word count, share of words in repeated trigrams) and distance limits."""

    min_words: int = 50
    max_repeat_percent: int = 50
    tolerance: Tolerance = Tolerance()


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics for each row's `text` and flag passing rows as `kept`.

    Returns one row per input row: `doc_id`, `DOCUMENT_KEY`, the counts `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` and `n_repeat_words`, `base_failed`, the `nearest_lang` with its
    `char_distance` and `word_distance`, and a `divergent` flag based on those distances. If a text
    is too far from its language and closer to a general reference, the distances are to that
    reference and `nearest_lang` is null.

    The language is the primary subtag, so `en-GB` is `en`; a null or malformed `lang` is `und`.
    Ties in word overlap go to the language fitted from more texts, then to the first by name.
    Null and empty texts have zero words and null distances, and fail the base rules. Duplicate
    rows and rows with a null id are scored independently, but texts are deduplicated for fitting.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_with_key(
        docs,
        _primary_language().alias("lang"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    profiles = materialize(
        _compute_profiles(texts, rules.tolerance).withColumn(
            "base_failed", is_too_short | is_repetitive
        )
    )
    prose = profiles.filter(F.col("is_prose") & ~F.col("base_failed"))
    scored = _compare_to_references(
        profiles, _fit_language_references(prose, rules.tolerance), rules.tolerance
    )
    return scored.withColumn("kept", ~F.col("base_failed") & ~F.col("divergent"))


def _primary_language() -> Column:
    """Extract the two- or three-letter primary subtag, which caps cardinality at 18,252."""
    subtag = F.regexp_extract(F.lower("lang"), r"\A([a-z]{2,3})(?:[-_]|\z)", 1)
    return F.coalesce(F.nullif(subtag, F.lit("")), F.lit(UNDETERMINED_LANG))


def _compute_profiles(texts: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Replace `text` with the columns in `_BASE_COUNT_COLUMNS` and `_HISTOGRAMS_SCHEMA`."""

    def profile_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            passthrough = batch.drop_columns("text")
            text = batch["text"]
            columns = dict(zip(passthrough.schema.names, passthrough.columns))
            columns |= zip(
                _BASE_COUNT_COLUMNS,
                map(list, zip(*map(_compute_base_counts, text.to_pylist()))),
            )
            profiles = pa.record_batch(
                columns | _count_character_classes(text) | _count_short_words(text)
            )
            yield profiles.append_column(
                "is_prose", _is_clearly_prose(profiles, tolerance)
            )

    profile_schema = StructType.fromDDL(
        "".join(f"{name} long, " for name in _BASE_COUNT_COLUMNS) + _HISTOGRAMS_SCHEMA
    )
    return texts.mapInArrow(
        profile_batches, StructType([*texts.drop("text").schema, *profile_schema])
    )


def _compute_base_counts(text: str) -> tuple:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(data) - sum(map(len, words))),
        len(data) - len(data.translate(None, COUNTED_SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})


def _count_character_classes(texts: pa.Array) -> dict:
    data, offsets = to_bytes_and_offsets(texts)
    n_classes = len(CHARACTER_CLASSES)
    classes = np.where(
        is_lead_byte(data), classify_bytes(data, _classify_character), n_classes
    )
    classes_per_text = np.split(classes, offsets[1:-1])
    return {
        "classes": [
            np.bincount(class_ids, minlength=n_classes)[:n_classes]
            for class_ids in classes_per_text
        ]
    }


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category in "LM":
        class_name = "capital" if character.isupper() else "letter"
    elif category == "P" and character.encode() not in COUNTED_SYMBOLS:
        class_name = "punctuation"
    else:
        class_name = (
            "digit" if category == "N" else "space" if character.isspace() else "symbol"
        )
    return CHARACTER_CLASSES.index(class_name)


def _count_short_words(texts: pa.Array) -> dict:
    bags = Bags.of(texts)
    short_words = bags.only(
        np.asarray(pc.match_substring_regex(bags.words, SHORT_WORD_PATTERN))
    )
    order = np.lexsort((-short_words.counts, short_words.texts))
    return {
        "n_terms": bags.totals(bags.counts),
        "words": pa.ListArray.from_arrays(
            short_words.edges, bags.words.take(short_words.places[order])
        ),
        "counts": pa.ListArray.from_arrays(
            short_words.edges, short_words.counts[order].astype(np.int32)
        ),
    }


def _is_clearly_prose(batch: pa.RecordBatch, tolerance: Tolerance) -> pa.Array:
    """Flag histograms that are close to a general reference, with no allowance for short texts."""
    strict_tolerance = replace(
        tolerance, min_histogram_chars=0, min_histogram_words=0, noise_margin=0
    )
    return pa.array(
        compute_general_distances(Histograms.of(batch), strict_tolerance).strain <= 1
    )


def _fit_language_references(prose: DataFrame, tolerance: Tolerance) -> pa.RecordBatch:
    """Aggregate each language's deduplicated texts into a reference histogram.

    Returns the references that pass the prose check, ordered by descending text count.
    """
    with scratch_scope(prose.sparkSession):
        deduplicated = materialize(prose.dropDuplicates(["lang", "text_key"]))
        class_sums = (F.sum(F.col("classes")[i]) for i in range(len(CHARACTER_CLASSES)))
        totals = deduplicated.groupBy("lang").agg(
            F.count("*").alias("n_texts"),
            F.array(*class_sums).alias("classes"),
            *(F.sum(name).alias(name) for name in ("n_terms", "n_words")),
        )
        word_counts = (
            deduplicated.select("lang", F.inline(F.arrays_zip("words", "counts")))
            .groupBy("lang", F.col("words").alias("word"))
            .agg(F.sum("counts").alias("n"), (-F.sum("counts")).alias("rarity"))
        )
        ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word", "n")))
        top_words = (
            top_n_per_group(
                word_counts, ["lang"], ["rarity", "word"], tolerance.common_words
            )
            .groupBy("lang")
            .agg(ranked_words["word"].alias("words"), ranked_words["n"].alias("counts"))
        )
        references = totals.join(top_words, "lang").toArrow()
    references = references.sort_by([("n_texts", "descending"), ("lang", "ascending")])
    batch = pa.record_batch(
        [column.combine_chunks() for column in references.columns], references.schema
    )
    return batch.filter(_is_clearly_prose(batch, tolerance))


def _compare_to_references(
    profiles: DataFrame, references: pa.RecordBatch, tolerance: Tolerance
) -> DataFrame:
    """Replace `lang` and the histogram columns with the columns in `_COMPARISON_SCHEMA`."""
    columns_to_drop = ["lang", *StructType.fromDDL(_HISTOGRAMS_SCHEMA).names]
    references_bc = profiles.sparkSession.sparkContext.broadcast(references)

    def compare_batches(batches: Batches) -> Batches:
        lang_histograms = Histograms.of(references_bc.value)
        lang_codes = references_bc.value["lang"]
        for batch in batches:
            text_histograms = Histograms.of(batch)
            lang = pa.nulls(batch.num_rows, pa.string())
            distances = compute_general_distances(text_histograms, tolerance)
            if len(lang_codes):
                lang_indices, lang_distances = compute_nearest_language_distances(
                    text_histograms, lang_histograms, tolerance
                )
                use_lang = lang_distances.strain <= np.maximum(distances.strain, 1)
                distances = distances.unless(use_lang, lang_distances)
                lang = lang_codes.take(pa.array(lang_indices, mask=~use_lang))
            is_empty = ~text_histograms.classes.any(axis=1)
            passthrough = batch.drop_columns(columns_to_drop)
            yield pa.record_batch(
                dict(
                    zip(passthrough.schema.names, passthrough.columns),
                    nearest_lang=lang,
                    char_distance=pa.array(distances.by_chars, mask=is_empty),
                    word_distance=pa.array(distances.by_words, mask=is_empty),
                    divergent=~is_empty & (distances.strain > 1),
                )
            )

    schema = StructType(
        [
            *profiles.drop(*columns_to_drop).schema,
            *StructType.fromDDL(_COMPARISON_SCHEMA),
        ]
    )
    return profiles.mapInArrow(compare_batches, schema)
