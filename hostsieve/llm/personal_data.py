"""Detect personal data by bootstrapping from validated seeds, using only built-in Spark functions.

Valid e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The surrounding
words become context patterns, such as "call me _". Patterns and the identifiers they co-occur with
form a bipartite graph, which is scored iteratively as in Agichtein and Gravano's Snowball (2000):
a pattern is trusted if it co-occurs with known identifiers of one kind, and the other values it
matches then become known identifiers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.llm.documents import (
    DOCUMENT_KEY,
    bind_once,
    select_with_key,
    find_all_matches,
    text_or_empty,
)
from hostsieve.scale.joins import lookup_join
from hostsieve.scale.scratch import materialize

# Seed regexes, in the order used to sort spans with the same start. The possessive quantifiers
# and lookbehinds do not change the matches; they keep matching linear on very long runs.
SEED_REGEXES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Candidates for discovery: seven or more digits in groups, or a token containing a digit or an @.
CANDIDATE_REGEX = (
    r"(?<![\w@.+-])(?:\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+(?![\w@])"
    r"|(?=[A-Za-z_.+-]*+[0-9@])[\w@]++(?:[.+-][\w@]++)*+)"
)
DISCOVERED_KIND = "identifier"

_KINDS = [*SEED_REGEXES, DISCOVERED_KIND]
_OCTET_REGEX = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control when a context pattern is trusted.

    A pattern's confidence is its support for one kind, divided by the sum of its support for all
    kinds, the smoothing term `doubt`, and `unknown_weight` per unknown identifier. Support is the
    total confidence of distinct identifiers, so duplicate documents do not inflate it.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    unknown_weight: float = 0.25
    iterations: int = 3


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `DOCUMENT_KEY` and personal data `spans`, sorted by start.

    A span has `start` and `end` (code points, end exclusive), `kind` and `confidence`. Seeds have
    their own kind and confidence 1. Values discovered by patterns have the kind `DISCOVERED_KIND`
    and are marked wherever they occur, unless they overlap a seed.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    without an id get the spans of their own text. If a pattern supports several kinds equally, the
    alphabetically last one is used. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_with_key(docs, text_or_empty().alias("text"))
    mentions = materialize(_extract_mentions(texts))
    is_seed = F.col("kind") != DISCOVERED_KIND
    discovered = _discover_values(mentions, config).select("value", "confidence")
    accepted = lookup_join(mentions.filter(~is_seed), discovered, "value").unionByName(
        mentions.filter(is_seed).withColumn("confidence", F.lit(1.0))
    )
    kind_rank = F.array_position(F.lit(_KINDS), F.col("kind")).alias("listed")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_rank, "end", "kind", "confidence"))
    )
    spans_by_doc = accepted.groupBy(*DOCUMENT_KEY).agg(
        F.transform(sorted_spans, lambda span: span.dropFields("listed")).alias("spans")
    )
    return lookup_join(texts.drop("text"), spans_by_doc, DOCUMENT_KEY, "left").select(
        "doc_id", *DOCUMENT_KEY, F.coalesce("spans", F.array()).alias("spans")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return valid seeds and the candidates that overlap no seed, with offsets and `patterns`."""
    regexes = {**SEED_REGEXES, DISCOVERED_KIND: CANDIDATE_REGEX}
    all_matches = F.concat(
        *(_find_regex_matches(kind, regex) for kind, regex in regexes.items())
    )
    offset_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("ordinal")
    valid_matches = (
        texts.filter(F.col("text").rlike("[0-9@]"))
        .select(*DOCUMENT_KEY, F.inline(all_matches))
        .distinct()
        .repartition(*DOCUMENT_KEY)
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(offset_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_is_valid(F.col("kind"), F.col("value")))
    )
    is_seed = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (last_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        valid_matches.withColumn("overlaps", F.coalesce(overlaps_seed, F.lit(False)))
        .filter(is_seed | ~F.col("overlaps"))
        .select(
            *DOCUMENT_KEY,
            "kind",
            "value",
            "start",
            "end",
            _context_patterns().alias("patterns"),
        )
    )


def _find_regex_matches(kind: str, regex: str) -> Column:
    """Return each match of `regex` with the length of the preceding `gap` and its context."""

    def build_matches(gaps: Column) -> Column:
        return F.transform(
            find_all_matches(F.col("text"), regex),
            lambda value, ordinal: F.struct(
                F.lit(kind).alias("kind"),
                ordinal.alias("ordinal"),
                value.alias("value"),
                F.length(gaps[ordinal]).alias("gap"),
                F.right(gaps[ordinal], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[ordinal + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return bind_once(F.split("text", regex), build_matches)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_card = F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(
        False
    )
    return (
        F.when(
            kind == "ip", value.rlike(rf"\A{_OCTET_REGEX}(?:\.{_OCTET_REGEX}){{3}}\z")
        )
        .when(kind == "card", is_card)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(
            kind == DISCOVERED_KIND,
            (F.length(value) >= _MIN_CANDIDATE_CHARS) & value.rlike("[0-9@]"),
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.reverse(find_all_matches(digits, "."))
    products = F.transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    checksum = F.aggregate(
        products, F.lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
    )
    return checksum % 10 == 0


def _context_patterns() -> Column:
    """Build a mention's context patterns: one word before, two before, two after, one on each side.

    A pattern is omitted if the context has too few words for it.
    """
    words_before = F.reverse(find_all_matches(F.lower("before"), r"\p{L}+"))
    words_after = find_all_matches(F.lower("after"), r"\p{L}+")
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            F.concat(F.get(words_before, 0), F.lit(" _")),
            F.concat(
                F.get(words_before, 1), space, F.get(words_before, 0), F.lit(" _")
            ),
            F.concat(F.lit("_ "), F.get(words_after, 0), space, F.get(words_after, 1)),
            F.concat(F.get(words_before, 0), F.lit(" _ "), F.get(words_after, 0)),
        )
    )


def _discover_values(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each non-seed `value` with the `kind` and `confidence` of its best trusted pattern."""
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    degrees = materialize(edges.groupBy("pattern").agg(F.count("*").alias("degree")))
    seeds = materialize(
        mentions.filter(F.col("kind") != DISCOVERED_KIND)
        .select("value", "kind", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    candidate_edges = lookup_join(edges, seeds, "value", "left_anti")
    discovered = seeds.limit(0)
    for _ in range(config.iterations):
        trusted_patterns = _select_trusted_patterns(
            edges, degrees, seeds.unionByName(discovered), config
        )
        discovered = materialize(
            lookup_join(candidate_edges, trusted_patterns, "pattern")
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("value", "best.kind", "best.confidence")
        )
        if discovered.isEmpty():
            break
    return discovered


def _select_trusted_patterns(
    edges: DataFrame,
    degrees: DataFrame,
    known_values: DataFrame,
    config: BootstrapConfig,
) -> DataFrame:
    # Decimal sums do not depend on row order, so reruns select the same patterns.
    support = F.sum(F.col("confidence").cast("decimal(7, 6)"))
    n_unknown = F.col("degree") - F.col("all_support")
    denominator = (
        F.col("all_support") + config.doubt + config.unknown_weight * n_unknown
    )
    return (
        lookup_join(edges, known_values, "value")
        .groupBy("pattern", "kind")
        .agg(support.alias("support"))
        .groupBy("pattern")
        .agg(
            F.max(F.struct("support", "kind")).alias("best"),
            F.sum("support").alias("all_support"),
        )
        .join(degrees, "pattern")
        .select(
            "pattern",
            "best.kind",
            (F.col("best.support") / denominator).alias("confidence"),
        )
        .filter(F.col("confidence") >= config.min_confidence)
    )
