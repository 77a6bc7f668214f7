"""Predefined queries that apply the operators to a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.llm.alignment import align_tokens, score_links
from hostsieve.llm.decontamination import find_contamination
from hostsieve.llm.main_text import extract_main_text
from hostsieve.llm.mixing import mix_sources
from hostsieve.llm.personal_data import (
    DISCOVERED_KIND,
    SEED_REGEXES,
    find_personal_data,
)
from hostsieve.llm.phrases import mine_phrases
from hostsieve.llm.piece_model import PieceModel
from hostsieve.llm.pieces import decode_pieces, encode_pieces
from hostsieve.llm.quality import score_quality
from hostsieve.llm.repeats import remove_repeated_substrings
from hostsieve.llm.simhash import near_duplicates
from hostsieve.llm.tokens import Vocabulary
from hostsieve.llm.toxicity import score_toxicity
from hostsieve.llm.training_order import write_shards
from hostsieve.queries.views import lower_ascii_sql
from hostsieve.scale.scratch import create_output_dir
from hostsieve.session import configure

N_FOLDS = 5
TOP_PHRASES = 2000


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table."""
    return configure(spark).read.parquet(f"{sf_dir}/{table_name}.parquet")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language, and `kept` flag."""
    return score_quality(read_corpus_table(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "nearest_lang", "char_distance", "word_distance"),
    )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shards of token ids and return the location of each sequence."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return write_shards(docs, create_output_dir(spark, "shards"), Vocabulary.load())


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicates(read_corpus_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages and hash the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               {lower_ascii_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n,
           unnest([words[i:i + least(len(words), 10) - 1]
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE is_item AND len(words) > 0),
places AS (
    SELECT id AS doc_id, place, list(word) OVER (
               PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts WHERE NOT is_item)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS hit
    FROM (SELECT doc_id, place, ahead[:n] AS passage FROM places, (SELECT DISTINCT n FROM windows))
    JOIN windows USING (passage))
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits ON doc_id = id GROUP BY id, n_words"""


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's seed span counts by kind, a seed digest, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    seed_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_REGEXES),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the remainder."""
    return remove_repeated_substrings(
        read_corpus_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels with one fold held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out)
    return score_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.get("evidence.doc_id", 0).alias("nearest_example"),
        F.get("evidence.cosine", 0).alias("nearest_cosine"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score its links by corpus frequency."""
    tokenizer_a = Vocabulary.load(default_name="byte_bpe_50k.json")
    tokenizer_b = PieceModel.load()
    aligned = align_tokens(
        read_corpus_table(spark, sf_dir, "documents"), tokenizer_a, tokenizer_b
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    model = PieceModel.load()
    encoded = encode_pieces(read_corpus_table(spark, sf_dir, "documents"), model)
    return decode_pieces(encoded, model).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top `TOP_PHRASES` phrases per language by association score."""
    phrases = mine_phrases(read_corpus_table(spark, sf_dir, "documents"))
    return phrases.filter(F.col("rank") <= TOP_PHRASES)
