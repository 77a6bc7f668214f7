"""Builders for small test corpora. All prose, addresses and numbers in these tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key text_key row data words size count kept copies copy spans fingerprint score kind"
    " value rank place part toxic n_words stratum origin marks col"
).split()

_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit für".split(),
}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows)).repartition(3)


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of pseudo-words mixed with about one-third function words from `lang`."""
    words = []
    for i in range(n_words):
        if rng.random() < 1 / 3:
            word = rng.choices(
                _FUNCTION_WORDS[lang], [1 / rank for rank in range(1, 11)]
            )[0]
        else:
            word = "".join(
                rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
            )
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)
