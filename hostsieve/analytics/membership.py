"""A blocked Bloom filter of all rules, small enough for devices that cannot store the full lists.

Each rule sets bits within one block of eight 64-bit words (Putze et al., 2007). The filter is a
DataFrame of blocks, built by an aggregation and probed by a join, so it stays distributed.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.operators import matching

WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# About 19 bits per rule, for a false positive rate of roughly 3 in 10,000.
RULES_PER_BLOCK = 27
EXTRA_BLOCKS = 256


def build_bloom_filter(rules: DataFrame) -> DataFrame:
    """Build the Bloom filter from distinct, normalized `rules`, which should be materialized."""
    n_blocks = rules.count() // RULES_PER_BLOCK + EXTRA_BLOCKS
    rule = F.col("rule")
    return (
        rules.withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
        .groupBy("n_blocks", _block(rule).alias("block"))
        .agg(*(F.bit_or(_bit_mask(rule, word)).alias(word) for word in WORD_COLUMNS))
        .sortWithinPartitions("block")
    )


def probe_bloom_filter(hosts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Flag whether each `host` is `maybe_blocked`: no false negatives and rare false positives."""
    zone = F.col("zone")
    all_bits_set = reduce(
        operator.and_,
        (
            F.col(word).bitwiseAND(_bit_mask(zone, word)) == _bit_mask(zone, word)
            for word in WORD_COLUMNS
        ),
    )
    return (
        matching.explode_zones(hosts, "host")
        .withColumn("n_blocks", blocks.agg(F.max("n_blocks")).scalar())
        .withColumn("block", _block(zone))
        .join(blocks.drop("n_blocks"), "block", "left")
        .groupBy("host")
        .agg(F.bool_or(F.coalesce(all_bits_set, F.lit(False))).alias("maybe_blocked"))
    )


def _block(name: Column) -> Column:
    return F.pmod(F.xxhash64(name), F.col("n_blocks"))


def _bit_mask(name: Column, word: str) -> Column:
    """Return the mask of the two bits that a name sets in one word of its block."""
    hashed = F.xxhash64(name, F.lit(word))
    positions = (hashed.bitwiseAND(63), F.shiftrightunsigned(hashed, 58))
    one = F.lit(1).cast("bigint")
    first, second = (
        F.call_function("shiftleft", one, pos.cast("int")) for pos in positions
    )
    return first.bitwiseOR(second)
