"""Shared model utilities: the result type, feature hashing and the train/holdout split."""

from typing import NamedTuple

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5
N_FEATURES = 1 << 16


class ModelResult(NamedTuple):
    """A model's predictions and a summary report."""

    predictions: DataFrame
    report: DataFrame


def is_held_out(key: Column) -> Column:
    """Flag holdout rows deterministically: keys with the same string value get the same split."""
    return F.crc32(key.cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def hash_features(df: DataFrame, tokens_col: str) -> DataFrame:
    """Add binary token `features`. Hashing keeps the model size fixed as the data grows."""
    hashing_tf = HashingTF(
        inputCol=tokens_col, outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(df)
