"""Encode documents as SentencePiece ids and decode them, without the sentencepiece library.

Both operations are a single pass with no shuffle. Each task holds the model, whose size scales with
the vocabulary, and a bounded cache of recent words. Ids are packed as little-endian unsigned 32-bit
integers, the format that trainers memory-map.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.llm.batches import to_bytes_and_offsets, rebatch_by_bytes
from hostsieve.llm.documents import text_or_empty
from hostsieve.llm.piece_model import CONTROL, ID_DTYPE, NORMAL, PieceModel
from hostsieve.sources.tasks import Batches

_BATCH_BYTES = 2 << 20
# Python's surrogateescape handler maps each invalid UTF-8 byte to one of these code points.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    docs: DataFrame, model: PieceModel, with_ends: bool = True
) -> DataFrame:
    """Return each row's `doc_id` and packed token `ids`, wrapped in BOS and EOS if `with_ends`.

    The ids match the sentencepiece library with sampling disabled. Ties between merges go to the
    leftmost, and out-of-vocabulary characters fall back to bytes. A null or empty text yields only
    BOS and EOS, long texts are not truncated, and invalid UTF-8 is replaced with U+FFFD. Duplicate
    rows and rows with a null id are encoded independently. Other columns are ignored, and empty
    input returns an empty result.
    """
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    bos, eos = (
        np.array([id_] * with_ends, ID_DTYPE) for id_ in (model.begin_id, model.end_id)
    )

    def encode_batches(batches: Batches) -> Batches:
        tokenize = model.splitter()
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            ids = [
                b"".join([bos, tokenize(text), eos])
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "ids", pa.array(ids, pa.binary())
            )

    return texts.mapInArrow(
        encode_batches, StructType([texts.schema["doc_id"]]).add("ids", "binary")
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's packed `ids` into a `text` column, replacing any existing one.

    As in the sentencepiece library, the leading space added by encoding is stripped, control ids
    emit no text but terminate a UTF-8 sequence, and each invalid byte becomes U+FFFD. Null or empty
    `ids` decode to an empty string. An out-of-vocabulary id raises an error.
    """
    df = df.drop("text")
    schema = StructType(list(df.schema)).add("text", "string")
    piece_bytes = pa.array(model.spellings(), pa.large_binary())
    kinds = np.array(model.kinds, "u1")
    adds_space = model.adds_space

    def decode_ids(ids: np.ndarray) -> str:
        data, offsets = to_bytes_and_offsets(piece_bytes.take(ids))
        is_control = kinds[ids] == CONTROL
        text = "".join(map(_decode_utf8, np.split(data, offsets[:-1][is_control])))
        starts_with_normal_piece = text and kinds[ids[is_control.argmin()]] == NORMAL
        return (
            text.removeprefix(" ") if adds_space and starts_with_normal_piece else text
        )

    def decode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "ids", _BATCH_BYTES):
            texts = [
                decode_ids(np.frombuffer(ids, ID_DTYPE))
                for ids in batch["ids"].to_pylist()
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return df.withColumn("ids", F.coalesce("ids", F.lit(b""))).mapInArrow(
        decode_batches, schema
    )


def _decode_utf8(spelled: np.ndarray) -> str:
    try:
        return str(spelled, "utf-8")
    except UnicodeDecodeError:
        return str(spelled, "utf-8", "surrogateescape").translate(
            _SURROGATE_REPLACEMENTS
        )
