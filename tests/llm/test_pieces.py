import itertools
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostsieve.errors import HostsieveError
from hostsieve.llm.piece_model import DEFAULT_MODEL, NORMAL, PieceModel
from hostsieve.llm.pieces import decode_pieces, encode_pieces
from hostsieve.llm.prefix_table import PrefixTable
from tests.compare import assert_rows_equal
from tests.helpers import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose
from tests.llm.published_tokenizers import sentence_pieces


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def split(model):
    return model.splitter()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("seed", range(30))
def test_prefix_table_matches_bpe_with_tied_or_out_of_order_scores(seed):
    rng = random.Random(seed)
    candidates = [
        "".join(chars)
        for n in (2, 3, 4, 5)
        for chars in itertools.product("ab", repeat=n)
    ]
    pieces = ["a", "b", *(piece for piece in candidates if rng.random() < 0.7)]
    scores = {piece: float(rng.randrange(1 + seed)) for piece in pieces}
    table = PrefixTable(
        {piece: piece_id for piece_id, piece in enumerate(pieces)}, scores
    )
    for length in range(60):
        text = "".join(rng.choices("ab", k=length))
        assert [
            pieces[piece_id] for piece_id in table.encode(text)
        ] == brute_force.apply_bpe_merges(text, scores)


def test_encoding_pieces_and_random_concatenations_matches_sentencepiece(model, split):
    pieces = [
        p.replace("▁", " ")
        for p, kind in zip(model.pieces, model.kinds)
        if kind == NORMAL
    ]
    rng = random.Random(0)
    texts = pieces + ["".join(rng.choices(pieces, k=4)) for _ in range(30_000)]
    texts += [f"a{char * n}b" for char in " -=*.\n\r\t0" for n in range(70)]
    assert [split(text).tolist() for text in texts] == sentence_pieces().encode(texts)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text() | st.text(" ▁\r\n;)}aeé\x00😀中"))
def test_encoding_arbitrary_text_matches_sentencepiece(split, text):
    assert split(text).tolist() == sentence_pieces().encode(text)


def test_edge_case_round_trip_matches_sentencepiece(spark, model):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "<s> <0x41> <unk>",
        "▁a▁",
        "𝔘\x00�",
        "ab" * 40_000,
    ]
    rows = [
        *enumerate([*texts, generate_prose(rng, 50_000, "de"), " " * 5000]),
        (None, "no id"),
    ]
    rows += rows[2:5]
    expected = []
    for doc_id, text in rows:
        ids = sentence_pieces().encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, pack_token_ids(ids), sentence_pieces().decode(ids)))
    result = decode_pieces(encode_pieces(documents(spark, rows), model), model)
    assert_rows_equal(result, expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    rng = random.Random(2)
    space_ids = [model.pieces.index(piece) for piece in ("▁", "▁▁", "▁the", "<0x20>")]
    byte_ids = [
        model.pieces.index(f"<0x{byte:02X}>")
        for byte in b"\xe2\x96\x81\xc3\xa9\xed\xa0\xf0"
    ]
    sequences = [
        rng.choices([0, 1, 2, 500, *space_ids, *byte_ids], k=n % 7) for n in range(3000)
    ]
    ids_df = spark.createDataFrame(
        [(pack_token_ids(ids), 0) for ids in sequences], "ids binary, text int"
    )
    expected = [
        (pack_token_ids(ids), sentence_pieces().decode(ids)) for ids in sequences
    ]
    assert_rows_equal(decode_pieces(ids_df, model), expected)
    null_ids_df = spark.range(1).select(F.lit(None).cast("binary").alias("ids"))
    assert_rows_equal(decode_pieces(null_ids_df, model), [(b"", "")])


def test_encoding_replaces_invalid_utf8_and_does_not_shuffle(spark, model):
    # The invalid byte is synthetic test data.
    invalid_df = (
        spark.range(1)
        .select("id", F.lit(b"a\xffb").cast("string"))
        .toDF("doc_id", "text")
    )
    result = encode_pieces(invalid_df, model, with_ends=False)
    assert_rows_equal(result, [(0, pack_token_ids(sentence_pieces().encode("a�b")))])
    assert "Exchange" not in get_executed_plan(result)


def test_load_rejects_unsupported_model(tmp_path):
    content = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    # The appended protobuf field overrides the earlier one; an empty trainer spec means unigram.
    (tmp_path / "other.model").write_bytes(content + b"\x12\x00")
    with pytest.raises(
        HostsieveError, match="not of the byte-pair type and has no byte fallback"
    ):
        PieceModel.load(str(tmp_path / "other.model"))


def test_empty_input(spark, model):
    assert_rows_equal(
        decode_pieces(encode_pieces(documents(spark, []), model), model), []
    )
