import random
import zlib

import numpy as np
import pytest

from hostsieve.errors import HostsieveError
from hostsieve.llm.feistel import permute
from hostsieve.llm.tokens import Vocabulary
from hostsieve.llm.training_order import read_layout, read_sequences, write_shards
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import settings
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose
from tests.llm.published_tokenizers import encode_byte_level

SMALL_SHARD_CONFIG = {"sequence_length": 64, "shard_sequences": 50}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    typical_rows = [
        (n, generate_prose(rng, rng.randrange(80), "de")) for n in range(60)
    ]
    edge_cases = [
        (60, None),
        (61, ""),
        (None, "中 😀 <|endoftext|>\r\n"),
        (62, generate_prose(rng, 6000)),
    ]
    return typical_rows + edge_cases + typical_rows[:2]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_bijective(n):
    assert sorted(permute(np.arange(n), n, "key")) == list(range(n))


def test_permute_depends_on_key_and_supports_random_access():
    slots = permute(np.arange(5000), 5000, "one")
    assert abs(np.corrcoef(slots, np.arange(5000))[0, 1]) < 0.05
    assert (slots == permute(np.arange(5000), 5000, "other")).sum() < 10
    assert permute(np.array([4321]), 5000, "one") == slots[4321]
    assert 0 <= permute(np.array([10**15]), 10**15 + 1, "one") <= 10**15


@pytest.mark.parametrize("n", [1, 2, 5, 64, 65, 1000, 10**12])
def test_permute_matches_reference_feistel_network(n):
    indexes = sorted({*range(min(n, 300)), n - 1})
    expected = [brute_force.feistel_permute(index, n, "key") for index in indexes]
    assert permute(np.array(indexes), n, "key").tolist() == expected


@pytest.mark.parametrize(
    "gaps",
    [
        ["a", "'s", " ", "  ", "\n", "1", "é!"],
        ["\n"],
        ["\t", "\t\t"],
        ["。", "、"],
        [""],
    ],
)
def test_long_text_encoding_matches_reference_tokenizer(vocabulary, gaps):
    rng = random.Random(0)
    text = "".join(
        word + rng.choice(gaps) for word in generate_prose(rng, 15_000).split()
    )
    assert np.frombuffer(vocabulary.encoder()(text), "<u2")[
        :-1
    ].tolist() == encode_byte_level(text)


@pytest.mark.parametrize(
    ("blank", "times", "ending"),
    [
        ("\n", 1_100_001, "a"),
        ("\n", 70_001, ""),
        ("\n\xa0 ", 30_000, "a"),
        ("\n", 70_000, "\x1c"),
    ],
)
def test_long_whitespace_run_is_tokenized_as_one_piece(
    vocabulary, blank, times, ending
):
    text = f"word{blank * times}{ending}"
    assert vocabulary.splitter()(text).tolist() == encode_byte_level(text)


def test_both_file_formats_load_same_vocabulary(vocabulary):
    assert Vocabulary.load(default_name="byte_bpe_50k.json") == vocabulary
    with pytest.raises(HostsieveError, match="not a byte-level"):
        Vocabulary.load(default_name="word_bpe_49k.json")


def test_shards_round_trip_all_documents(spark, tmp_path, vocabulary, rows):
    index = write_shards(
        documents(spark, rows), str(tmp_path), vocabulary, **SMALL_SHARD_CONFIG
    ).collect()
    layout = read_layout(spark, str(tmp_path))
    token_ids, doc_ids = [], []
    for row in sorted(index, key=lambda row: row.sequence):
        assert row.slot == brute_force.feistel_permute(
            row.sequence, len(index), layout.key
        )
        assert row.file == f"shard-{row.slot // 50:08}.bin"
        assert row.byte_offset == row.slot % 50 * 128
        data = (tmp_path / row.file).read_bytes()[row.byte_offset :][: layout.stride]
        assert zlib.crc32(data) == row.crc32
        doc_ids += row.doc_ids[
            bool(token_ids) and token_ids[-1] != layout.end_of_text :
        ]
        token_ids += np.frombuffer(data, layout.dtype)[: row.n_tokens].tolist()

    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    *texts, remainder = (
        b"".join(id_to_token.get(token_id, b"\0") for token_id in token_ids)
        .decode()
        .split("\0")
    )
    assert remainder == "" and len(token_ids) == layout.n_tokens and layout.n_shards > 3
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert sorted(zip(doc_ids, texts, strict=True), key=str) == sorted(
        expected, key=str
    )

    shard_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("shard-*"))
    )
    sequences = (
        np.frombuffer(shard_bytes, layout.dtype).reshape(len(index), 64).tolist()
    )
    resumed_df = read_sequences(spark, str(tmp_path), first_slot=123)
    assert sorted(to_tuples(resumed_df)) == list(enumerate(sequences))[123:]
    with pytest.raises(HostsieveError, match="already holds"):
        write_shards(documents(spark, rows), str(tmp_path), vocabulary)


def test_output_files_are_independent_of_partitioning(
    spark, tmp_path, vocabulary, rows
):
    write_shards(
        documents(spark, rows), str(tmp_path / "one"), vocabulary, **SMALL_SHARD_CONFIG
    )
    conf_overrides = {"spark.sql.shuffle.partitions": "13"}
    conf_overrides["spark.sql.execution.arrow.maxRecordsPerBatch"] = "3"
    reversed_df = documents(spark, rows[::-1])
    with settings(spark, conf_overrides):
        write_shards(
            reversed_df,
            str(tmp_path / "two"),
            vocabulary,
            waves=1,
            **SMALL_SHARD_CONFIG,
        )
    expected, actual = (
        {f.name: f.read_bytes() for f in (tmp_path / n).iterdir()}
        for n in ("one", "two")
    )
    assert expected == actual


def test_end_of_text_literal_is_encoded_as_plain_text(vocabulary):
    ids = np.frombuffer(
        vocabulary.encoder()("é<|endoftext|>中"), vocabulary.dtype
    ).tolist()
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    assert ids.pop() == vocabulary.end_of_text
    assert b"".join(id_to_token[rank] for rank in ids).decode() == "é<|endoftext|>中"


def test_empty_input(spark, tmp_path, vocabulary):
    assert_rows_equal(write_shards(documents(spark, []), str(tmp_path), vocabulary), [])
    assert_rows_equal(read_sequences(spark, str(tmp_path)), [])
