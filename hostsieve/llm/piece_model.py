"""Load a SentencePiece byte-pair encoding (BPE) model from its protobuf file."""

import re
import struct
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from hostsieve.errors import HostsieveError
from hostsieve.llm.prefix_table import PrefixTable
from hostsieve.llm.tokens import resolve_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
ID_DTYPE = "<u4"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Protobuf fields to read from each message, as {field number: (name, default)}.
_MODEL_FIELDS = {
    1: ("piece", b""),
    2: ("trainer", b""),
    3: ("normalizer", b""),
    5: ("denormalizer", b""),
}
_PIECE_FIELDS = {1: ("text", b""), 2: ("score", bytes(4)), 3: ("kind", NORMAL)}
_TRAINER_FIELDS = {
    3: ("model_type", 1),
    24: ("space_as_suffix", 0),
    35: ("byte_fallback", 0),
    44: ("unknown_surface", " ⁇ ".encode()),
    46: ("begin", b"<s>"),
    47: ("end", b"</s>"),
}
_NORMALIZER_FIELDS = {
    2: ("rules", b""),
    3: ("adds_space", 1),
    4: ("trims", 1),
    5: ("escapes_spaces", 1),
}

_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class PieceModel:
    """Pieces and piece types indexed by id, plus the prefix table used to encode text."""

    pieces: list[str]
    kinds: list[int]
    table: PrefixTable
    begin_id: int
    end_id: int
    adds_space: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

        The model must be lossless, as is typical for language models: BPE with byte fallback and
        no normalization. Other models are rejected because text would be encoded incorrectly.
        """
        content = resolve_tokenizer_file(path, DEFAULT_MODEL).read_bytes()
        model = _parse_message(content, _MODEL_FIELDS)
        trainer = _parse_message(model["trainer"], _TRAINER_FIELDS)
        normalizer = _parse_message(model["normalizer"], _NORMALIZER_FIELDS)
        entries = [
            _parse_message(value, _PIECE_FIELDS)
            for field_number, value in _fields(content)
            if field_number == 1
        ]
        pieces = [e["text"].decode() for e in entries]
        kinds = [e["kind"] for e in entries]
        piece_ids = {
            piece: id_ for id_, piece in enumerate(pieces) if kinds[id_] == NORMAL
        }
        bos_eos_pieces = trainer["begin"].decode(), trainer["end"].decode()
        normalization_rules = (
            normalizer["rules"]
            or _parse_message(model["denormalizer"], _NORMALIZER_FIELDS)["rules"]
        )
        checks = {
            "is not of the byte-pair type": trainer["model_type"] != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer["byte_fallback"],
            "normalizes text": normalization_rules
            or normalizer["trims"]
            or not normalizer["escapes_spaces"],
            "puts spaces after words": trainer["space_as_suffix"],
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "merges characters that are no pieces": set("".join(piece_ids))
            - set(piece_ids),
            "lacks a begin or an end piece": set(bos_eos_pieces) - set(pieces),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise HostsieveError(f"the model {' and '.join(errors)}")
        scores = {
            text: struct.unpack("<f", entries[id_]["score"])[0]
            for text, id_ in piece_ids.items()
        }
        return cls(
            pieces,
            kinds,
            PrefixTable(piece_ids, scores),
            *map(pieces.index, bos_eos_pieces),
            bool(normalizer["adds_space"]),
            trainer["unknown_surface"].decode(),
        )

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by id."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            surface_by_kind = {
                NORMAL: piece.replace(SPACE_MARKER, " "),
                UNKNOWN: self.unknown_surface,
            }
            return surface_by_kind.get(kind, "").encode()

        return list(map(decode_piece, self.pieces, self.kinds))

    def splitter(self) -> Callable[[str], np.ndarray]:
        """Return a function that tokenizes text into ids, without BOS and EOS.

        Text is pre-tokenized at boundaries no piece can span, and word encodings are LRU-cached.
        """
        normal_pieces = {
            piece for piece, kind in zip(self.pieces, self.kinds) if kind == NORMAL
        }
        byte_ids = [self.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        find_words = _build_word_pattern(normal_pieces).findall

        def encode_word(word: str) -> bytes:
            if word[-1] in normal_pieces:
                ids = self.table.encode(word)
            else:
                ids = self.table.encode(word[:-1]) + [
                    byte_ids[byte] for byte in word[-1].encode()
                ]
            return struct.pack(f"<{len(ids)}I", *ids)

        encode_cached = lru_cache(_WORD_CACHE_SIZE)(encode_word)

        def tokenize(text: str) -> np.ndarray:
            words = find_words(
                text
                and SPACE_MARKER * self.adds_space + text.replace(" ", SPACE_MARKER)
            )
            packed = [
                (
                    encode_cached(w)
                    if len(w) <= _MAX_CACHED_WORD_LENGTH
                    else encode_word(w)
                )
                for w in words
            ]
            return np.frombuffer(b"".join(packed), ID_DTYPE)

        return tokenize


def _build_word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build the pre-tokenization regex.

    It matches any leading spaces, then a run of characters from one group or any single character.
    Groups are the connected components of characters that appear together in a piece.
    """
    groups: list[set[str]] = []
    for stem in (piece.lstrip(SPACE_MARKER) for piece in pieces):
        if len(stem) > 1 and not any(group.issuperset(stem) for group in groups):
            merged_group = set(stem).union(
                *(group for group in groups if not group.isdisjoint(stem))
            )
            groups = [group for group in groups if group.isdisjoint(stem)] + [
                merged_group
            ]
    if any(SPACE_MARKER in group for group in groups):
        groups = [{char for piece in pieces for char in piece}]
    char_classes = sorted(
        ("".join(sorted(group)) for group in groups), key=len, reverse=True
    )
    alternatives = "".join(f"[{re.escape(group)}]+|" for group in char_classes)
    return re.compile(f"{SPACE_MARKER}*(?:{alternatives}.)", re.DOTALL)


def _parse_message(content: bytes, fields: dict[int, tuple]) -> dict:
    values = dict(_fields(content))
    return {
        name: values.get(field_number, default)
        for field_number, (name, default) in fields.items()
    }


def _fields(content: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while content[pos] & 0x80:
            value, shift, pos = (
                value | (content[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | content[pos - 1] << shift

    while pos < len(content):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (1, 2, 5):
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            pos += size
            yield field_number, content[pos - size : pos]
        else:
            raise HostsieveError("not a SentencePiece model")
