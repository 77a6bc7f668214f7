"""A pretrained byte-pair encoding (BPE) vocabulary that is serialized with the tasks that use it."""

import base64
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

from hostsieve.errors import HostsieveError

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex of the default vocabulary: contractions, words, numbers, everything else.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

_LONG_WHITESPACE_CHARS = 1 << 16
# Unicode whitespace. Python's `\s` also matches four control characters, which are excluded here.
_WHITESPACE = r"[^\S\x1c-\x1f]"
# A `SPLIT_PATTERN` match that consists of a very long run of whitespace.
_LONG_WHITESPACE = re.compile(
    rf"(?<!{_WHITESPACE}){_WHITESPACE}{{{_LONG_WHITESPACE_CHARS},}}(?={_WHITESPACE}|\Z)"
)


def resolve_tokenizer_file(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise the file `default_name` under `$TOKENIZER_DIR`."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to ids. The id after the highest one is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(
        cls, path: str | None = None, default_name: str = DEFAULT_VOCABULARY
    ) -> "Vocabulary":
        """Load a tiktoken rank file, or a byte-level tokenizer JSON with the same split pattern."""
        file = resolve_tokenizer_file(path, default_name)
        if file.suffix == ".json":
            return cls(_byte_level_ranks(json.loads(file.read_bytes())))
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_of_text(self) -> int:
        """The token id that terminates every document and pads the last sequence."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        """The narrowest little-endian dtype that fits every token id."""
        return "<u2" if self.end_of_text < 1 << 16 else "<u4"

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id."""
        token_by_id = {rank: token for token, rank in self.ranks.items()}
        return [token_by_id.get(rank, b"") for rank in range(self.end_of_text)]

    def splitter(self) -> Callable[[str], np.ndarray]:
        """Return a function that tokenizes text of any length into ids, without special tokens.

        The split pattern backtracks over whitespace and overflows its stack on a million spaces,
        so long whitespace runs are located up front and each is encoded as a single pre-token.
        """

        def make_encoder(pattern: str) -> Callable[[str], np.ndarray]:
            # This token is never emitted, but if no special token is declared, the scan for
            # special tokens stops at every byte.
            special_tokens = {"<|endoftext|>": self.end_of_text}
            encoding = tiktoken.Encoding(
                "corpus",
                pat_str=pattern,
                mergeable_ranks=self.ranks,
                special_tokens=special_tokens,
            )
            return lambda text: encoding.encode_to_numpy(text, disallowed_special=())

        encode = make_encoder(SPLIT_PATTERN)
        encode_unsplit = make_encoder("(?s).+")

        def tokenize(text: str) -> np.ndarray:
            if len(text) < _LONG_WHITESPACE_CHARS:
                return encode(text)
            ids, offset = [], 0
            for match in _LONG_WHITESPACE.finditer(text):
                ids += [encode(text[offset : match.start()]), encode_unsplit(match[0])]
                offset = match.end()
            return np.concatenate([*ids, encode(text[offset:])])

        return tokenize

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text as packed token ids followed by `end_of_text`."""
        tokenize = self.splitter()
        dtype = self.dtype
        eot = np.array([self.end_of_text], np.uint32)
        return (
            lambda text: np.concatenate([tokenize(text), eot]).astype(dtype).tobytes()
        )


def _byte_level_ranks(tokenizer: dict) -> dict[bytes, int]:
    """Convert a byte-level BPE tokenizer's vocabulary to a mapping from token bytes to rank.

    The vocabulary stores printable Latin-1 bytes as themselves and maps the other bytes, in order,
    to code points starting at U+0100.
    """
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    has_same_pattern = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model["type"] != "BPE" or tokenizer["normalizer"] or not has_same_pattern:
        raise HostsieveError("not a byte-level BPE tokenizer without a normalizer")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in pairs]
    if merged_ids != sorted(merged_ids):
        raise HostsieveError("the tokenizer's ids are not in the order of its merges")
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = (byte for byte in range(256) if byte not in printable)
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    special_ids = {token["id"] for token in tokenizer["added_tokens"]}
    return {
        entry.translate(unicode_to_byte).encode("latin-1"): rank
        for entry, rank in model["vocab"].items()
        if rank not in special_ids
    }
