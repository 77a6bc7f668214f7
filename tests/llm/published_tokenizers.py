"""Load reference tokenizers using the libraries that the vocabulary files were published for."""

import os
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


@cache
def byte_level() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_byte_level(text: str) -> list[int]:
    return byte_level().encode(text, add_special_tokens=False).ids


@cache
def sentence_pieces() -> SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=path)
