"""Batch text encoding with any tokenizer from the ``tokenizers`` library."""

import json
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from waitscope.llm.arrays import Ragged
from waitscope.llm.pieces import PieceEncoder, is_one_piece

# Normalizer and pre-tokenizer settings for lowercase word-level BPE, in tokenizer JSON format.
# With these settings, a piece of text tokenizes the same way regardless of its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def batch_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Ragged]:
    """Return a function that encodes texts as token ids, without adding special tokens.

    Word-level tokenizers encode only the distinct pieces, which is several times faster.
    """

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_texts(texts: pa.Array) -> Ragged:
        return Ragged.of_lists(
            pa.array(map(encode_text, texts.to_pylist()), pa.list_(pa.int32()))
        )

    def encode_pieces(pieces: list[str]) -> pa.Array:
        tokenize_word = tokenizer.model.tokenize
        token_ids = (
            (
                [token.id for token in tokenize_word(word.lower())]
                if piece.isascii() and (word := piece.lstrip(" \n")).isalpha()
                else encode_text(piece)
            )
            for piece in pieces
        )
        return pa.array(token_ids, pa.list_(pa.int32()))

    return PieceEncoder(encode_pieces) if _is_word_level(tokenizer) else encode_texts


def _is_word_level(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITS}
        and not config["model"].get("dropout")
        and all(
            is_one_piece(token["content"])
            and not (
                token["content"].isalpha()
                or token["single_word"]
                or token["normalized"]
            )
            for token in config["added_tokens"]
        )
    )
