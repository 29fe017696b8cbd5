"""Byte-level BPE encoding and decoding using a tokenization automaton.

The merges are compiled once and the automaton is broadcast; its size depends only on the
vocabulary. Tasks pre-tokenize their texts into words and run each word through the automaton, so
no merges are applied at encoding time. No shuffle is required.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from waitscope.llm.arrays import Ragged
from waitscope.llm.automaton import TokenAutomaton
from waitscope.llm.batches import share, sanitise_text, with_arrow_columns
from waitscope.llm.pieces import PieceEncoder, is_one_piece

# Byte-level vocabularies map these bytes to the code point of the same value, and the remaining
# bytes, in order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), start=0x100)
)

# Size of the per-task token cache for recently seen pieces.
_MEMORY_BYTES = 12 << 20


class ByteBpe:
    """A byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file.

    A file that uses unsupported features, such as a normalizer or dropout, is rejected to avoid
    producing different tokens. Truncation, padding and post-processing settings are ignored.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        model = config["model"]
        self.vocabulary = model["vocab"]
        self.merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}

    def arc_labels(self) -> Ragged:
        """Return the bytes for each token id, plus a trailing empty row for unknown ids."""
        labels = {
            token_id: label.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for label, token_id in self.vocabulary.items()
            if label not in self.added
        }
        labels.update(
            (token_id, text.encode()) for text, token_id in self.added.items()
        )
        return Ragged.of_bytes(
            pa.array([labels.get(n, b"") for n in range(max(labels) + 2)])
        )


def encode_texts(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add an ``ids`` column with each full text's token ids, matching the ``tokenizers`` library.

    Special tokens are not inserted, but any that appear in a text map to their ids. A null or empty
    text has no tokens. Rows are encoded independently, with no limit on text or word length.
    """
    encoder = share(
        documents.sparkSession, PieceEncoder(_WordEncoder(tokenizer), _MEMORY_BYTES)
    )

    def encode(texts: pa.Array) -> dict:
        return {"ids": encoder.value(texts).to_lists()}

    return with_arrow_columns(documents, encode, "ids array<int>", sanitise_text())


def decode_ids(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``decoded`` column with the text for each row's token ``ids``.

    Special tokens are included in the output. Null and unknown ids are skipped, a null list decodes
    to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    labels = share(df.sparkSession, tokenizer.arc_labels())

    def decode(ids: pa.Array) -> dict:
        token_ids, offsets = Ragged.of_lists(ids, null_value=-1)
        unknown_id = len(labels.value.offsets) - 2
        lookup_ids = np.where(
            (token_ids >= 0) & (token_ids < unknown_id), token_ids, unknown_id
        )
        text_bytes = Ragged(lookup_ids, offsets).expand(labels.value).to_binaries()
        return {
            "decoded": [
                data.decode(errors="replace") for data in text_bytes.to_pylist()
            ]
        }

    return with_arrow_columns(df, decode, "decoded string", F.col("ids"))


class _WordEncoder:
    """Splits text pieces into added tokens and words, and encodes each word with the automaton."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        self._automaton = TokenAutomaton(tokenizer.vocabulary, tokenizer.merges)
        self._added = tokenizer.added
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)

    def __call__(self, pieces: list[str]) -> pa.Array:
        return pa.array(map(self._encode, pieces), pa.list_(pa.int32()))

    def _encode(self, piece: str) -> list[int]:
        ids = []
        for part in self._around_added.split(piece):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._automaton.encode(word)
        return ids


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            is_one_piece(token["content"])
            and not (token["single_word"] or token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
