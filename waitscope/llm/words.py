"""Tokenize batches of text on ASCII whitespace, and hash their words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from waitscope.llm.arrays import (
    Ragged,
    run_start_mask,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's words as vocabulary indices, along with the batch's vocabulary."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    counts = words.value_lengths().fill_null(0).to_numpy()
    return (
        Ragged(encoded.indices.to_numpy(), lengths_to_offsets(counts)),
        encoded.dictionary,
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash for each word of each text, after ASCII lowercasing."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    return Ragged(hashes[words.values], words.offsets)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return splitmix64(ngram_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and text indices of each text's distinct shingles, sorted in that order.

    A shingle is ``size`` consecutive words, or the whole text if it has fewer words than that.
    """
    words = hash_words(texts)
    text_indices = np.arange(len(texts), dtype=np.int32)
    shingles = padded = np.insert(
        words.values, np.repeat(words.offsets[1:], size - 1), 0
    )
    for offset in range(1, size):
        shingles = extend_ngram_hashes(shingles[:-1], padded[offset:])
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    shingles = shingles[
        concat_ranges(words.offsets[:-1] + text_indices * (size - 1), counts)
    ]

    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    row_indices = np.repeat(text_indices, counts)[order]
    distinct_mask = run_start_mask(shingles) | run_start_mask(row_indices)
    return shingles[distinct_mask], row_indices[distinct_mask]
