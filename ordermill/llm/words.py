"""Word splitting on ASCII whitespace, and 64-bit hashing of words and n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.batches import Ragged, lengths_to_offsets, concat_ranges

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def words_sql(text_expr: str) -> str:
    """Return SQL that splits a text into an array of words. A single-character delimiter is fastest."""
    normalized = rf"regexp_replace(coalesce({text_expr}, ''), r'[\t-\r]', ' ')"
    return f"array_remove(split({normalized}, ' '), '')"


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into words."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.values, "")
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = parts.offsets.to_numpy()
    offsets = pa.array(offsets - np.searchsorted(empty_indices, offsets), pa.int32())
    return pa.ListArray.from_arrays(offsets, parts.values.filter(is_word))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with one step of the SplitMix64 generator, using its standard constants."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span of `data`, reading it in 8-byte blocks."""
    block_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = splitmix64(block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = block_view[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
    tail_blocks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], tail_counts) - tail_offsets, 8)
    ]
    tail_blocks = splitmix64(tail_blocks ^ splitmix64(tail_offsets.view(np.uint64)))
    hashes[long_spans] += np.add.reduceat(
        tail_blocks, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes + lengths.view(np.uint64)


def hash_words(texts: pa.StringArray) -> Ragged:
    """Hash every word of each text."""
    data = Ragged.from_bytes(pc.binary_join_element_wise("", texts, "", " "))
    is_space = (data.values == ord(" ")) | (
        (data.values >= ord("\t")) & (data.values <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    hashes = hash_spans(data.values, starts, stops - starts)
    return Ragged(hashes, np.searchsorted(starts, data.offsets))


def position_weights(count: int) -> np.ndarray:
    """Return odd multipliers that make a sum of hashes order-dependent."""
    return splitmix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)


def hash_ngrams(word_hashes: Ragged, n: int) -> Ragged:
    """Hash each word n-gram. A non-empty text with fewer than `n` words gets one hash of all its words."""
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.offsets[1:], n - 1), 0)
    sums = np.zeros(len(padded), np.uint64)
    for position, weight in enumerate(position_weights(n)):
        sums[: len(padded) - position] += padded[position:] * weight
    counts = np.maximum(word_hashes.lengths - n + 1, word_hashes.lengths > 0)
    starts = word_hashes.offsets[:-1] + (n - 1) * np.arange(len(word_hashes))
    return Ragged(
        splitmix64(sums[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )
