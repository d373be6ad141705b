"""Corpus tokenization with a per-worker cache, so each distinct word is encoded only once.

A byte-level tokenizer never merges across pre-token boundaries. Texts are therefore split into
*units*, roughly one word each, at positions guaranteed to be such boundaries. A text's token IDs are
the concatenation of its units' IDs, and nearly all unit lookups are cache hits.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ordermill.llm.batches import (
    Batches,
    Ragged,
    chunks,
    lengths_to_offsets,
    cache_per_worker,
)
from ordermill.llm.frames import select_texts
from ordermill.llm.words import hash_spans

# Token IDs are packed into a binary column as little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = "<u4"
ID_BYTES = 4

# A Latin-script word is a single pre-token under every Unicode version.
SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SPACE, _MARK = 1, 2


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """Return the byte-to-character mapping used by byte-level vocabularies."""
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def token_bytes(config: dict) -> list[bytes]:
    """Return the bytes for each token ID of a byte-level tokenizer. Unused IDs map to empty bytes."""
    to_latin1 = {
        ord(character): byte for byte, character in enumerate(byte_characters())
    }
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    bytes_by_id = added_tokens | {
        token_id: token.translate(to_latin1).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
        if token_id not in added_tokens
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with standard pre-tokenization, which is safe to encode per unit."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    contents = Ragged.from_bytes(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and not config["normalizer"]
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(character in model["vocab"] for character in byte_characters())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(UnitSplitter().split(contents)) == len(added_tokens)
    )


class UnitSplitter:
    """Splits text before whitespace that follows non-whitespace, and between a letter and punctuation."""

    def __init__(self):
        self.kind_of_byte = np.zeros(256, np.uint8)
        self.kind_of_byte[list(b" \t\n\r")] = _SPACE
        self.kind_of_byte[list(b".,;:!?")] = _MARK
        # Bitmask of byte classes that can safely start a unit, indexed by the two preceding bytes.
        self.cuts_after = np.full((256, 256), _SPACE, np.uint8)
        for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
            suffix = (slice(None), *character.encode())[-2:]
            if character.isspace():
                self.cuts_after[suffix] = 0
            elif character.isalpha() and character <= "\N{CYRILLIC SMALL LETTER DZHE}":
                self.cuts_after[suffix] |= _MARK

    def split(self, texts: Ragged) -> Ragged:
        data = texts.values
        positions = np.flatnonzero(data[2:] <= ord("?")) + 2
        is_safe = (
            self.kind_of_byte[data[positions]]
            & self.cuts_after[data[positions - 2], data[positions - 1]]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = is_safe
        is_boundary[texts.offsets] = True
        return Ragged(data, np.flatnonzero(is_boundary))


class UnitCache:
    """Maps each text to the concatenated results of its units, calling `compute` only on cache misses.

    Units are looked up by hash and then checked for equality. When the cache is full, the least
    frequently used half is evicted.
    """

    def __init__(
        self, compute: Callable[[str], list[int]], dtype: str, max_bytes: int = 32 << 20
    ):
        self.compute, self.max_bytes = compute, max_bytes
        self.splitter = UnitSplitter()
        self.units = pa.array([], pa.string())
        self.results = Ragged.from_rows([], dtype)
        self.hits = np.zeros(0, np.int32)
        self._index()

    def __call__(self, texts: Ragged) -> Ragged:
        while self.units.nbytes + self.results.values.nbytes > self.max_bytes:
            self._forget_half()
        units = self.splitter.split(texts)
        dict_encoded = units.to_strings().dictionary_encode()
        rows = self._rows_of(dict_encoded.dictionary)
        self.hits[rows] += 1
        results = self.results.take(rows).take(dict_encoded.indices.to_numpy())
        return results.joined(np.searchsorted(units.offsets, texts.offsets))

    def _rows_of(self, distinct_units: pa.StringArray) -> np.ndarray:
        hashes, order = _sorted_hashes(distinct_units)
        positions = np.searchsorted(self.hashes, hashes)
        rows = np.empty(len(distinct_units), np.int32)
        rows[order] = np.append(self.row_of_hash, np.int32(-1))[positions]
        is_cached = pc.equal(
            self.units.take(pa.array(rows, mask=rows < 0)), distinct_units
        ).fill_null(False)
        is_new = ~is_cached.to_numpy(zero_copy_only=False)[order]
        new_indices = order[is_new]
        rows[new_indices] = len(self.units) + np.arange(len(new_indices))
        self._append(distinct_units.take(new_indices))
        self.hashes = np.insert(self.hashes, positions[is_new], hashes[is_new])
        self.row_of_hash = np.insert(
            self.row_of_hash, positions[is_new], rows[new_indices]
        )
        return rows

    def _append(self, units: pa.StringArray) -> None:
        cached = self.results
        strings = units.to_numpy(zero_copy_only=False)
        computed = Ragged.from_rows(map(self.compute, strings), cached.values.dtype)
        offsets = np.append(cached.offsets, computed.offsets[1:] + cached.offsets[-1])
        self.results = Ragged(np.append(cached.values, computed.values), offsets)
        self.units = pa.concat_arrays([self.units, units])
        self.hits = np.pad(self.hits, (0, len(units)))

    def _forget_half(self) -> None:
        retained_rows = np.argsort(-self.hits, kind="stable")[: len(self.hits) // 2]
        self.units, self.results = self.units.take(retained_rows), self.results.take(
            retained_rows
        )
        self.hits = self.hits[retained_rows] // 2
        self._index()

    def _index(self) -> None:
        self.hashes, self.row_of_hash = _sorted_hashes(self.units)


def _sorted_hashes(units: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit hashes in ascending order, along with each hash's index in `units`."""
    spans = Ragged.from_bytes(units)
    hashes = hash_spans(spans.values, spans.offsets[:-1], spans.lengths)
    order = np.argsort(hashes).astype(np.int32)
    return hashes[order], order


class Encoder:
    """Produces the same IDs as the tokenizers library, without truncating, padding or adding special tokens.

    Tokenizers other than plain byte-level BPE bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        is_cacheable = is_plain_byte_level(json.loads(tokenizer_json))
        self.cache = (
            UnitCache(self._unit_ids, PACKED_ID_DTYPE) if is_cacheable else None
        )

    def encode(self, texts: pa.StringArray) -> Ragged:
        if self.cache:
            return self.cache(Ragged.from_bytes(texts))
        return Ragged.from_rows(map(self._text_ids, texts.to_pylist()), PACKED_ID_DTYPE)

    def _unit_ids(self, unit: str) -> list[int]:
        if not SINGLE_PRETOKEN_PATTERN.fullmatch(unit):
            return self._text_ids(unit)
        pretoken = unit.encode().decode("latin-1").translate(self.characters)
        return [token.id for token in self.model.tokenize(pretoken)]

    def _text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def encode_packed_ids(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int | None = None
) -> DataFrame:
    """Tokenize each document and return `doc_id` and packed `ids`, appending `end_id` if given."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(tokenizer_json))

    def encode_batches(batches: Batches) -> Batches:
        for batch in chunks(batches, "text"):
            ids = get_encoder().encode(batch["text"])
            if end_id is not None:
                ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
                ids = Ragged(ids_with_eos, lengths_to_offsets(ids.lengths + 1))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_bytes()})

    return select_texts(docs).mapInArrow(encode_batches, "doc_id bigint, ids binary")
