"""Byte-level BPE from a rank file: encoding with character offsets, and decoding.

The ranks are converted to a `tokenizers` model, which represents each byte as a printable
character. Decoding maps those characters back to bytes. A token may contain a partial UTF-8
character, so offsets are widened to character boundaries, and token bytes are concatenated before
being converted to text.
"""

import base64
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ordermill.llm.batches import (
    CHUNK_SIZE,
    Batches,
    Ragged,
    bounded_slices,
    chunks,
    lengths_to_offsets,
    cache_per_worker,
)
from ordermill.llm.frames import select_texts
from ordermill.llm.tokenizing import Encoder, byte_characters, token_bytes

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"

# Matches an incomplete two-, three- or four-byte UTF-8 sequence at the end of a hex string.
_INCOMPLETE_UTF8_PATTERN = "^(?:..)*?([CD].|E.(?:[89AB].)?|F[0-4](?:[89AB].){0,2}|)$"


def tokenizer_from_ranks(ranks_file: str | Path, pattern: str | None = None) -> str:
    """Build tokenizer JSON from a file with one base64 token and its rank per line.

    Adjacent tokens can merge if their concatenated bytes have a rank, lowest rank first. `pattern`
    is the pre-tokenization regex and defaults to the standard byte-level BPE pattern.
    """
    byte_to_char = byte_characters()
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=pattern is None
    )
    if pattern is not None:
        regex_splitter = pre_tokenizers.Split(Regex(pattern), "isolated")
        pre_tokenizer = pre_tokenizers.Sequence([regex_splitter, pre_tokenizer])
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizer
    return tokenizer.to_str()


def encode_texts(
    docs: DataFrame, tokenizer_json: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `ids`, and token character offsets in `starts` and `ends`.

    Tokens that share a character each span all of it. Null or empty text produces empty arrays.
    With `round_trip`, the same task also decodes the ids into `bytes`. No shuffle is required.
    """
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(tokenizer_json))
    byte_table = _build_byte_table(tokenizer_json)

    def encode(batches: Batches) -> Batches:
        for batch in chunks(batches, "text"):
            ids = get_encoder().encode(batch["text"])
            spans = _compute_character_spans(
                Ragged.from_bytes(batch["text"]), ids, byte_table.lengths
            )
            columns = [batch["doc_id"], *(array.to_lists() for array in (ids, *spans))]
            encoded = pa.record_batch(columns, ["doc_id", "ids", "starts", "ends"])
            yield (
                encoded.append_column("bytes", _decode(encoded["ids"], byte_table))
                if round_trip
                else encoded
            )

    return select_texts(docs).mapInArrow(
        encode, _ENCODED_SCHEMA + (", bytes binary" if round_trip else "")
    )


def decode_ids(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode arbitrary token sequences in `ids`, adding the columns `bytes`, `text` and `pending`.

    A trailing incomplete UTF-8 sequence is excluded from `text` and returned as `pending`, to be
    prepended to the next chunk's bytes. Any other invalid sequence becomes U+FFFD. All three
    columns are null if `ids` is null or contains a null or unknown id.
    """
    byte_table = _build_byte_table(tokenizer_json)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        row_slices = bounded_slices(
            ids.value_lengths().fill_null(0).to_numpy(), CHUNK_SIZE // 8
        )
        return pa.concat_arrays(
            [_decode(ids[row_slice], byte_table) for row_slice in row_slices]
        )

    pending_length = _incomplete_utf8_length(F.col("bytes"))
    complete_length = F.length("bytes") - pending_length
    return df.withColumn("bytes", decode("ids")).withColumns(
        {
            "text": F.make_valid_utf8(
                F.substring("bytes", F.lit(1), complete_length).cast("string")
            ),
            "pending": F.substring("bytes", complete_length + 1, pending_length),
        }
    )


def _build_byte_table(tokenizer_json: str) -> Ragged:
    return Ragged.from_bytes(
        pa.array(token_bytes(json.loads(tokenizer_json)), pa.binary())
    )


def _compute_character_spans(
    texts: Ragged, ids: Ragged, token_sizes: np.ndarray
) -> tuple[Ragged, Ragged]:
    cumulative_chars = np.cumsum(
        np.pad(texts.values >> 6 != 0b10, (1, 0)), dtype=np.int32
    )
    byte_offsets = lengths_to_offsets(token_sizes[ids.values])
    doc_char_offsets = np.repeat(cumulative_chars[texts.offsets[:-1]], ids.lengths)
    starts = cumulative_chars[byte_offsets[:-1] + 1] - 1 - doc_char_offsets
    return Ragged(starts, ids.offsets), Ragged(
        cumulative_chars[byte_offsets[1:]] - doc_char_offsets, ids.offsets
    )


def _decode(id_lists: pa.ListArray, byte_table: Ragged) -> pa.BinaryArray:
    ids = Ragged.from_lists(id_lists)
    in_vocab = (ids.values >= 0) & (ids.values < len(byte_table))
    null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
    null_mask[np.searchsorted(ids.offsets, np.flatnonzero(~in_vocab), "right") - 1] = (
        True
    )
    decoded = byte_table.take(np.where(in_vocab, ids.values, 0).astype(np.intp)).joined(
        ids.offsets
    )
    return decoded.to_bytes().take(pa.array(np.arange(len(ids)), mask=null_mask))


def _incomplete_utf8_length(data: Column) -> Column:
    hex_suffix = F.hex(F.substring(data, -3, 3))
    return (
        F.length(F.regexp_extract(hex_suffix, _INCOMPLETE_UTF8_PATTERN, 1)) / 2
    ).cast("int")
