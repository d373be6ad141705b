import base64

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ordermill.llm.byte_bpe import decode_ids, encode_texts, tokenizer_from_ranks
from ordermill.llm.tokenizing import Encoder
from tests.llm.corpus import (
    TOKENIZER_FILE,
    EDGE_CASE_FRAGMENTS,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows

# The standard pre-tokenization pattern for byte-level BPE.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = TOKENIZER_FILE.with_suffix(".tiktoken")


def build_tiktoken_encoder(ranks_file=RANKS_FILE, pattern=PATTERN):
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def definition():
    return tokenizer_from_ranks(RANKS_FILE)


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("byte_bpe_50k", None),
        ("byte_bpe_multi_50k", None),
        ("byte_bpe_50k", r"\d|[^\d\n]+|\n"),
    ],
)
def test_token_ids_match_tiktoken(name, pattern):
    ranks_file = RANKS_FILE.with_stem(name)
    texts = [
        a + b + a + c
        for a in EDGE_CASE_FRAGMENTS
        for b in EDGE_CASE_FRAGMENTS
        for c in ("", "x", " ")
    ]
    ids = Encoder(tokenizer_from_ranks(ranks_file, pattern)).encode(pa.array(texts))
    encode = build_tiktoken_encoder(ranks_file, pattern or PATTERN)
    assert ids.to_lists().to_pylist() == list(map(encode, texts))


def test_edge_case_rows_match_reference_offsets_and_round_trip(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    encode = build_tiktoken_encoder()
    rows = decode_ids(
        encode_texts(documents(spark, make_edge_case_rows()), definition), definition
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert_same_rows(
        [
            (r.doc_id, r.ids, [*zip(r.starts, r.ends, strict=True)], r.bytes, r.text)
            for r in rows
        ],
        [(i, encode(t), tokenizer.encode(t).offsets, t.encode(), t) for i, t in texts],
    )


def test_partial_utf8_sequences_are_buffered_or_replaced(spark, definition):
    emoji_prefix_id, emoji_suffix_id = build_tiktoken_encoder()("😀")
    (letter_id,) = build_tiktoken_encoder()("a")
    cases = [
        ([letter_id, emoji_prefix_id], "a", "😀".encode()[:3]),
        ([emoji_suffix_id, letter_id], "�a", b""),
        ([emoji_prefix_id, emoji_suffix_id], "😀", b""),
        ([], "", b""),
        *(
            (ids, None, None)
            for ids in (None, [letter_id, None], [letter_id, -1], [10**6])
        ),
    ]
    df = spark.createDataFrame(
        [(ids, "x") for ids, *_ in cases], "ids array<int>, bytes string"
    )
    decoded_df = decode_ids(df.coalesce(1), definition)
    assert_same_rows(decoded_df.select("ids", "text", "pending"), cases)
