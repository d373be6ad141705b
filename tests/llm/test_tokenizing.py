import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm.tokenizing import Encoder, is_plain_byte_level, encode_packed_ids
from tests.llm.corpus import (
    TOKENIZER_FILE,
    EDGE_CASE_FRAGMENTS,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    unpack_token_ids,
)
from tests.support import assert_same_rows

TEXT_STRATEGY = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def forgetful_encoder():
    encoder = Encoder(TOKENIZER_FILE.read_text())
    encoder.cache.max_bytes = 2000
    return encoder


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_cached_encoding_matches_reference_tokenizer(forgetful_encoder, texts):
    ids = forgetful_encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert ids.to_lists().to_pylist() == [
        encode_with_reference_tokenizer(text) for text in texts
    ]


def test_non_byte_level_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = TOKENIZER_FILE.with_name("word_bpe_49k.json").read_text()
    assert not is_plain_byte_level(json.loads(tokenizer_json))
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words.", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(tokenizer_json).encode(pa.array(["Two  Words."])).values.tolist()
        == expected
    )


def test_edge_case_rows_are_fully_encoded_with_eos_token(spark):
    encoded_rows = encode_packed_ids(
        documents(spark, make_edge_case_rows()), TOKENIZER_FILE, end_id=2
    ).collect()
    assert_same_rows(
        [(doc_id, unpack_token_ids(ids)) for doc_id, ids in encoded_rows],
        [
            (doc_id, [*encode_with_reference_tokenizer(text), 2])
            for doc_id, text in make_edge_case_rows()
        ],
    )
