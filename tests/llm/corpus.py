"""Small synthetic text corpora for the tests."""

import os
import re
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "_salt",
        "count",
        "version",
        "start",
        "rank",
        "part",
        "found",
        "parent",
        "first",
    ),
    *(
        "peers",
        "words",
        "repeats",
        "value",
        "kept",
        "n_words",
        "n_tokens",
        "dotted.name",
    ),
)

# Text fragments whose boundaries are easy to get wrong in a tokenizer's split pattern.
EDGE_CASE_FRAGMENTS = (
    *(" ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1f", "\x85", "\xa0", " ", "　", "\x00"),
    *(
        "a",
        "the",
        "ing",
        "é",
        "ß",
        "ж",
        "語",
        "😀",
        "1",
        "23",
        ".",
        "...",
        ",",
        "!?",
        "-",
        "́",
    ),
    *("'", "'s", "'ll", "'re", "l", "<|endoftext|>", "<|"),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, of which a few are common and most are rare."""
    rng, words = Random(seed), []
    syllables = "an be ci do en fa go hi lu mé no or pa ri su te".split()
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return "\n".join(" ".join(words[i : i + 48]) for i in range(0, n_words, 48))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, and a duplicate row, ID and text."""
    return [
        (5, generate_text(1, 60)),
        (5, generate_text(1, 60)),
        (-3, None),
        (7, ""),
        (8, " \t\n"),
        (None, generate_text(2, 40)),
        (None, None),
        (9, generate_text(3, 30_000)),
        (10, generate_text(4, 25)),
        (10, "語 é😀 <|endoftext|>x'll  \xa0 y\r\n"),
        (2**62, generate_text(1, 60)),
        (12, "a" * 20_000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples.

    By default, also adds a column for each of `CONFLICTING_COLUMN_NAMES`.
    """
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs_df = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    extra_columns = {
        name: F.lit(name)
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_columns
    }
    return docs_df.coalesce(2).withColumns(
        {"n_chars": F.length("text").cast("bigint"), **extra_columns}
    )


def assert_extra_columns_preserved(rows: list, *overwritten: str) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in overwritten
    )


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_FILE))


def encode_with_reference_tokenizer(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
