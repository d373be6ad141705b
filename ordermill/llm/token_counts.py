"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that the pair encodes to the same two tokens in isolation. The last token of a prefix is
therefore the unique token ending there that is compatible with the last token of the preceding
prefix, and the token count is that shorter prefix's count plus one.

These counts can't be derived from token offsets: a text truncated mid-word encodes differently and
may even have more tokens than a longer one. Once the counts are stored, truncation and token budget
checks are array lookups.
"""

import json
import math
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ordermill.llm.batches import Batches, Ragged, chunks, cache_per_worker
from ordermill.llm.frames import select_texts
from ordermill.llm.tokenizing import (
    SINGLE_PRETOKEN_PATTERN,
    UnitCache,
    byte_characters,
    is_plain_byte_level,
)

_TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, text string, n_tokens bigint, prefix_counts array<int>"
)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens` and `prefix_counts` for each row, without a shuffle.

    `prefix_counts[n]` is the token count of the first `n` characters encoded on their own. A null
    or empty text has zero tokens and prefix counts `[0]`. A special token's string counts as that
    token. The tokenizer must be byte-level BPE with the standard pre-tokenization pattern.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_config = json.loads(tokenizer_json)
    if not is_plain_byte_level(tokenizer_config) or tokenizer_config["model"].get(
        "ignore_merges"
    ):
        raise ValueError(f"{tokenizer_file} is not plain byte-level BPE")
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: PrefixCounter(json.loads(tokenizer_json))
    )

    def add_token_counts(batches: Batches) -> Batches:
        for batch in chunks(batches, "text"):
            counts = get_counter().count(batch["text"])
            totals = counts.values[counts.offsets[1:] - 1].astype(np.int64)
            batch = batch.append_column("n_tokens", pa.array(totals))
            yield batch.append_column("prefix_counts", counts.to_lists())

    return select_texts(docs).mapInArrow(add_token_counts, _TOKEN_COUNTS_SCHEMA)


def count_prefix_tokens(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if shorter."""
    return F.get("prefix_counts", F.least(F.lit(n_chars), F.size("prefix_counts") - 1))


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `max_tokens` tokens.

    Counts can decrease as a word is completed, so this finds the last prefix within the limit
    instead of stopping at the first one that exceeds it.
    """
    valid_lengths = F.transform(
        "prefix_counts", lambda count, n_chars: F.when(count <= max_tokens, n_chars)
    )
    text_length = F.size("prefix_counts") - 1
    return F.when(F.col("n_tokens") <= max_tokens, text_length).otherwise(
        F.array_max(valid_lengths)
    )


def truncate(token_counts: DataFrame, max_tokens: Column | int) -> DataFrame:
    """Truncate each text to its longest prefix with at most `max_tokens` tokens.

    Takes the output of `prefix_token_counts` and returns `doc_id`, `text` and `n_tokens`.
    """
    n_chars = F.col("n_chars")
    return token_counts.withColumn("n_chars", max_prefix_length(max_tokens)).select(
        "doc_id",
        F.left("text", n_chars).alias("text"),
        count_prefix_tokens(n_chars).cast("bigint").alias("n_tokens"),
    )


class MergeTable:
    """BPE merge ranks, used to check whether two tokens can be adjacent in an encoding."""

    def __init__(self, merges: list[list[str] | str]):
        self.ranks: dict[tuple[str, str], int] = {}
        # Maps each reachable token to (merge rank, left part, right part).
        self.origins = dict.fromkeys(byte_characters(), (-1, "", ""))
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if {left, right} <= self.origins.keys() and self.stay_apart(
                left, right, rank
            ):
                self.ranks[left, right] = rank
                self.origins[left + right] = (rank, left, right)

    def stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return whether BPE preserves the boundary between `left` and `right`.

        Undoes the merges at the boundary in reverse order, checking that no merge across the
        boundary would have been applied first.
        """
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class PrefixCounter:
    """Computes prefix token counts by summing per-byte deltas cached for each distinct text unit."""

    def __init__(self, tokenizer_config: dict):
        merge_table = MergeTable(tokenizer_config["model"]["merges"])
        self.stay_apart = lru_cache(maxsize=1 << 17)(merge_table.stay_apart)
        self.tokens = ahocorasick.Automaton()
        for token in merge_table.origins:
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.characters = byte_characters()
        self.splitter = ByteLevel(add_prefix_space=False)
        special_tokens = sorted(
            (token["content"] for token in tokenizer_config["added_tokens"]),
            reverse=True,
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.steps = UnitCache(self._unit_steps, "i2")

    def count(self, texts: pa.StringArray) -> Ragged:
        """Return the token counts of the first 0, 1, 2, ... characters of each text."""
        text_bytes = Ragged.from_bytes(texts)
        cumulative_counts = np.cumsum(
            np.pad(self.steps(text_bytes).values, (1, 0)), dtype=np.int32
        )
        counts_per_byte = cumulative_counts[1:] - np.repeat(
            cumulative_counts[text_bytes.offsets[:-1]], text_bytes.lengths
        )
        is_char_end = np.roll(text_bytes.values >> 6 != 0b10, -1)
        counts = Ragged(counts_per_byte, text_bytes.offsets).where(is_char_end)
        padded_counts = np.insert(counts.values, counts.offsets[:-1], 0)
        return Ragged(padded_counts, counts.offsets + np.arange(len(counts) + 1))

    def _unit_steps(self, unit: str) -> list[int]:
        counts = (
            self._match_counts(unit)
            if SINGLE_PRETOKEN_PATTERN.fullmatch(unit)
            else self._counts(unit)
        )
        return [current - previous for previous, current in pairwise(counts)]

    def _match_counts(self, pretoken: str) -> list[int]:
        """Count tokens for every byte prefix of a single pre-token using dynamic programming."""
        byte_level_text = pretoken.encode().decode("latin-1").translate(self.characters)
        last_tokens, counts = [""], [0]
        for end_index, token in self.tokens.iter(byte_level_text):
            if len(counts) == end_index + 1:
                start = end_index + 1 - len(token)
                if not start or self.stay_apart(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
        return counts

    def _counts(self, text: str) -> list[int]:
        """Count tokens for every byte prefix, treating partial special tokens as ordinary text."""
        counts, offset = [0], 0
        for match in self.special.finditer(text):
            base_count = counts.pop()
            counts += [
                base_count + n for n in self._counts(text[offset : match.end() - 1])
            ]
            count_with_special = (
                base_count + self._ordinary_counts(text[offset : match.start()])[-1] + 1
            )
            counts += [count_with_special] * len(match[0][-1].encode())
            offset = match.end()
        return counts + [
            counts[-1] + n for n in self._ordinary_counts(text[offset:])[1:]
        ]

    def _ordinary_counts(self, text: str) -> list[int]:
        """Count tokens for every byte prefix of a text without special tokens.

        A prefix pre-tokenizes the same way as the full text, except in the two cases handled below.
        """
        counts, prev_pretoken, totals = [0], "", [0]
        for _, (start, stop) in self.splitter.pre_tokenize_str(text):
            pretoken, base_count = text[start:stop], totals[-1]
            pretoken_counts = [base_count + n for n in self._match_counts(pretoken)]
            totals.append(pretoken_counts[-1])
            # Trailing whitespace in a prefix forms a single pre-token.
            if (
                prev_pretoken.isspace()
                and len(self.splitter.pre_tokenize_str(prev_pretoken + pretoken[0]))
                == 1
            ):
                whitespace_counts = self._match_counts(prev_pretoken + pretoken[0])
                pretoken_counts[len(pretoken[0].encode())] = (
                    totals[-3] + whitespace_counts[-1]
                )
            # A partial contraction splits into two tokens: an apostrophe and a letter.
            if pretoken in ("'re", "'ve", "'ll"):
                pretoken_counts[2] = base_count + 2
            counts += pretoken_counts[1:]
            prev_pretoken = pretoken
        return counts
