"""Substring deduplication: remove passages seen earlier in the corpus using seed-and-extend.

A *window* is `min_words` consecutive words. A word is removed if a window that covers it also
occurs earlier: in a document with a smaller id, or at an earlier position in the same document.

1. Winnowing (Schleimer et al., SIGMOD 2003) selects the n-gram with the lowest hash in each window
   as its *anchor*. Identical windows select the same anchor, and adjacent windows usually do.
2. An anchor that recurs within its document is extended locally. If that matches all of its
   windows, it skips the anchor join, so repeats within a document add nothing to that shuffle.
3. Joining documents on anchors pairs each occurrence with only the earliest one, forming a *seed*.
   Seeds that are consecutive in both documents form a chain, so a long duplicate needs few lookups.
4. Each seed is extended in both directions by comparing the words of the two documents.
5. Two later occurrences of an anchor may share context that the earliest one lacks. Windows left
   unmatched after extension are therefore matched again on their full text, so none is missed.
6. Overlapping matches are merged into maximal repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.functions.sql import named_columns
from ordermill.llm.batches import (
    CHUNK_SIZE,
    Batches,
    Ragged,
    chunks,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from ordermill.llm.frames import wrap_rows, let, unwrap_with_text, working_tables
from ordermill.llm.words import hash_ngrams, split_words, hash_words, words_sql
from ordermill.operators.keys import join_null_safe, prevent_broadcast, union_all
from ordermill.operators.skew import with_group_aggregates, with_salt
from ordermill.storage import materialize

# `version` distinguishes and orders different texts that share an id.
_DOCUMENT_KEY_EXPRS = {"doc_id": "bigint(doc_id)", "version": "xxhash64(text)"}
_SOURCE_COLUMNS = ["source_id", "source_version", "source_start"]

# Words are looked up in overlapping segments, so lookup cost is independent of document length.
_SEGMENT_WORDS = 512

_DOCUMENT_WINDOW = "PARTITION BY doc_id, version ORDER BY start"


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8, counts: bool = True
) -> DataFrame:
    """Remove repeated passages from `text`. If `counts` is set, add `n_words` and `n_removed`.

    Each word is removed along with its trailing whitespace. Null texts and texts without repeats
    are unchanged. Rows with the same id and text are treated as one document and get the same
    result. Rows with a null id cannot be ordered, so they pass through and are never matched.
    """
    span_aggs = named_columns(
        repeats="sort_array(collect_list(struct(start, start + length AS stop)))",
        n_removed="sum(length)",
    )
    repeats_by_doc = (
        find_maximal_repeats(docs, min_words, anchor_words)
        .groupBy(*_DOCUMENT_KEY_EXPRS)
        .agg(*span_aggs)
    )
    joined = wrap_rows(docs, **_DOCUMENT_KEY_EXPRS).join(
        prevent_broadcast(repeats_by_doc), list(_DOCUMENT_KEY_EXPRS), "left"
    )
    retained_slices_sql = """zip_with(concat(array(0), repeats.stop), concat(repeats.start, array(size(words))),
        (start, stop) -> slice(words, start + 1, stop - start))"""
    words_with_whitespace_sql = r"regexp_extract_all(row.text, r'\S+\s*', 0)"
    deduped_text_sql = let(
        "words",
        words_with_whitespace_sql,
        f"array_join(flatten({retained_slices_sql}), '')",
    )
    count_exprs = {
        "n_words": f"bigint(size({words_sql('row.text')}))",
        "n_removed": "nvl(n_removed, 0L)",
    }
    return unwrap_with_text(
        joined,
        f"IF(repeats IS NULL, row.text, {deduped_text_sql})",
        **(count_exprs if counts else {}),
    )


def find_maximal_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return each repeat's `doc_id`, `version` (text hash), and `start` and `length` in words.

    The result doesn't depend on `anchor_words`. Smaller values produce fewer anchors but more
    false-positive seeds.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        *named_columns(_DOCUMENT_KEY_EXPRS), "text"
    )
    with working_tables(docs.sparkSession) as keep_result:
        anchors = materialize(_select_anchors(texts, min_words, anchor_words), "zstd")
        chains = materialize(
            _chain_seeds(_find_seeds(anchors.where("anchor IS NOT NULL")), min_words)
        )
        segments = _split_into_segments(texts, overlap=2 * min_words - anchor_words)
        extended = materialize(
            _extend_chains(_with_own_and_source_words(chains, segments), min_words),
            "zstd",
        )
        matches = [
            anchors.where("anchor IS NULL"),
            extended.where("window IS NULL"),
            _find_later_occurrences(
                extended.where("window IS NOT NULL"), "window", "start"
            ),
        ]
        return keep_result(
            _merge_overlapping_matches(
                union_all(
                    df.select(*_DOCUMENT_KEY_EXPRS, "start", "length") for df in matches
                )
            )
        )


def _select_anchors(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return each `anchor`, its position `at`, and the span (`start`, `length`) its windows cover.

    A row with a null anchor is a span that repeats earlier words in the same document.
    """
    ngrams_per_window = min_words - anchor_words + 1

    def winnow(batches: Batches) -> Batches:
        for batch in chunks(batches, "text"):
            word_hashes = hash_words(batch["text"])
            ngrams = hash_ngrams(word_hashes, anchor_words)
            window_starts = concat_ranges(
                ngrams.offsets[:-1], np.maximum(word_hashes.lengths - min_words + 1, 0)
            )
            if not len(window_starts):
                continue
            anchor_indices = _sliding_argmin(ngrams.values, ngrams_per_window)[
                window_starts
            ]
            run_offsets = run_starts(anchor_indices)
            row_indices = (
                np.searchsorted(ngrams.offsets, anchor_indices[run_offsets], "right")
                - 1
            )
            anchors = ngrams.values[anchor_indices[run_offsets]]
            positions = anchor_indices[run_offsets] - ngrams.offsets[row_indices]
            starts = window_starts[run_offsets] - ngrams.offsets[row_indices]
            stops = (
                starts + np.diff(run_offsets, append=len(window_starts)) + min_words - 1
            )

            shifts = _distances_to_previous(anchors, row_indices, positions)
            is_local_repeat = _matches_at_shift(
                shifts, word_hashes, row_indices, starts, stops
            )
            continues_run = is_local_repeat & np.roll(is_local_repeat, 1) & (starts > 0)
            is_first, is_last = ~continues_run, ~np.roll(continues_run, -1)
            yield pa.record_batch(
                {
                    **{
                        key: batch[key].take(row_indices[is_first])
                        for key in _DOCUMENT_KEY_EXPRS
                    },
                    "anchor": pa.array(
                        anchors[is_first].view(np.int64), mask=is_local_repeat[is_first]
                    ),
                    "at": positions[is_first].astype(np.int32),
                    "start": starts[is_first].astype(np.int32),
                    "length": (stops[is_last] - starts[is_first]).astype(np.int32),
                }
            )

    schema = (
        "doc_id bigint, version bigint, anchor bigint, at int, start int, length int"
    )
    return texts.mapInArrow(winnow, schema)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of `width` values, taking the leftmost on ties."""
    indices, span = np.arange(len(values)), 1
    while step := min(span, width - span):
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        span = span + step
    return indices


def _distances_to_previous(
    anchors: np.ndarray, row_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the distance in words to each anchor's previous occurrence in its row (0 if none)."""
    order = np.argsort(anchors, kind="stable")
    has_previous = (np.diff(anchors[order]) == 0) & (np.diff(row_indices[order]) == 0)
    distances = np.zeros_like(positions)
    distances[order[1:]] = np.diff(positions[order]) * has_previous
    return distances


def _matches_at_shift(
    shifts: np.ndarray,
    word_hashes: Ragged,
    row_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Return whether each span equals the span `shifts` words earlier in the same row."""
    is_repeat = (shifts > 0) & (shifts <= starts)
    lengths = (stops - starts)[is_repeat]
    word_indices = concat_ranges(
        (word_hashes.offsets[row_indices] + starts)[is_repeat], lengths
    )
    is_match = (
        word_hashes.values[word_indices]
        == word_hashes.values[word_indices - np.repeat(shifts[is_repeat], lengths)]
    )
    is_repeat[np.flatnonzero(is_repeat)] = np.logical_and.reduceat(
        is_match, lengths_to_offsets(lengths)[:-1]
    )
    return is_repeat


def _find_later_occurrences(
    df: DataFrame, key_col: str, position_col: str
) -> DataFrame:
    """Return all but the first occurrence of each key, with the first's location as `earliest`."""
    location_sql = f"struct(doc_id, version, {position_col})"
    earliest_agg = {"earliest": f"min({location_sql})"}
    duplicates = with_group_aggregates(
        df, [key_col], earliest_agg, ["doc_id", position_col], "count(*) > 1"
    )
    return duplicates.where(f"{location_sql} > earliest")


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """Pair each later occurrence of an anchor with its earliest occurrence.

    Most anchors are unique, so a simple count filters them out before locations are compared.
    """
    duplicates = with_group_aggregates(
        anchors, ["anchor"], {}, ["doc_id", "at"], "count(*) > 1"
    )
    return _find_later_occurrences(materialize(duplicates), "anchor", "at").selectExpr(
        *_DOCUMENT_KEY_EXPRS,
        "at",
        "start",
        "length",
        "earliest.doc_id AS source_id",
        "earliest.version AS source_version",
        "earliest.at - at + start AS source_start",
    )


def _chain_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """Chain seeds whose windows are adjacent and start in the same segment in each document."""
    chain_key_sql = f"""struct(source_id, source_version, source_start - start,
        {_segment_index("start")} AS segment, {_segment_index("source_start")} AS source_segment)"""
    continues_run_sql = f"""{chain_key_sql} = lag({chain_key_sql}) OVER ({_DOCUMENT_WINDOW})
        AND start = lag(start + length - {min_words - 1}) OVER ({_DOCUMENT_WINDOW})"""
    source_aggs = {column: f"min({column})" for column in _SOURCE_COLUMNS}
    return _merge_span_runs(
        seeds, continues_run_sql, seeds="sort_array(collect_set(at))", **source_aggs
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    preceding_window = (
        f"{_DOCUMENT_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return _merge_span_runs(
        matches, f"start <= max(start + length) OVER ({preceding_window})"
    )


def _merge_span_runs(
    spans: DataFrame, continues_run_sql: str, **extra_aggs: str
) -> DataFrame:
    """Merge consecutive spans in a document, starting a new run unless `continues_run_sql` holds."""
    flagged = spans.selectExpr("*", f"({continues_run_sql}) IS NOT TRUE AS begins")
    with_run_ids = flagged.selectExpr(
        "*", f"count_if(begins) OVER ({_DOCUMENT_WINDOW}) AS run"
    )
    span_aggs = named_columns(
        start="min(start)", length="max(start + length) - min(start)", **extra_aggs
    )
    return with_run_ids.groupBy(*_DOCUMENT_KEY_EXPRS, "run").agg(*span_aggs).drop("run")


def _segment_index(start_col: str) -> str:
    return f"greatest({start_col}, 0) DIV {_SEGMENT_WORDS}"


def _split_into_segments(texts: DataFrame, overlap: int) -> DataFrame:
    def split_texts(batches: Batches) -> Batches:
        for batch in chunks(batches, "text"):
            words = split_words(batch["text"])
            offsets = words.offsets.to_numpy()
            segment_counts = -(-np.diff(offsets) // _SEGMENT_WORDS)
            row_indices, segment_indices = np.repeat(
                np.arange(len(batch)), segment_counts
            ), concat_ranges(0, segment_counts)
            starts = offsets[row_indices] + _SEGMENT_WORDS * segment_indices
            lengths = np.minimum(
                offsets[row_indices + 1] - starts, _SEGMENT_WORDS + overlap
            )
            yield pa.record_batch(
                {
                    **{
                        key: batch[key].take(row_indices) for key in _DOCUMENT_KEY_EXPRS
                    },
                    "segment": segment_indices,
                    "words": _extract_passages(words.values, starts, lengths),
                }
            )

    segments = texts.mapInArrow(
        split_texts, "doc_id bigint, version bigint, segment bigint, words string"
    )
    keyed = segments.selectExpr("array(doc_id, version, segment) AS segment", "words")
    return prevent_broadcast(keyed.dropDuplicates(["segment"]))


def _extract_passages(
    words: pa.StringArray, starts: np.ndarray, lengths: np.ndarray
) -> pa.StringArray:
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
    passage_words = words.take(concat_ranges(starts, lengths))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, passage_words), " ")


def _with_span_words(
    spans: DataFrame, segments: DataFrame, location_cols: list[str], output_col: str
) -> DataFrame:
    """Add the `length` words starting at `location_cols` as `output_col`, clipped to the document."""
    doc_id_col, version_col, start_col = location_cols
    keyed = spans.selectExpr(
        "*",
        f"array({doc_id_col}, {version_col}, {_segment_index(start_col)}) AS segment",
    )
    word_offset_sql = f"int({start_col} - segment[2] * {_SEGMENT_WORDS})"
    char_offset_sql = (
        f"length(substring_index(words, ' ', greatest({word_offset_sql}, 0)))"
    )
    passage_sql = f"substring(substring_index(words, ' ', {word_offset_sql} + length), {char_offset_sql} + 1)"
    return keyed.join(segments, "segment").selectExpr(
        *spans.columns, f"{passage_sql} AS {output_col}"
    )


def _with_own_and_source_words(chains: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the `own` and `source` passages. A frequently copied source is extracted once per salt."""
    salted = with_salt(chains, ["doc_id"])
    join_keys = [*_SOURCE_COLUMNS, "length", "_salt"]
    own_passages = _with_span_words(
        salted, segments, [*_DOCUMENT_KEY_EXPRS, "start"], "own"
    )
    source_passages = _with_span_words(
        salted.select(join_keys).distinct(), segments, _SOURCE_COLUMNS, "source"
    )
    joined = join_null_safe(
        own_passages, prevent_broadcast(source_passages), join_keys, "inner"
    )
    return joined.select(
        *_DOCUMENT_KEY_EXPRS, "start", "source_start", "seeds", "own", "source"
    )


def _extend_chains(chains: DataFrame, min_words: int) -> DataFrame:
    """Extend seeds into matches of at least `min_words`; emit unmatched windows' text as `window`."""

    def extend(batches: Batches) -> Batches:
        for batch in chunks(batches, "own", CHUNK_SIZE // 2):
            own_words = split_words(batch["own"])
            offsets = own_words.offsets.to_numpy()
            chain_starts = batch["start"].to_numpy()
            seeds = Ragged.from_lists(batch["seeds"])
            seed_indices = seeds.values + (offsets[:-1] - chain_starts)[seeds.owners]
            source_padding = np.maximum(-batch["source_start"].to_numpy(), 0)
            is_match = _compare_words(
                own_words, split_words(batch["source"]), source_padding
            )
            starts, stops = _extend_seeds(seed_indices, is_match, offsets)
            starts, lengths = (
                x[stops - starts >= min_words] for x in (starts, stops - starts)
            )

            is_unmatched_start = np.zeros(len(is_match), bool)
            is_unmatched_start[
                concat_ranges(offsets[:-1], np.diff(offsets) - min_words + 1)
            ] = True
            is_unmatched_start[concat_ranges(starts, lengths - min_words + 1)] = False
            unmatched_starts = np.flatnonzero(is_unmatched_start)
            unmatched_lengths = np.full(len(unmatched_starts), min_words)
            window_texts = [
                pa.nulls(len(starts), pa.string()),
                _extract_passages(
                    own_words.values, unmatched_starts, unmatched_lengths
                ),
            ]

            starts = np.append(starts, unmatched_starts)
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    **{
                        key: batch[key].take(row_indices) for key in _DOCUMENT_KEY_EXPRS
                    },
                    "start": (
                        starts - offsets[row_indices] + chain_starts[row_indices]
                    ).astype(np.int32),
                    "length": np.append(lengths, unmatched_lengths).astype(np.int32),
                    "window": pa.concat_arrays(window_texts),
                }
            )

    schema = "doc_id bigint, version bigint, start int, length int, window string"
    return chains.mapInArrow(extend, schema)


def _compare_words(
    own_words: pa.ListArray, source_words: pa.ListArray, source_padding: np.ndarray
) -> np.ndarray:
    """Return whether each word equals the aligned source word.

    The first `source_padding` words of each row have no source word and never match.
    """
    lengths = own_words.value_lengths().to_numpy()
    source_offsets = source_words.offsets.to_numpy()
    source_positions = concat_ranges(-source_padding, lengths)
    out_of_bounds = (source_positions < 0) | (
        source_positions >= np.repeat(np.diff(source_offsets), lengths)
    )
    source_indices = pa.array(
        source_positions + np.repeat(source_offsets[:-1], lengths), mask=out_of_bounds
    )
    is_match = pc.equal(
        own_words.values, source_words.values.take(source_indices)
    ).fill_null(False)
    return is_match.to_numpy(zero_copy_only=False)


def _extend_seeds(
    seed_indices: np.ndarray, is_match: np.ndarray, chain_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend seeds in both directions to a mismatch or chain boundary; return the distinct spans."""
    seed_indices = seed_indices[is_match[seed_indices]]
    mismatches = np.concatenate([[-1], np.flatnonzero(~is_match), [len(is_match)]])
    next_mismatch = np.searchsorted(mismatches, seed_indices)
    next_boundary = np.searchsorted(chain_offsets, seed_indices, "right")
    starts = np.maximum(
        mismatches[next_mismatch - 1] + 1, chain_offsets[next_boundary - 1]
    )
    stops = np.minimum(mismatches[next_mismatch], chain_offsets[next_boundary])
    return starts[distinct_indices := run_starts(starts)], stops[distinct_indices]
