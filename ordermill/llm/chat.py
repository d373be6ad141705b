"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

Speaker markers alone are ambiguous: "Note:" is not a speaker, "Alice:" is not a role, and some
turns have no marker. A hidden Markov model therefore combines per-line features with transition
probabilities, and Viterbi decoding finds the most likely state sequence for the whole transcript.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import is_one_of, literal
from ordermill.llm.batches import Batches
from ordermill.llm.frames import wrap_rows, unwrap_rows
from ordermill.llm.transcript_lines import ROLE_NAMES, Line, featurize_lines

# A line precedes the first turn, starts a turn with or without a marker, or continues a turn.
STATES = [
    ("preamble", None),
    *((kind, role) for role in ROLE_NAMES for kind in ("marked", "bare", "body")),
]

_TRANSITION_FEATURE = -1

# Pseudocount (in lines) that smooths each state towards the overall distribution.
_SMOOTHING = 2

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PARSED_TRANSCRIPT_TYPE = pa.struct(
    {"preamble": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)


class TranscriptModel:
    """HMM log probabilities estimated from (feature, value, state, count) rows.

    Features are assumed independent. States absent from the training data are never predicted, so
    an untrained model labels every line as preamble.
    """

    def __init__(self, counts: Iterable[tuple[int, str, int, int]]):
        feature_counts = defaultdict(lambda: defaultdict(lambda: np.zeros(len(STATES))))
        for feature, value, state, count in counts:
            feature_counts[feature][value][state] += count
        transition_counts = (
            feature_counts.pop(_TRANSITION_FEATURE, None)
            or feature_counts.default_factory()
        )
        weights = np.array(
            [transition_counts[str(state)] for state in range(len(STATES))]
        )
        # Every transcript starts from an implicit preamble state.
        weights[0, 0] += 1
        weights += _SMOOTHING * weights.sum(axis=0) / weights.sum()
        weights *= [
            [k in ("marked", "bare") or r == role for k, r in STATES]
            for _, role in STATES
        ]
        with np.errstate(divide="ignore"):
            self.transitions = np.log(
                weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
            )
        self.emissions = {}
        for feature, value_counts in feature_counts.items():
            total = sum(value_counts.values())
            for value, count in value_counts.items():
                prior = _SMOOTHING * count.sum() / total.sum()
                self.emissions[feature, value] = np.log(
                    (count + prior) / (total + _SMOOTHING)
                )

    def scores(self, lines: list[Line]) -> np.ndarray:
        """Return emission log probabilities per line and state, ignoring unseen feature values."""
        zeros = np.zeros(len(STATES))
        scores_by_features = {
            features: sum(self.emissions.get(key, zeros) for key in enumerate(features))
            for features in {line.features for line in lines}
        }
        return np.array([scores_by_features[line.features] for line in lines])

    def likeliest_states(self, scores: np.ndarray) -> list[int]:
        """Return the Viterbi state sequence, breaking ties by lowest state index."""
        best_scores = np.where(np.arange(len(STATES)) == 0, 0, -np.inf)
        backpointers = []
        for score in scores:
            path_scores = best_scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + score
        states = [int(best_scores.argmax())]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[-2::-1]

    def parse(self, transcript: str | None) -> dict:
        lines = featurize_lines(transcript or "")
        segments = [(None, [])]
        for line, state in zip(
            lines, self.likeliest_states(self.scores(lines)), strict=True
        ):
            kind, role = STATES[state]
            if kind in ("marked", "bare"):
                segments.append((role, []))
            segments[-1][1].append(line.after_marker if kind == "marked" else line.text)
        preamble, *turns = (
            {"role": r, "text": "\n".join(t).strip("\n")} for r, t in segments
        )
        return {"preamble": preamble["text"], "turns": turns}


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit a model on rows of `transcript` and `openings` (structs of `line`, `role`, `marked`).

    Line numbers are zero-based. Rows with null openings or an unknown role are skipped. Each task's
    output and the model itself are limited to one count per state and feature value.
    """

    def count_features(batches: Batches) -> Batches:
        counts = Counter()
        for row in (row for batch in batches for row in batch.to_pylist()):
            lines = featurize_lines(row["transcript"])
            states = _labelled_states(len(lines), row["openings"])
            counts.update(
                (_TRANSITION_FEATURE, str(a), b) for a, b in pairwise([0, *states])
            )
            for line, state in zip(lines, states, strict=True):
                counts.update((*key, state) for key in enumerate(line.features))
        if counts:
            columns = [*map(list, zip(*counts, strict=True)), list(counts.values())]
            yield pa.record_batch(columns, ["feature", "value", "state", "n"])

    is_known_role = is_one_of("one.role", ROLE_NAMES)
    valid_rows = labelled.select("transcript", "openings").where(
        f"forall(openings, one -> {is_known_role})"
    )
    counts = valid_rows.mapInArrow(
        count_features, "feature bigint, value string, state bigint, n bigint"
    )
    return TranscriptModel(
        counts.groupBy("feature", "value", "state").sum("n").collect()
    )


def _labelled_states(n_lines: int, openings: list[dict]) -> list[int]:
    turn_starts = {
        turn["line"]: ("marked" if turn["marked"] else "bare", turn["role"])
        for turn in openings
    }
    states, role = [], None
    for line_index in range(n_lines):
        kind, role = turn_starts.get(line_index, ("body" if role else "preamble", role))
        states.append(STATES.index((kind, role)))
    return states


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse `transcript` into new `turns` (structs of `role` and `text`) and `preamble` columns.

    Text before the first turn becomes the preamble. Only markers and blank lines around a turn are
    removed. A null or empty transcript has no turns. Requires no shuffle.
    """

    @F.arrow_udf(
        "struct<preamble: string, turns: array<struct<role: string, text: string>>>"
    )
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            (model.parse(text.as_py()) for text in texts),
            _PARSED_TRANSCRIPT_TYPE,
            size=len(texts),
        )

    parsed = wrap_rows(transcripts).withColumn(
        "parsed", parse(F.make_valid_utf8("row.transcript"))
    )
    return unwrap_rows(parsed, turns="parsed.turns", preamble="parsed.preamble")


def render_turns(
    conversations: DataFrame,
    start_token: str = "<|im_start|>",
    end_token: str = "<|im_end|>",
) -> DataFrame:
    """Render `turns` into a `text` column, each as start token, role, newline, text and end token.

    Start and end tokens within a turn's text are escaped by inserting a space, to prevent turn
    injection. Null turns or texts are treated as empty, and a null role is rendered as "unknown".
    """
    content = "coalesce(turn.text, '')"
    for token in (start_token, end_token):
        content = f"replace({content}, {literal(token)}, {literal(f'{token[0]} {token[1:]}')})"
    role = "coalesce(turn.role, 'unknown')"
    newline = literal("\n")
    parts = literal(start_token), role, newline, content, literal(end_token), newline
    rendered = (
        f"array_join(transform(row.turns, turn -> concat({', '.join(parts)})), '')"
    )
    return unwrap_rows(wrap_rows(conversations), text=f"coalesce({rendered}, '')")
