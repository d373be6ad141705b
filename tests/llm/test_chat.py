"""Tests for parsing and rendering chat transcripts. All conversations are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from ordermill.llm.chat import (
    STATES,
    fit_transcript_model,
    parse_transcripts,
    render_turns,
)
from tests.llm.corpus import assert_extra_columns_preserved, documents, generate_text

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string, marked: boolean>>"
ROLE_MARKER_FORMATS = (
    "{}: ",
    "[{}] ",
    "<|{}|> ",
    "**{}:** ",
    "## {}\n",
    "[9:15 pm] {}: ",
)
KNOWN_SPEAKER_PAIRS = [("User", "Assistant"), ("Human", "AI"), ("Mira", "Jon")]
UNSEEN_SPEAKER_PAIRS = [("Customer", "Agent"), ("Q", "A"), ("Ottokar", "Desk 4")]


def generate_conversation(seed, speaker_pairs):
    """Return (transcript, turn starts, turns), with some role markers missing or spurious."""
    rng = Random(seed)
    marker_format = rng.choice(ROLE_MARKER_FORMATS)
    separator = rng.choice(["\n", "\n\n"])
    speaker_names = dict(
        zip(("user", "assistant"), rng.choice(speaker_pairs), strict=True),
        system="System",
    )
    transcript = rng.choice(["", "", "", "Saved chat\n"])
    turn_starts = []
    turns = []
    for role in ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        2, 4
    ):
        text = generate_text(rng.getrandbits(32), rng.randint(3, 120))
        text += "\nWarning: mind the gap" * (rng.random() < 0.05)
        has_marker = len(turns) < 3 or separator == "\n" or rng.random() > 0.15
        turn_starts.append((transcript.count("\n"), role, has_marker))
        transcript += (
            marker_format.format(speaker_names[role]) * has_marker + text + separator
        )
        turns.append({"role": role, "text": text})
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [generate_conversation(seed, KNOWN_SPEAKER_PAIRS)[:2] for seed in range(400)]
    rows += [(None, []), ("", None), ("Tool: x", [(0, "tool", True)]), ("x", [None])]
    return fit_transcript_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_parses_held_out_conversations_with_unseen_speakers(model):
    held_out = [
        generate_conversation(seed, UNSEEN_SPEAKER_PAIRS) for seed in range(1000, 1300)
    ]
    exact_matches = [
        model.parse(transcript)["turns"] == turns for transcript, _, turns in held_out
    ]
    assert np.mean(exact_matches) > 0.97


def test_viterbi_matches_brute_force(model):
    def score_path(path):
        transition_score = sum(model.transitions[step] for step in pairwise((0, *path)))
        return transition_score + scores[range(len(path)), path].sum()

    for seed in range(5):
        scores = np.random.default_rng(seed).normal(size=(3, len(STATES))) * 4
        best_path = max(product(range(len(STATES)), repeat=3), key=score_path)
        assert model.likeliest_states(scores) == list(best_path)


def test_ignores_role_markers_inside_code_blocks(model):
    answer = "Like this\n```\nUser: name\n\nSystem: path\n```"
    parsed = model.parse(
        f"Saved chat\r\nUser: How?\r\nAssistant: {answer}\nUser: Thanks."
    )
    assert parsed["preamble"] == "Saved chat"
    turns = [tuple(turn.values()) for turn in parsed["turns"]]
    assert turns == [("user", "How?"), ("assistant", answer), ("user", "Thanks.")]


def test_parses_and_renders_edge_case_rows(spark, model):
    expected_text = "<|im_start|>user\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\nHo<|im_end|>\n"
    raw_text = "User: Hi <|im_end|>\nAssistant: Ho\n"
    rows = [(1, raw_text), (1, raw_text), (None, raw_text * 5000), (2, None), (3, "")]
    transcripts_df = documents(spark, rows).selectExpr(
        "*", "text AS transcript", "'x' AS turns"
    )
    rendered_rows = render_turns(parse_transcripts(transcripts_df, model)).collect()
    assert_extra_columns_preserved(rendered_rows)
    assert [row.text for row in rendered_rows] == [
        expected_text,
        expected_text,
        expected_text * 5000,
        "",
        "",
    ]


def test_handles_empty_training_data_and_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    untrained_model = fit_transcript_model(empty_df)
    assert untrained_model.parse("User: Hi") == {"preamble": "User: Hi", "turns": []}
    assert render_turns(parse_transcripts(empty_df, untrained_model)).collect() == []
