"""Per-line feature extraction for raw transcripts: speaker markers and line formatting."""

import re
from collections import Counter
from typing import NamedTuple

# Common speaker names for each role. The model learns how reliable they are.
ROLE_NAMES = {
    "system": ("system", "sys", "instructions", "context"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "visitor",
        "me",
        "you",
        "q",
        "question",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "support",
        "model",
        "a",
        "answer",
        "response",
    ),
}
_ROLE_BY_NAME = {name: role for role, names in ROLE_NAMES.items() for name in names}

_NAME_PATTERN = r"([^\W\d_][\w'-]{0,23}(?: [\w'-]{1,24})?)"
_TIME_PATTERN = r"\d{1,2}:\d\d(?::\d\d)?(?: ?[AaPp][Mm])?"

# One alternative per marker style, each with a single capture group.
_MARKER_PATTERN = re.compile(
    rf"(?:{_NAME_PATTERN}(?: \({_TIME_PATTERN}\))?:"
    rf"|\[{_TIME_PATTERN}\] {_NAME_PATTERN}:"
    rf"|\[{_NAME_PATTERN}\]:?"
    rf"|<\|?{_NAME_PATTERN}\|?>:?"
    rf"|\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)"
    rf"|#{{1,4}} {_NAME_PATTERN}(?::|$))(?: |$)"
)


class Line(NamedTuple):
    """A transcript line: its full text, the text after any speaker marker, and its feature values."""

    text: str
    after_marker: str
    features: tuple[str, ...]


def featurize_lines(transcript: str) -> list[Line]:
    """Extract features per line. Each has a small, fixed set of values, which bounds model size."""
    texts = re.split(r"\r?\n", transcript) if transcript else []
    in_code_block = _flag_code_block_lines(texts)
    markers = [
        None if is_code else _MARKER_PATTERN.match(t)
        for t, is_code in zip(texts, in_code_block, strict=True)
    ]
    speakers = _extract_speaker_features(markers)
    after_blank = [not text.strip() for text in ["", *texts]]
    spacing = _detect_marker_spacing(
        [after_blank[i] for i, s in enumerate(speakers) if i and "usual" in s]
    )
    lines, prev_line_type = [], "start"
    for i, (text, marker) in enumerate(zip(texts, markers, strict=True)):
        content = text[marker.end() :] if marker else text
        is_blank = after_blank[i + 1]
        speaker = "code" if in_code_block[i] else "blank" if is_blank else speakers[i]
        last_char = content.rstrip()[-1:]
        features = (
            speaker,
            f"{prev_line_type} {spacing}",
            last_char if last_char in ".?!:" else "other",
            str(min(len(content).bit_length() // 2, 5)),
        )
        lines.append(Line(text, content, features))
        prev_line_type = (
            "blank" if is_blank else "text" if content.strip() else "heading"
        )
    return lines


def _flag_code_block_lines(texts: list[str]) -> list[bool]:
    """Flag lines inside fenced code blocks. An unclosed fence is ignored."""
    fence_indices = [i for i, text in enumerate(texts) if text.count("```") % 2]
    in_code_block = [False] * len(texts)
    for start, end in zip(fence_indices[::2], fence_indices[1::2], strict=False):
        in_code_block[start + 1 : end + 1] = [True] * (end - start)
    return in_code_block


def _extract_speaker_features(markers: list[re.Match | None]) -> list[str]:
    """Encode whether each marker uses the transcript's dominant style and which role its name implies.

    Unrecognised names are encoded by order of first appearance and by whether they recur.
    """
    marker_keys = [
        marker and (marker.lastindex, marker[marker.lastindex].lower())
        for marker in markers
    ]
    counts = Counter(filter(None, marker_keys))
    style_scores = Counter()
    for (style, name), count in counts.items():
        style_scores[style] += count * (3 if name in _ROLE_BY_NAME else 1)
    dominant_style = max(style_scores, key=style_scores.get, default=None)
    names = [name for style, name in counts if style == dominant_style]
    has_known_roles = any(
        _ROLE_BY_NAME.get(name) in ("user", "assistant") for name in names
    )
    ranks = {
        name: i for i, name in enumerate(n for n in names if n not in _ROLE_BY_NAME)
    }

    def encode_marker(style: int, name: str) -> str:
        if style != dominant_style:
            return f"stray {_ROLE_BY_NAME.get(name)}"
        if name in _ROLE_BY_NAME or has_known_roles:
            return f"usual {_ROLE_BY_NAME.get(name)}"
        return f"usual {min(ranks[name], 2)} {counts[style, name] > 1}"

    return [encode_marker(*key) if key else "none" for key in marker_keys]


def _detect_marker_spacing(markers_after_blank: list[bool]) -> str:
    """Classify a transcript by whether its markers usually follow a blank line."""
    if not markers_after_blank:
        return "unmarked"
    return (
        "spaced"
        if 2 * sum(markers_after_blank) >= len(markers_after_blank)
        else "tight"
    )
