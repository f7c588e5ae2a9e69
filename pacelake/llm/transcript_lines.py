"""Per-line feature extraction for chat transcripts: speaker markers, trailing punctuation and lengths."""

import re
from bisect import bisect
from collections import Counter
from enum import IntEnum
from typing import NamedTuple


class Speaker(IntEnum):
    """The speaker named by a line's marker. Names that are not role keywords are numbered in order of appearance."""

    SYSTEM = 0
    USER = 1
    ASSISTANT = 2
    FIRST_NAME = 3
    SECOND_NAME = 4
    OTHER_NAME = 5
    NOBODY = 6


class MarkerMatch(IntEnum):
    """How closely the start of a line matches the transcript's turn marker conventions."""

    USUAL = 0
    PARTLY = 1
    UNUSUAL = 2
    IN_CODE = 3


# Keywords that transcripts commonly use for each role.
ROLE_WORDS = {
    Speaker.SYSTEM: ("system", "sys", "developer"),
    Speaker.USER: (
        "user",
        "human",
        "you",
        "me",
        "q",
        "question",
        "customer",
        "prompt",
        "instruction",
    ),
    Speaker.ASSISTANT: (
        "assistant",
        "ai",
        "bot",
        "model",
        "gpt",
        "a",
        "answer",
        "agent",
        "response",
    ),
}
LINE_END_CHARS = "?.:"
LINE_LENGTH_BINS = (1, 30, 100, 300)
SPAN_LENGTH_BINS = (30, 100, 200, 400, 800, 1600)

# Cardinality of each line feature: speaker crossed with marker match, last character, line length, and the length of
# the span from the line to the next `USUAL` marker.
FEATURE_SIZES = (
    len(Speaker) * len(MarkerMatch),
    len(LINE_END_CHARS) + 1,
    len(LINE_LENGTH_BINS) + 1,
    len(SPAN_LENGTH_BINS) + 1,
)

_ROLE_BY_WORD = {word: role for role, words in ROLE_WORDS.items() for word in words}
_MARKER_PATTERN = re.compile(
    r"""(?P<time>\[?(?:\d{1,4}[-./]\d\d?[-./]\d{1,4},?[\ T])?\d\d?:\d\d(?::\d\d)?(?:\ [AP]M)?\]?\ (?:-\ )?)?
    (?P<open>(?P<heading>\#{1,4}\ |<\|im_start\|>)|\*\*|<\||[\[<])?
    (?P<name>[^\W\d_][\w'-]{0,19}(?:\ [\w'-]{1,20})?)
    (?P<close>:\*\*|\*\*:|\|>|[\]>]:?|:|(?(heading)$|(?!)))
    (?(open)\ ?|(?:[\ \t]|$))""",
    re.VERBOSE,
)
# Start-of-turn tags from other chat templates, matched at the start of a line or directly after an end-of-turn tag.
_TURN_START = re.compile(
    r"(?:^|<\|eot_id\|>|<\|begin_of_text\|>|<bos>)"
    r"(?:<\|start_header_id\|>(\w+)<\|end_header_id\|>|<start_of_turn>(\w+))$",
    re.MULTILINE,
)
_TURN_END = re.compile(
    r"(?:<\|(?:im_end|end|eot_id)\|>|<end_of_turn>)[ \t]*$", re.MULTILINE
)


class Line(NamedTuple):
    """A transcript line with its text, the length of its candidate marker prefix, and its feature values."""

    text: str
    marker_length: int
    features: tuple[int, int, int, int]


class _Marker(NamedTuple):
    name: str
    style: tuple
    after_gap: bool
    length: int


def _parse_marker(match: re.Match, after_gap: bool) -> _Marker:
    style = bool(match["time"]), match["open"], match["heading"] or match["close"]
    return _Marker(match["name"].lower(), style, after_gap, match.end())


def observe(transcript: str) -> list[Line]:
    """Split a transcript into lines and extract their features, dropping leading and trailing blank lines."""
    body = transcript.replace("\r\n", "\n")
    if "<" in body:
        body = _TURN_END.sub("", _TURN_START.sub(r"\n<|im_start|>\1\2", body))
    body = body.strip()
    raw_lines = body.split("\n") if body else []
    after_gap = [True, *(not text.strip() for text in raw_lines)]
    fences = [i for i, text in enumerate(raw_lines) if text.count("```") % 2]
    code_lines = {
        i
        for first, last in zip(fences[::2], fences[1::2])
        for i in range(first + 1, last + 1)
    }
    matches = (
        (i, _MARKER_PATTERN.match(text))
        for i, text in enumerate(raw_lines)
        if i not in code_lines
    )
    markers = {i: _parse_marker(match, after_gap[i]) for i, match in matches if match}
    conventions = _MarkerConventions(markers)

    lines, span_length = [], 0
    for i, text in reversed(list(enumerate(raw_lines))):
        marker = markers.get(i)
        if i in code_lines:
            speaker = Speaker.NOBODY
            match_level = MarkerMatch.IN_CODE
        elif marker:
            speaker, match_level = conventions.judge(marker)
        else:
            speaker = Speaker.NOBODY
            match_level = conventions.judge_unmarked(
                after_gap[i] and not after_gap[i + 1]
            )
        marker_length = marker.length if marker else 0
        content = text[marker_length:].rstrip()
        end_char_id = LINE_END_CHARS.find(content[-1:] or " ") + 1
        span_length += len(content)
        length_bins = bisect(LINE_LENGTH_BINS, len(content)), bisect(
            SPAN_LENGTH_BINS, span_length
        )
        lines.append(
            Line(
                text,
                marker_length,
                (speaker * len(MarkerMatch) + match_level, end_char_id, *length_bins),
            )
        )
        if marker and match_level == MarkerMatch.USUAL:
            span_length = 0
    return lines[::-1]


class _MarkerConventions:
    """A transcript's inferred turn conventions: marker style, speaker names, and whether turns follow a blank line."""

    def __init__(self, markers: dict[int, _Marker]):
        # List items within a turn can outnumber the turns, so the most frequent style is unreliable. Use the first
        # line's style if it recurs, then fall back to that of the first role keyword, then that of the first marker.
        leading = [markers[0]] if 0 in markers else []
        style_counts = Counter(marker.style for marker in markers.values())
        role_markers = [
            marker for marker in markers.values() if marker.name in _ROLE_BY_WORD
        ]
        recurring = [
            marker for marker in markers.values() if style_counts[marker.style] > 1
        ]
        candidates = (
            [marker for marker in leading if style_counts[marker.style] > 1]
            or role_markers
            or leading
            or recurring
        )
        self._style = candidates[0].style if candidates else None

        matching_markers = [
            marker for marker in markers.values() if marker.style == self._style
        ]
        self._speakers = _speakers(matching_markers)
        later_turns = [
            marker for marker in matching_markers[1:] if marker.name in self._speakers
        ]
        self._spaced = 2 * sum(marker.after_gap for marker in later_turns) > len(
            later_turns
        )

    def judge(self, marker: _Marker) -> tuple[Speaker, MarkerMatch]:
        """Return the marker's speaker and how closely the marker matches the transcript's conventions."""
        speaker = self._speakers.get(
            marker.name, _ROLE_BY_WORD.get(marker.name, Speaker.OTHER_NAME)
        )
        if marker.style != self._style:
            return speaker, MarkerMatch.UNUSUAL
        missing_blank_line = self._spaced and not marker.after_gap
        return speaker, MarkerMatch(
            missing_blank_line + (marker.name not in self._speakers)
        )

    def judge_unmarked(self, begins_paragraph: bool) -> MarkerMatch:
        """Classify a line with no marker. If a transcript has no markers, only a new paragraph signals a new turn."""
        if not begins_paragraph:
            return MarkerMatch.UNUSUAL
        return MarkerMatch.PARTLY if self._style else MarkerMatch.USUAL


def _speakers(markers: list[_Marker]) -> dict[str, Speaker]:
    """Map each role's most frequent keyword to it. A missing user or assistant falls back to a frequent other name."""
    name_counts: Counter[str] = Counter()
    for marker in markers:
        name_counts[marker.name] += 1 + marker.after_gap
    ranked = [name for name, _ in name_counts.most_common()]
    # If "B" also appears, "A" is a speaker name rather than short for "answer".
    roles = {
        name: _ROLE_BY_WORD[name]
        for name in ranked
        if name in _ROLE_BY_WORD and not (name == "a" and "b" in name_counts)
    }
    keywords = {role: name for name, role in reversed(roles.items())}
    fallbacks = {
        Speaker.USER: Speaker.FIRST_NAME,
        Speaker.ASSISTANT: Speaker.SECOND_NAME,
    }
    unassigned = [
        fallback for role, fallback in fallbacks.items() if role not in keywords
    ]
    names = [name for name in ranked if name not in roles][: len(unassigned)]
    return {name: role for role, name in keywords.items()} | dict(
        zip(filter(names.__contains__, name_counts), unassigned)
    )
