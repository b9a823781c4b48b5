"""Per-line feature extraction for chat transcripts: speaker marker, length and ending."""

import re
from collections import Counter
from typing import NamedTuple

_SPEAKER_NAME_PATTERN = r"[^\W\d_][\w-]{0,19}(?: \w{1,20})?"
_TURN_MARKER_RE = re.compile(
    rf"""(?:\[?\d\d?:\d\d(?::\d\d)?\]?[ ])?
        (?: \#{{1,6}}[ ](?P<heading>(?-x:{_SPEAKER_NAME_PATTERN}))(?::|$)
          | \*\*(?P<bold>(?-x:{_SPEAKER_NAME_PATTERN}))(?::\*\*|\*\*:)
          | \[(?P<bracket>(?-x:{_SPEAKER_NAME_PATTERN}))\]:?
          | <\|?(?P<angle>(?-x:{_SPEAKER_NAME_PATTERN}))\|?>:?
          | (?P<colon>(?-x:{_SPEAKER_NAME_PATTERN})):
        )(?:[ \t]|$)""",
    re.VERBOSE,
)
_CODE_FENCE = "```"
_ENDINGS = ".?!:"


class Line(NamedTuple):
    """A line's raw text, its text without the turn marker, and its ``name=value`` features."""

    text: str
    spoken: str
    features: list[str]


def split_lines(text: str) -> list[str]:
    """Split text on LF or CRLF line endings."""
    return re.split(r"\r?\n", text)


def extract_line_features(lines: list[str]) -> list[Line]:
    """Extract features for each line of a transcript.

    A marker is ``usual`` if it matches the style of the transcript's first marker. If at least two
    speakers recur, they are numbered by first appearance, which gives a signal even for unknown
    names.
    """
    markers = _match_turn_markers(lines)
    style = next((marker.lastgroup for marker in markers if marker), None)
    turn_counts = Counter(
        m[style].lower() for m in markers if m and m.lastgroup == style
    )
    recurring = [name for name, turns in turn_counts.items() if turns > 1][:3]

    parsed_lines, prev_type = [], "start"
    for text, marker in zip(lines, markers):
        is_usual = marker is not None and marker.lastgroup == style
        utterance = text[marker.end() :] if is_usual else text
        content = utterance.strip()
        ending = content[-1:] if content[-1:] in _ENDINGS else "other"
        features = [
            f"marker={'usual' if is_usual else 'unusual' if marker else 'none'} after {prev_type}",
            f"length={len(content).bit_length()}",
            f"ending={ending}",
        ]
        if is_usual:
            name = marker[style].lower()
            features.append(f"name={name}")
            if len(recurring) > 1:
                features.append(
                    f"speaker={recurring.index(name) if name in recurring else 'rare'}"
                )
        parsed_lines.append(Line(text, utterance, features))
        prev_type = "text" if content else "marker" if is_usual else "blank"
    return parsed_lines


def _match_turn_markers(lines: list[str]) -> list[re.Match | None]:
    markers, in_code = [], False
    for line in lines:
        markers.append(None if in_code else _TURN_MARKER_RE.match(line))
        in_code ^= line.count(_CODE_FENCE) % 2 == 1
    # Ignore code fences if one is left unclosed, as it would hide all subsequent turn markers.
    return list(map(_TURN_MARKER_RE.match, lines)) if in_code else markers
