"""Chat template that wraps each turn in markers and escapes content to prevent marker injection."""

import re
from collections.abc import Iterable
from typing import NamedTuple

BOS_TOKEN = "<s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Other roles use generic markers with an explicit role name: [ROLE]tool[TEXT]...[/ROLE]
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
MARKERS = (BOS_TOKEN, *sum(TURN_MARKERS.values(), ()), ROLE_OPEN, ROLE_TEXT, ROLE_CLOSE)

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class TurnSpan(NamedTuple):
    """Rendered offsets of a turn: the start and end of its text, and the end of its closing marker."""

    start: int
    end: int
    closed: int


class ChatTemplate:
    """Renders turns to text and parses them back.

    Special tokens in the content are escaped by inserting a backslash after their first character,
    even if backslashes are already there. This is reversible and leaves all other text unchanged.
    `reserved` lists strings to escape besides the markers, such as a tokenizer's special tokens.
    """

    def __init__(self, reserved: Iterable[str] = ()):
        special_tokens = sorted(
            {*MARKERS, *(token for token in reserved if len(token) > 1)}
        )
        parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in special_tokens
        ]
        self._plain = re.compile(
            "|".join(rf"{head}(?=\\*+{rest})" for head, rest in parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*+{rest})" for head, rest in parts)
        )

    def escape(self, text: str) -> str:
        """Escape every special token in the text."""
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text. Inverse of `escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[TurnSpan]]:
        """Return the rendered conversation and the span of each turn in code points."""
        parts = [BOS_TOKEN]
        spans = []
        length = len(BOS_TOKEN)
        for role, text in turns:
            generic_markers = (f"{ROLE_OPEN}{self.escape(role)}{ROLE_TEXT}", ROLE_CLOSE)
            opening, closing = TURN_MARKERS.get(role, generic_markers)
            body = self.escape(text)
            start = length + len(opening)
            length = start + len(body) + len(closing)
            parts += [opening, body, closing]
            spans.append(TurnSpan(start, start + len(body), length))
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation into turns. Inverse of `render`."""
        parts = _MARKER_PATTERN.split(rendered)
        turns, role = [], ""
        for marker, content in zip(parts[1::2], parts[2::2]):
            if marker == ROLE_OPEN:
                role = self.unescape(content)
            elif marker == ROLE_TEXT or marker in _ROLE_BY_OPENING_MARKER:
                turns.append(
                    Turn(
                        _ROLE_BY_OPENING_MARKER.get(marker, role),
                        self.unescape(content),
                    )
                )
        return turns
