"""Chat template types and the default template."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation, with its role and text."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A function that renders turns as text, and the control strings reserved in its output.

    `parse` is the inverse of `render`, needed only for audits. Both work on escaped roles and text.

    `is_additive` declares that every turn after the first only appends text, independent of earlier
    turns. This is required to render a long conversation across multiple tasks.
    """

    render: Callable[[Sequence[Turn]], str]
    control_strings: tuple[str, ...] = ()
    parse: Callable[[str], list[Turn]] | None = None
    is_additive: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double existing backslashes and insert one after each control string's first character."""
        text = text.replace("\\", "\\\\")
        patterns = [
            re.escape(control) for control in self.control_strings if control in text
        ]
        return (
            re.sub(f"(?s)(?={'|'.join(patterns)}).", r"\g<0>\\", text)
            if patterns
            else text
        )

    def unescape(self, text: str) -> str:
        """Remove the backslashes added by `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


def _render_tagged(turns: Sequence[Turn]) -> str:
    return "<s>" + "".join(f"<|{role}|>\n{text}</s>\n" for role, text in turns)


def _parse_tagged(formatted: str) -> list[Turn]:
    return [
        Turn(*groups)
        for groups in re.findall(r"(?s)<\|(.*?)\|>\n(.*?)</s>\n", formatted)
    ]


# Escapes instruction-style template markers as well as its own, since many tokenizers also
# treat those as special tokens.
TAGGED = ChatTemplate(
    _render_tagged,
    ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"),
    _parse_tagged,
    is_additive=True,
)
