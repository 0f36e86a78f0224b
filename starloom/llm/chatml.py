"""ChatML chat template, with escaping to prevent special token injection."""

import re
from collections.abc import Sequence
from typing import NamedTuple

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


def render(messages: Sequence[Message]) -> str:
    """Render messages as a ChatML string."""
    return "".join(
        f"{TURN_START}{_escape_role(role)}\n{escape(text)}{TURN_END}\n"
        for role, text in messages
    )


def parse(formatted: str) -> list[Message]:
    """Parse the output of `render` back into messages."""
    return [
        Message(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    """Double existing backslashes and insert a backslash into each special token prefix (`<|`)."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Unescape a message's text or role."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")
