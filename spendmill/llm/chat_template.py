r"""The chat template `<|im_start|>role\ntext<|im_end|>\n`, with escaping to prevent injection.

Every control token starts with `<|`. In message text, `<|` is escaped as `<\|`, `<\|` as `<\\|`,
and so on, which makes the escaping reversible. Roles are percent-encoded.
"""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# One token each for the start marker, the end marker and the trailing newline.
MARKER_TOKENS = 3

_TO_ESCAPE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def format_turn_body(role: str, text: str) -> str:
    """Format the content between a turn's markers, with the role on the first line."""
    return f"{quote(role)}\n{escape(text)}"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted turns back into their original (role, text) pairs."""
    bodies = (turn.removesuffix(TURN_END) for turn in formatted.split(TURN_START)[1:])
    parts = (body.split("\n", 1) for body in bodies)
    return [(unquote(role), unescape(text)) for role, text in parts]
