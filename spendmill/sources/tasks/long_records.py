"""Incrementally parse a single CSV record of any size in bounded memory."""

import codecs
import re
from enum import Enum

from spendmill.settings import MAX_TAGS_LENGTH

_State = Enum("_State", ["BEFORE", "QUOTED", "AFTER_QUOTE", "PLAIN"])

_SPACES_RE = re.compile(" *")
_UP_TO_QUOTE_RE = re.compile('([^"]*)("?)')
_UP_TO_DELIMITER_RE = re.compile(r"((?:[^,\r\n]++|\r(?!\n))*+)(,|\r?\n|)")


class LongRecord:
    """Tracks the field count, plus the `texts` and trimmed `lengths` of the first `max_fields`.

    A value is truncated only if it is too long for every column.
    """

    def __init__(self, max_fields: int):
        self.field_count = 1
        self.texts = [""]
        self.lengths = [0]
        self._kept_fields = max_fields
        self._state = _State.BEFORE
        self._trailing_spaces = 0
        self._held = ""
        self._decode = codecs.getincrementaldecoder("utf-8")("replace").decode

    def feed(self, data: bytes) -> bytes | None:
        """Consume a chunk. Return the remaining bytes if the record ends in it, otherwise None."""
        # Latin-1 maps each byte to one character. Buffer a trailing CR in case an LF follows.
        text, pos = self._held + data.decode("latin-1"), 0
        self._held = "\r" if text.endswith("\r") else ""
        text = text.removesuffix(self._held)
        while pos < len(text):
            match self._state, text[pos]:
                case _State.BEFORE, " ":
                    pos = _SPACES_RE.match(text, pos).end()
                case _State.BEFORE, '"':
                    self._state, pos = _State.QUOTED, pos + 1
                case _State.AFTER_QUOTE, '"':
                    self._add('"')
                    self._state, pos = _State.QUOTED, pos + 1
                case _State.QUOTED, _:
                    token = _UP_TO_QUOTE_RE.match(text, pos)
                    self._add(token[1])
                    self._state, pos = (
                        _State.AFTER_QUOTE if token[2] else _State.QUOTED
                    ), token.end()
                case _:
                    token = _UP_TO_DELIMITER_RE.match(text, pos)
                    self._add(token[1], is_last=bool(token[2]))
                    self._state, pos = _State.PLAIN, token.end()
                    if token[2] == ",":
                        self._start_field()
                    elif token[2]:
                        return (text[pos:] + self._held).encode("latin-1")
        return None

    def _start_field(self) -> None:
        self.field_count += 1
        self._state, self._trailing_spaces = _State.BEFORE, 0
        if self.field_count <= self._kept_fields:
            self.texts.append("")
            self.lengths.append(0)

    def _add(self, fragment: str, is_last: bool = False) -> None:
        if self.field_count > self._kept_fields:
            return
        text = self._decode(fragment.encode("latin-1"), is_last)
        text = text if self.lengths[-1] else text.lstrip(" ")
        self.texts[-1] += text[: MAX_TAGS_LENGTH + 1 - len(self.texts[-1])]
        if trimmed_length := len(text.rstrip(" ")):
            self.lengths[-1] += self._trailing_spaces + trimmed_length
            self._trailing_spaces = 0
        self._trailing_spaces += len(text) - trimmed_length
