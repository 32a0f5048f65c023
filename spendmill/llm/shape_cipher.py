"""Format-preserving keyed permutations that retain length, script and character classes."""

import hashlib
import hmac
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from string import digits

HEX_LETTERS = "abcdef"

# Digits, then the vowels and the consonants of the Latin, Cyrillic and Greek scripts.
_ALPHABETS = [
    digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
]
_ROUNDS = 10


@dataclass(frozen=True)
class ShapeCipher:
    """Format-preserving cipher. For a given key and tweak, distinct inputs never collide."""

    key: bytes = field(repr=False)

    def stream(self, label: str, length: int) -> bytes:
        """Derive `length` keystream bytes deterministically from the key and `label`."""
        return hashlib.shake_256(
            hmac.digest(self.key, label.encode(), "sha256")
        ).digest(length)

    def permute(
        self, values: Sequence[int], radices: Sequence[int], tweak: str
    ) -> list[int]:
        """Apply a Feistel network to mixed-radix digits, alternating even and odd positions."""
        values = list(values)
        for round_index in range(_ROUNDS):
            parity = round_index % 2
            label = f"{tweak}/{round_index}/{list(radices)}/{values[1 - parity :: 2]}"
            keystream = self.stream(label, 4 * len(values))
            for i in range(parity, len(values), 2):
                shift = int.from_bytes(keystream[4 * i : 4 * i + 4])
                values[i] = (values[i] + shift) % radices[i]
        return values

    def scramble(self, text: str, tweak: str, letters: str = "") -> str:
        """Encrypt lowercase text, keeping each letter and digit within its character class.

        Characters in `letters` form a class of their own.
        """
        alphabets = [
            letters if char in letters else _get_alphabet(char) for char in text
        ]
        indices = [
            alphabet.index(char) for alphabet, char in zip(alphabets, text, strict=True)
        ]
        permuted = self.permute(indices, list(map(len, alphabets)), tweak)
        return "".join(
            alphabet[i] for alphabet, i in zip(alphabets, permuted, strict=True)
        )


@cache
def _get_alphabet(char: str) -> str:
    """Return the substitution alphabet for `char`.

    Alphanumerics outside `_ALPHABETS` use the same-class characters in their 128-code-point block.
    """
    if predefined := next(
        (alphabet for alphabet in _ALPHABETS if char in alphabet), None
    ):
        return predefined
    if not char.isalnum():
        return char
    block_start = ord(char) // 128 * 128
    block = map(chr, range(block_start, block_start + 128))
    return "".join(
        other for other in block if _get_char_class(other) == _get_char_class(char)
    )


def _get_char_class(char: str) -> tuple[str, str]:
    return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]
