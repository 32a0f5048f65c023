"""Pseudonymize PII by replacing it with realistic surrogate values.

A surrogate is a keyed permutation of the entity's canonical form. The mapping is therefore
consistent across the corpus and one-to-one within each entity kind, with no lookup table or
shuffle. The only exception is a surrogate that collides with another real or surrogate value in the
same document, which is regenerated for that document.
"""

from collections.abc import Callable
from functools import partial
from ipaddress import IPv4Address
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.llm.documents import doc_id
from spendmill.llm.pii_entities import (
    PREFILTER_PATTERN,
    NAME_POOLS,
    Entity,
    find_entities,
    iban_checks,
)
from spendmill.llm.shape_cipher import HEX_LETTERS, ShapeCipher
from spendmill.llm.workers import apply_text_udf

_RESULT_SCHEMA = "struct<text: string, entities: array<struct<start: long, end: long, kind: string>>>"
_ENTITIES_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)

# Entity kinds in which spaces, dashes and brackets are only formatting.
_NUMERIC_ENTITY_KINDS = {"card", "iban", "phone", "ssn"}
# Gendered surname suffixes in Russian, Greek and Polish.
_GENDER_ENDING = regex.compile(
    r"(?<=..)(?:[оеё]ва?|ина?|ский|ская|ος|ου|ης|ας|sk[ia])$"
)
_HEX = regex.compile(r"[0-9a-f:-]+")
_EMAIL_PART = regex.compile(r"\p{L}+|\p{N}+")
# Length of a national phone number. Any digits before it are the country code and are preserved.
_NATIONAL_DIGITS = 10
# After this many collisions, the surrogate is extended by one character.
_MAX_ATTEMPTS_PER_LENGTH = 64


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize each row, returning `doc_id`, the new `text`, its `n_entities` and `entities`.

    Replaces names, email and IP addresses, phone, card, bank account and social security numbers,
    and secrets. Names keep their gender and script; numbers keep their format and check digit
    validity. Anyone with `key` can reverse the replacement.

    All other text is unchanged, including null and empty values, and long texts are scanned in
    full. Rows are processed independently, so duplicate rows and null ids pass through. Other
    columns are ignored, and empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    replace = partial(_replace_in_texts, cipher=ShapeCipher(key))
    result = apply_text_udf(docs.sparkSession, replace, _RESULT_SCHEMA).alias("new")
    replaced = docs.select(doc_id(), F.isnotnull("text").alias("has_text"), result)
    text = F.when(F.col("has_text"), F.col("new.text")).alias("text")
    n_entities = F.size("new.entities").cast("long").alias("n_entities")
    return replaced.select("doc_id", text, n_entities, "new.entities")


def replace_in_text(text: str, cipher: ShapeCipher) -> tuple[str, list[Entity]]:
    """Return the pseudonymized text and the spans of its surrogates."""
    entities = find_entities(text)
    mapper = _SurrogateMapper(
        cipher, {_canonicalize(kind, text[start:end]) for start, end, kind in entities}
    )
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for start, end, kind in entities:
        surrogate = mapper.in_place_of(kind, text[start:end])
        parts += [text[input_pos:start], surrogate]
        output_pos += start - input_pos + len(surrogate)
        spans.append(Entity(output_pos - len(surrogate), output_pos, kind))
        input_pos = end
    return "".join([*parts, text[input_pos:]]), spans


def is_luhn_valid(number: str) -> bool:
    doubled = (int(digit) << i % 2 for i, digit in enumerate(reversed(number)))
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def _replace_in_texts(texts: pa.Array, cipher: ShapeCipher) -> pa.StructArray:
    may_contain_pii = pc.match_substring_regex(texts, PREFILTER_PATTERN)
    entities, new_texts = [[]] * len(texts), []
    for row in np.flatnonzero(may_contain_pii):
        text, entities[row] = replace_in_text(texts[row].as_py(), cipher)
        new_texts.append(text)
    replaced = pc.replace_with_mask(
        texts, may_contain_pii, pa.array(new_texts, texts.type)
    )
    columns = [replaced, pa.array(entities, _ENTITIES_ARROW_TYPE)]
    return pa.StructArray.from_arrays(columns, ["text", "entities"])


def _canonicalize(kind: str, value: str) -> str:
    """Return the entity's canonical form: lowercased and, for numeric kinds, without formatting."""
    return (
        "".join(filter(str.isalnum, value.lower()))
        if kind in _NUMERIC_ENTITY_KINDS
        else value.lower()
    )


class _SurrogateMapper:
    """Assigns unique surrogates within one document, avoiding collisions with its real values."""

    def __init__(self, cipher: ShapeCipher, real_values: set[str]):
        self._cipher = cipher
        self._taken = set(real_values)
        self._chosen: dict[tuple[str, str], str] = {}

    def in_place_of(self, kind: str, value: str) -> str:
        """Return the entity's surrogate, matching the format and case of `value`."""
        canonical = _canonicalize(kind, value)
        country_code = canonical[:-_NATIONAL_DIGITS] if kind == "phone" else ""
        surrogate = country_code + self._choose(
            kind, canonical.removeprefix(country_code)
        )
        if kind in ("given_name", "surname"):
            return surrogate.upper() if value.isupper() else surrogate.title()
        if kind in _NUMERIC_ENTITY_KINDS:
            characters = iter(surrogate)
            surrogate = "".join(
                next(characters) if old.isalnum() else old for old in value
            )
        char_pairs = zip(surrogate, value.ljust(len(surrogate)))
        return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)

    def _choose(self, kind: str, value: str) -> str:
        if (kind, value) not in self._chosen:
            candidates = (self._draw(kind, value, attempt) for attempt in count())
            surrogate = next(
                c for c in candidates if c != value and c not in self._taken
            )
            self._chosen[kind, value] = surrogate
            self._taken.add(surrogate)
        return self._chosen[kind, value]

    def _draw(self, kind: str, value: str, attempt: int) -> str:
        tweak = f"{kind}/{attempt}"
        pad_length = attempt // _MAX_ATTEMPTS_PER_LENGTH
        scramble = partial(self._cipher.scramble, tweak=tweak)
        match kind:
            case "given_name":
                return self._given_name(value, attempt)
            case "surname":
                stem = _GENDER_ENDING.sub("", value)
                return scramble(stem + stem[-1] * pad_length) + value.removeprefix(stem)
            case "email":
                prefix, dot, tld = value.rpartition(".")
                return (
                    _EMAIL_PART.sub(self._email_part, prefix)
                    + "0" * attempt
                    + dot
                    + tld
                )
            case "card":
                return _cycle_walk(
                    value, scramble, lambda card: (card[0], is_luhn_valid(card))
                )
            case "iban":
                return _cycle_walk(
                    value, lambda iban: iban[:2] + scramble(iban[2:]), iban_checks
                )
            case "ipv4":
                normalized = ".".join(str(int(octet)) for octet in value.split("."))
                permute = partial(self._address, tweak=tweak)
                return _cycle_walk(
                    normalized, permute, lambda ip: _get_address_scope(IPv4Address(ip))
                )
            case _:
                letters = HEX_LETTERS if _HEX.fullmatch(value) else ""
                return scramble(value + "0" * pad_length, letters=letters)

    def _given_name(self, name: str, attempt: int) -> str:
        """Return the next name in a keyed cyclic ordering of names of the same script and gender.

        Falls back to hyphenated names once the pool is exhausted.
        """
        pool = sorted(
            map(str.lower, NAME_POOLS[name]), key=partial(self._cipher.stream, length=8)
        )
        cycles, offset = divmod(attempt + 1, len(pool))
        parts = [pool[(pool.index(name) + offset) % len(pool)]]
        while cycles:
            cycles, index = divmod(cycles, len(pool))
            parts.append(pool[index])
        return "-".join(parts)

    def _email_part(self, part: regex.Match) -> str:
        """Replace part of an email address as a name, so it matches its owner's surrogate name."""
        return self._choose(
            "given_name" if part[0] in NAME_POOLS else "surname", part[0]
        )

    def _address(self, address: str, tweak: str) -> str:
        octets = list(map(int, address.split(".")))
        return ".".join(map(str, self._cipher.permute(octets, [256] * 4, tweak)))


def _get_address_scope(address: IPv4Address) -> tuple[bool, bool, bool]:
    return address.is_global, address.is_multicast, address.is_reserved


def _cycle_walk(
    value: str, permute: Callable[[str], str], invariant: Callable[[str], object]
) -> str:
    """Apply `permute` until `invariant` matches the input's. The mapping is still a permutation."""
    expected = invariant(value)
    while invariant(value := permute(value)) != expected:
        pass
    return value
