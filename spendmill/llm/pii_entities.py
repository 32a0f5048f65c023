"""Detect personally identifiable information (PII) and secrets in text."""

from collections.abc import Callable, Iterator
from ipaddress import IPv6Address
from typing import NamedTuple

import regex

# Common given names by script and gender, used to detect the start of a name and as replacements.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Caroline Catherine Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Françoise Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia
        Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary María Monika Nathalie Olivia Patricia
        Priya Sabine Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Brian Carlos Charles Daniel David Diego Edward
        François George Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus
        Luis Manuel Matthew Michael Miguel Nicolas Oliver Pablo Paul Peter Philippe Pierre Rahul
        Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Игорь Михаил Николай Павел Пётр Сергей
    """.split(),
    (
        "greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
NAME_POOLS = {name.lower(): names for names in GIVEN_NAMES.values() for name in names}

_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Madame|Monsieur|Sra?|Señora?)\.?"
_GIVEN = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_SURNAME = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_PERSON = regex.compile(
    rf"\b(?:(?:{_TITLE} )?(?:(?P<given>{_GIVEN}) ){{1,3}}(?:\p{{Lu}}\. )?|{_TITLE} )"
    rf"(?!{_TITLE} )(?P<surname>{_SURNAME})\b"
)
_CAPITALIZED = regex.compile(r"\b\p{Lu}\p{L}+\b")
_SECRET_LABEL = r"(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


class Entity(NamedTuple):
    start: int
    end: int
    kind: str


class _Detector(NamedTuple):
    """A regex detector. `hint` is an RE2 prefilter that matches every text `pattern` matches."""

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[str], bool] = bool


def iban_checks(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(IPv6Address(value)) and len(regex.findall(r"\w+", value)) > 2
    except ValueError:
        return False


# Overlapping matches are resolved by earliest start, then longest match, then detector order.
_DETECTORS = [
    _Detector(
        "secret",
        "[:=]",
        rf"""{_SECRET_LABEL}["']?[ \t]*[:=][ \t]*(?:["']|(?=[\w+/=-]*[0-9]))\K[\w+/=-]{{8,}}""",
    ),
    _Detector(
        "secret",
        "AKIA|gh[pos]_|sk[-_]|xox[bp]-",
        r"\b(?:AKIA\K[A-Z0-9]{16}\b|(?:gh[pos]_|sk[-_]|xox[bp]-)\K[A-Za-z0-9_-]{20,})",
    ),
    _Detector("email", "@", r"(?<![\w.+-])[\w.+-]++@(?:[\w-]++\.)+\p{L}{2,}"),
    _Detector(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        iban_checks,
    ),
    _Detector(
        "ipv4", "[0-9]", rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])"
    ),
    _Detector(
        "ipv6",
        ":",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
        _is_ipv6,
    ),
    _Detector(
        "card",
        "[0-9]",
        r"(?<![\w+]|[0-9]\.)(?:[0-9]{15,16}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|[0-9]{6}\1[0-9]{5}))(?!\w)",
    ),
    _Detector("ssn", "[0-9]", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    _Detector(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9](?:[ .()-]{0,2}[0-9]){7,14})(?!\w)",
    ),
]
_COMPILED_DETECTORS = [
    (detector, regex.compile(detector.pattern)) for detector in _DETECTORS
]
_DETECTOR_PREFILTERS = "|".join(dict.fromkeys(detector.hint for detector in _DETECTORS))
_PREFILTER_LINE_TAIL = regex.compile(f"(?:{_DETECTOR_PREFILTERS}).*")

# A single pass of this RE2 prefilter rules out most texts without running the Python detectors.
PREFILTER_PATTERN = rf"{_DETECTOR_PREFILTERS}|(?:{_TITLE}|{_GIVEN}) \p{{Lu}}"


def find_entities(text: str) -> list[Entity]:
    """Return the entities in text order, as non-overlapping, single-line code point ranges."""
    prefilter_spans = (match.span() for match in _PREFILTER_LINE_TAIL.finditer(text))
    line_spans = [
        (text.rfind("\n", 0, start) + 1, end) for start, end in prefilter_spans
    ]
    candidates = [
        Entity(*match.span(), detector.kind)
        for detector, pattern in _COMPILED_DETECTORS
        for start, end in line_spans
        for match in pattern.finditer(text, start, end)
        if detector.accepts(match[0])
    ]
    entities = []
    for entity in sorted(
        [*candidates, *_find_name_mentions(text)],
        key=lambda entity: (entity.start, -entity.end),
    ):
        if not entities or entity.start >= entities[-1].end:
            entities.append(entity)
    return entities


def _find_name_mentions(text: str) -> Iterator[Entity]:
    """Yield every capitalized mention of a word that the text uses in a full or titled name."""
    name_parts = {
        part.lower()
        for person in _PERSON.finditer(text)
        for part in [
            *person.captures("given"),
            *_CAPITALIZED.findall(person["surname"]),
        ]
    }
    for word in _CAPITALIZED.finditer(text) if name_parts else ():
        if (name := word[0].lower()) in name_parts:
            yield Entity(
                *word.span(), "given_name" if name in NAME_POOLS else "surname"
            )
