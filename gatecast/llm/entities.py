"""Detection of personally identifiable information (PII) and secrets in text."""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names in Latin, Cyrillic and Greek script, keyed by entity kind.
GIVEN_NAMES = {
    "female_name": """Alice Anna Barbara Camille Carmen Catherine Claudia Elizabeth Emily Emma
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María
        Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula
        Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Βασιλική Ελένη Μαρία Σοφία""".split(),
    "male_name": """Andreas Andrew Antonio Carlos Charles Daniel David François Friedrich George
        Hans Jacques James Javier John José Joseph Juan Klaus Manuel Matthew Michael Miguel
        Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей
        Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος""".split(),
}

# Honorifics, keyed by the entity kind of the given name that follows them.
TITLES = {
    "female_name": "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(),
    "male_name": "Mr Herr Monsieur Señor Sr господин κύριος".split(),
    "given_name": "Dr Prof".split(),
}

NAME_KINDS = (*TITLES, "family_name")

_NAME_KIND = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_TITLE_KIND = {title: kind for kind, titles in TITLES.items() for title in titles}
_KNOWN = "|".join(_NAME_KIND)
_TITLE = "|".join(_TITLE_KIND)
_NAME = r"(?:O')?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?"
_PERSON_PREFILTER = rf"(?:(?:{_TITLE})\.?|{_KNOWN}) [^\x00-@a-z]"
_PERSON = regex.compile(
    rf"\b(?:(?P<title>{_TITLE})\.? (?:(?:Dr|Prof)\.? )*(?:(?P<given>{_NAME}) )?"
    rf"|(?P<given>{_KNOWN}) (?:(?P<given>{_KNOWN}) )*)(?:\p{{Lu}}\. )?(?P<family>{_NAME})\b"
)
_CAPITALISED = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}})\b")


class Mention(NamedTuple):
    """An entity span in code points. All mentions of an entity share its normalized `value`."""

    start: int
    end: int
    kind: str
    value: str


@dataclass(frozen=True)
class _Detector:
    kind: str
    hint: str
    """An RE2 prefilter with no false negatives. Lets most texts skip the full regex search."""
    pattern: regex.Pattern
    value: Callable[[str], str | None]
    """Returns the normalized value of a match, or None if it fails validation."""


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _alphanumeric_chars(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _parse_card(text: str) -> str | None:
    return (
        _alphanumeric_chars(text)
        if luhn_remainder(_alphanumeric_chars(text)) == 0
        else None
    )


def _parse_iban(text: str) -> str | None:
    return (
        _alphanumeric_chars(text)
        if iban_remainder(_alphanumeric_chars(text)) == 1
        else None
    )


def _parse_ipv4(text: str) -> str | None:
    return text if all(int(octet) < 256 for octet in text.split(".")) else None


def _parse_ipv6(text: str) -> str | None:
    try:
        return ipaddress.IPv6Address(text).compressed
    except ValueError:
        return None


def _parse_secret(text: str) -> str | None:
    return text if any(char.isascii() for char in _alphanumeric_chars(text)) else None


_KEYWORD = r"(?i:password|passwd|secret|token|api[_-]?key)"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[opsu]_|sk_live_|xox[bp]-)"
_BOUNDARY_TEMPLATE = r"(?<![\w+]|\d[.,-])(?:{})(?!\w|[.,-]\d)"

# In order of precedence: each detector's matches are masked before the next detector runs.
_DETECTORS = tuple(
    _Detector(kind, prefilter, regex.compile(pattern.replace(r"\d", "[0-9]")), parser)
    for kind, prefilter, pattern, parser in (
        ("email", "@", r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}", str.lower),
        ("secret", _KEY_PREFIX, rf"{_KEY_PREFIX}\K[A-Za-z0-9-]{{16,}}", _parse_secret),
        (
            "secret",
            rf"""{_KEYWORD}["']? *[=:]""",
            rf"""{_KEYWORD}["']? *(?:= *["']?|: *(?:["']|(?=\S{{0,64}}\d)))"""
            r"""\K[^\s"',;\0]{6,}(?<![.)])""",
            _parse_secret,
        ),
        (
            "iban",
            r"[A-Z]{2}\d\d ?[A-Z0-9]{4}",
            r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
            _parse_iban,
        ),
        (
            "ipv4",
            r"\d\.\d+\.\d+\.\d",
            r"(?<!\w|\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
            _parse_ipv4,
        ),
        (
            "ipv6",
            r"[0-9a-fA-F]{4}:[0-9a-fA-F]*:",
            r"(?<![\w:])[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){2,7}(?![\w:])",
            _parse_ipv6,
        ),
        (
            "card",
            r"\d{4}[ -]?\d{4}",
            _BOUNDARY_TEMPLATE.format(
                r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"
            ),
            _parse_card,
        ),
        # A mistyped card number, or any other number in that format, can still identify its holder.
        (
            "account",
            r"\d{4}[ -]?\d{4}",
            _BOUNDARY_TEMPLATE.format(r"\d{16}|\d{4}(?:-\d{4}){3}"),
            _alphanumeric_chars,
        ),
        (
            "ssn",
            r"\d-\d\d-\d{4}",
            _BOUNDARY_TEMPLATE.format(r"\d{3}-\d\d-\d{4}"),
            _alphanumeric_chars,
        ),
        (
            "phone",
            r"\d{3}[ .-]\d{4}",
            r"(?<!\w)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
            _alphanumeric_chars,
        ),
        (
            "phone",
            r"\+\d",
            r"(?<![\w+])\+(?:\d{1,3}[ .-]|[17]|\d\d)\K\(?\d(?:\)?[ .-]?\d){6,11}(?!\d)",
            _alphanumeric_chars,
        ),
    )
)


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return sorted, non-overlapping mentions for each text. Null texts yield an empty list."""
    prefilters = [*(detector.hint for detector in _DETECTORS), _PERSON_PREFILTER]
    row_indices = np.flatnonzero(_contains(texts, "|".join(prefilters)))
    candidates = texts.take(row_indices)
    prefilter_hits = np.column_stack(
        [_contains(candidates, prefilter) for prefilter in prefilters]
    )
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    for row, text, (*detector_hits, person_hit) in zip(
        row_indices, candidates.to_pylist(), prefilter_hits, strict=True
    ):
        for detector, is_hit in zip(_DETECTORS, detector_hits, strict=True):
            if is_hit:
                text = _extract_and_mask(detector, text, mentions[row])
        mentions[row] = sorted(
            [*mentions[row], *(_find_name_mentions(text) if person_hit else ())]
        )
    return mentions


def _contains(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _extract_and_mask(detector: _Detector, text: str, mentions: list[Mention]) -> str:
    def record_and_mask(match: regex.Match) -> str:
        if (value := detector.value(match[0])) is None:
            return match[0]
        mentions.append(Mention(*match.span(), detector.kind, value))
        return "\0" * len(match[0])

    return detector.pattern.sub(record_and_mask, text)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names starting with a title or known given name, and yield all mentions of each part."""
    kind_by_name = {}
    for person in _PERSON.finditer(text):
        for given_name in person.captures("given"):
            kind_by_name.setdefault(
                given_name.lower(),
                _NAME_KIND.get(given_name) or _TITLE_KIND[person["title"]],
            )
        kind_by_name.setdefault(person["family"].lower(), "family_name")
    for word in _CAPITALISED.finditer(text):
        if (value := word[0].lower()) in kind_by_name:
            yield Mention(*word.span(), kind_by_name[value], value)
