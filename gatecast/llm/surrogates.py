"""Keyed surrogate values for PII entities that preserve kind, gender, script and format."""

import hmac
import ipaddress
import string
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import zip_longest
from random import Random

from gatecast.llm.entities import (
    GIVEN_NAMES,
    NAME_KINDS,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions, treat the format's value space as saturated and allow longer values.
_FORMAT_PRESERVING_ATTEMPTS = 8

_GROUPED_KINDS = ("iban", "card", "account", "ssn", "phone")


@dataclass(frozen=True)
class _Script:
    consonants: str
    vowels: str
    endings: dict[str, tuple[str, ...]]


# Per-script alphabets for synthetic names, with endings for female, male and family names.
_SCRIPTS = {
    "LATIN": _Script(
        "bcdfghklmnprstvz",
        "aeiou",
        {
            "female_name": ("lia", "na", "ra", "ssa"),
            "male_name": ("bert", "mund", "ro", "vin"),
            "given_name": ("len", "ris", "ley"),
            "family_name": ("berg", "man", "rez", "son", "ton"),
        },
    ),
    "CYRILLIC": _Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {
            "female_name": ("лия", "мила", "на"),
            "male_name": ("дим", "мир", "слав"),
            "given_name": ("ня", "ша"),
            "family_name": ("ков", "лев", "нин"),
            "female_family_name": ("кова", "лева", "нина"),
        },
    ),
    "GREEK": _Script(
        "βγδκλμνπρτφ",
        "αειο",
        {
            "female_name": ("νία", "ρίνη"),
            "male_name": ("λάος", "ρης"),
            "given_name": ("λής",),
            "family_name": ("δάκης", "πουλος"),
            "female_family_name": ("δάκη", "πούλου"),
        },
    ),
}

# Endings of feminine family names in Cyrillic and Greek.
_FEMALE_FAMILY_ENDINGS = ("а", "я", "η", "ου")


def generate_candidate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate for an entity, determined solely by the arguments."""
    rng = _keyed_rng(key, kind, value, attempt)
    extra_length = max(0, attempt - _FORMAT_PRESERVING_ATTEMPTS + 4) // 4
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, attempt, extra_length)
    if kind == "email":
        local_part, _, host = value.rpartition("@")
        domain, _, tld = host.rpartition(".")
        # Seed by host so that addresses sharing a domain get the same surrogate domain.
        domain = _randomize_chars(_keyed_rng(key, "domain", host), domain)
        return (
            f"{_randomize_chars(rng, local_part + '0' * extra_length)}@{domain}.{tld}"
        )
    if kind == "ipv4":
        octet_ranges = {1: (0, 9), 2: (10, 99), 3: (100, 255)}
        bounds = (
            (0, 255) if extra_length else octet_ranges[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.randint(*bound)) for bound in bounds)
    if kind == "ipv6":
        groups = ipaddress.IPv6Address(value).exploded.split(":")
        randomized = (
            rng.randrange(0x1000, 0x10000) * bool(extra_length or int(g, 16))
            for g in groups
        )
        return ipaddress.IPv6Address(
            ":".join(f"{group:x}" for group in randomized)
        ).compressed
    randomized = _randomize_chars(
        rng, value + "0" * extra_length, hexadecimal=set(value) <= set(string.hexdigits)
    )
    return _fix_check_digits(rng, kind, value, randomized)


def render(kind: str, original: str, surrogate: str) -> str:
    """Format the surrogate to match the case and separators of the `original` text."""
    if kind in NAME_KINDS:
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    if kind in _GROUPED_KINDS:
        chars = iter(surrogate)
        return "".join(
            [*(next(chars) if old.isalnum() else old for old in original), *chars]
        )
    if kind in ("email", "ipv6"):
        pairs = zip_longest(original, surrogate, fillvalue="")
        cased = "".join(new.upper() if old.isupper() else new for old, new in pairs)
        return cased.upper() if original.isupper() else cased
    return surrogate


def _keyed_rng(key: bytes, *parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))


def _fix_check_digits(rng: Random, kind: str, value: str, candidate: str) -> str:
    """Adjust `candidate` so that it passes the same checksum and format checks as `value`."""
    if kind in ("card", "account"):
        payload = value[0] + candidate[1:-1]
        return (
            f"{payload}{(luhn_remainder(value) - luhn_remainder(payload + '0')) % 10}"
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + candidate[4:]):02}{candidate[4:]}"
    if kind == "phone":
        return ("0" if value[0] == "0" else rng.choice("23456789")) + candidate[1:]
    if kind == "ssn":
        area, group, serial = (
            rng.randint(1, upper_bound) for upper_bound in (665, 99, 9999)
        )
        return f"{area:03}{group:02}{serial:04}{candidate[9:]}"
    return candidate


def _generate_name(
    rng: Random, kind: str, value: str, attempt: int, extra_length: int
) -> str:
    script_name = _detect_script(value[0])
    if script_name not in _SCRIPTS:
        return _randomize_chars(rng, value + value[-1] * extra_length)
    if kind in GIVEN_NAMES and attempt < 2:
        known_names = [
            name for name in GIVEN_NAMES[kind] if _detect_script(name[0]) == script_name
        ]
        return rng.choice(known_names).lower()
    script = _SCRIPTS[script_name]
    endings = script.endings[kind]
    if kind == "family_name" and value.endswith(_FEMALE_FAMILY_ENDINGS):
        endings = script.endings.get("female_family_name", endings)
    letters = map(rng.choice, (script.consonants, script.vowels) * (2 + extra_length))
    return "".join(letters) + rng.choice(endings)


def _randomize_chars(rng: Random, value: str, hexadecimal: bool = False) -> str:
    return "".join(rng.choice(_look_alikes(char, hexadecimal)) for char in value)


def _detect_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


@cache
def _look_alikes(char: str, hexadecimal: bool) -> str:
    """Return characters of the same script, category and case. Punctuation maps to itself."""
    if not char.isalnum():
        return char
    if hexadecimal and char.isalpha():
        return "ABCDEF" if char.isupper() else "abcdef"
    block_start = ord(char) - ord(char) % 128
    char_class = _detect_script(char), unicodedata.category(char)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        c
        for c in block_chars
        if (_detect_script(c), unicodedata.category(c)) == char_class
    )
