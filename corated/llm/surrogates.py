"""Generate format-preserving surrogate values from a secret key."""

from __future__ import annotations

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

from corated.llm.entities import (
    FEMALE,
    GIVEN_NAMES,
    NAME_KINDS,
    SURNAME,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions the format is considered exhausted, and each further attempt adds one character.
FORMAT_PRESERVING_ATTEMPTS = 8

# Number of attempts that pick a real given name before falling back to synthetic names.
_NAME_LIST_ATTEMPTS = 2


class _Script(NamedTuple):
    """The letters and (male, female) endings used to generate names in one script."""

    consonants: str
    vowels: str
    given_endings: tuple[str, str]
    surname_endings: tuple[str, str]


_SCRIPTS = {
    "LATIN": _Script("bcdfghklmnprstvz", "aeiou", ("rio", "lina"), ("ton", "ton")),
    "CYRILLIC": _Script("бвгдзклмнпрст", "аеиоу", ("мир", "лина"), ("нов", "нова")),
    "GREEK": _Script("βγδθκλμνπρτφ", "αεηιοω", ("νος", "λίνα"), ("τάκης", "τάκη")),
}
_FEMALE_SURNAME_ENDINGS = ("ва", "на", "ая", "ου", "η", "ή", "α", "ά")


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return a surrogate for an entity's canonical value. Linking it to the original requires ``key``."""
    rng = _HmacRandom(key, kind, value, attempt)
    extra_length = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, attempt)
    match kind:
        case "email":
            user, _, host = value.rpartition("@")
            domain, _, tld = host.rpartition(".")
            return f"{rng.like(user + '0' * extra_length)}@{_HmacRandom(key, 'host', host).like(domain)}.{tld}"
        case "card":
            digits = value[0] + rng.like(value[2:] + "0" * extra_length)
            return digits + str(-luhn_remainder(digits + "0") % 10)
        case "iban":
            account = rng.like(value[4:] + "0" * extra_length)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "ip":
            octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
            return ".".join(
                str(rng.pick(octet_ranges[len(octet)]))
                for octet in (value + ".0" * extra_length).split(".")
            )
        case "ipv6":
            return re.sub(
                r"\w",
                lambda _: rng.pick("123456789abcdef"),
                value + ":0" * extra_length,
            )
        case "secret" if (
            set(value) <= set(string.hexdigits.lower()) and not value.isdigit()
        ):
            return "".join(
                rng.pick("0123456789abcdef") for _ in range(len(value) + extra_length)
            )
        case "phone" | "ssn":
            return rng.pick("2345678") + rng.like(value[1:] + "0" * extra_length)
    return rng.like(value + "0" * extra_length)


def match_original_format(original: str, kind: str, replacement: str) -> str:
    """Apply the separators and capitalization of ``original`` to a canonical ``replacement``."""
    if kind in NAME_KINDS:
        return replacement.upper() if original.isupper() else replacement.capitalize()
    if kind in ("secret", "ip"):
        return replacement
    if kind == "ipv6":
        return replacement.upper() if original.isupper() else replacement
    if kind == "email":
        pairs = zip(original.ljust(len(replacement)), replacement, strict=False)
        return "".join(new.upper() if old.isupper() else new for old, new in pairs)
    characters = iter(replacement)
    return "".join(
        next(characters) if old.isalnum() else old for old in original
    ) + "".join(characters)


class _HmacRandom:
    """Deterministic pseudorandom generator based on HMAC-SHA256 of a message and a counter."""

    def __init__(self, key: bytes, *message: object):
        self._mac = hmac.new(key, repr(message).encode(), hashlib.sha256)

    def pick[Choice](self, choices: Sequence[Choice]) -> Choice:
        self._mac.update(b"+")
        return choices[int.from_bytes(self._mac.digest()) % len(choices)]

    def like(self, text: str) -> str:
        """Randomize digits and letters, preserving character class, script and case. Other characters are unchanged."""
        return "".join(
            self.pick(_get_same_class_characters(character)) for character in text
        )


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _get_same_class_characters(character: str) -> Sequence[str]:
    if not character.isalnum():
        return character
    if script := _SCRIPTS.get(_get_script(character)):
        letters = (
            string.ascii_lowercase
            if character.isascii()
            else script.consonants + script.vowels
        )
        return letters.upper() if character.isupper() else letters
    if character.isascii():
        return string.digits

    def get_char_class(letter: str) -> tuple[str, str]:
        return _get_script(letter), unicodedata.category(letter)

    block_start = ord(character) // 128 * 128
    return [
        other
        for other in map(chr, range(block_start, block_start + 128))
        if get_char_class(other) == get_char_class(character)
    ]


def _generate_name(rng: _HmacRandom, kind: str, value: str, attempt: int) -> str:
    script_name = _get_script(value[0])
    if kind in GIVEN_NAMES and attempt < _NAME_LIST_ATTEMPTS:
        return rng.pick(
            [name for name in GIVEN_NAMES[kind] if _get_script(name[0]) == script_name]
        )
    script = _SCRIPTS[script_name]
    stem = "".join(
        rng.pick(script.consonants) + rng.pick(script.vowels)
        for _ in range(2 + attempt // 2)
    )
    if kind == SURNAME:
        return stem + script.surname_endings[value.endswith(_FEMALE_SURNAME_ENDINGS)]
    return stem + script.given_endings[kind == FEMALE]
