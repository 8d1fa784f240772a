"""Detect personally identifiable information (PII) and credentials in a text."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

FEMALE, MALE, GIVEN, SURNAME = NAME_KINDS = (
    "female_name",
    "male_name",
    "given_name",
    "surname",
)

# Common given names in Latin, Cyrillic and Greek script that are not also everyday words.
GIVEN_NAMES = {
    FEMALE: """
        alice anna barbara camille carmen catherine charlotte claudia elena elizabeth emily emma fatima helga isabel
        jane jennifer jessica julia karen laura linda lucía margaret maria marie mary maría monika nathalie olivia
        patricia priya sabine sarah sofia sophie susan ursula
        анна екатерина елена ирина мария наталья ольга светлана татьяна
        αικατερίνη βασιλική γεωργία ελένη μαρία σοφία
        """.split(),
    MALE: """
        ahmed andreas andrew antonio carlos charles daniel david françois george hans jacques james javier john josé
        joseph juan jürgen klaus luis manuel matthew michael miguel mohammed paul peter philippe pierre rahul richard
        robert stefan thomas william wolfgang
        александр алексей андрей владимир дмитрий иван михаил николай сергей
        γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος χρήστος
        """.split(),
}

# Honorifics, mapped to the kind of given name that follows them.
TITLES = {
    **dict.fromkeys(
        ["Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Госпожа", "Κυρία"],
        FEMALE,
    ),
    **dict.fromkeys(["Herr", "Monsieur", "Mr", "Señor", "Господин", "Κύριος"], MALE),
    **dict.fromkeys(["Dr", "Prof"], GIVEN),
}

# Name particles that may precede a surname.
PARTICLES = ["da", "de", "del", "den", "der", "di", "du", "la", "van", "von", "zu"]

# Maximum number of name parts after the recognized ones, such as a middle name and a surname.
_MAX_SURNAMES = 2

_GENDER_BY_NAME = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_CAPITAL = "[A-ZÀ-ÖØ-ÞĀ-žΆΈ-ΊΌΎ-ΡΣ-ΫЀ-Я]"
_SMALL = "[a-zß-öø-ÿĀ-žά-ώа-џ]"
_NAME_PATTERN = rf"{_CAPITAL}(?<!\w.)(?:'{_CAPITAL})?{_SMALL}{{1,30}}(?:-?{_CAPITAL}{_SMALL}{{1,30}})?\b"
_TITLE_DOT_PATTERN = r"(?:(?<=Mr|Ms|Dr)\.|(?<=Mrs)\.|(?<=Prof)\.)?"
_INITIALS_AND_PARTICLES_PATTERN = (
    rf"(?:{_CAPITAL}\. ?){{0,3}}(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
)
_CAPITALISED_RUN_PATTERN = re.compile(
    rf"{_NAME_PATTERN}(?:{_TITLE_DOT_PATTERN} {_INITIALS_AND_PARTICLES_PATTERN}{_NAME_PATTERN})+"
)


class Mention(NamedTuple):
    """An entity mention spanning characters ``start`` to ``end``, with its normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(account: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _compress_ipv6(text: str) -> str:
    """Return the compressed form of an IPv6 address, or an empty string if it is invalid."""
    try:
        return ipaddress.IPv6Address(text).compressed
    except ValueError:
        return ""


def _is_valid_iban(account: str) -> bool:
    return iban_remainder(account) == 1


class _Detector(NamedTuple):
    """A regex detector. The matched capture group is the entity; context such as a country code is excluded."""

    kind: str
    pattern: str
    canonical: Callable[[str], str] = _strip_non_alphanumeric
    is_valid: Callable[[str], bool] = bool


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IBAN_PATTERN = r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b"
_DETECTORS = (
    _Detector(
        "email",
        r"(?<![\w.+-])([\w.+-]{1,128}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        str.lower,
    ),
    _Detector(
        "secret",
        r"(?a)\b(?:A[KS]IA([A-Z\d]{16})|gh[pousr]_(\w{20,255})|sk-([\w-]{20,255}))\b",
        str,
    ),
    _Detector(
        "secret",
        r"""(?i)(?:passw(?:or)?d|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{0,64}\d))"""
        r"""([^\s"']{6,4096})""",
        str,
    ),
    _Detector("iban", _IBAN_PATTERN, is_valid=_is_valid_iban),
    # A trailing currency code looks like the IBAN's last group, so also try a match ending at the last digit.
    _Detector("iban", rf"{_IBAN_PATTERN}(?<=\d)", is_valid=_is_valid_iban),
    _Detector(
        "card",
        r"(?a)(?<!\d)(\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))(?!\d)",
        # A 16-digit number is sensitive even if a typo makes it fail the Luhn check.
        is_valid=lambda digits: len(digits) == 16 or luhn_remainder(digits) == 0,
    ),
    _Detector("ssn", r"(?a)(?<![\d-])(\d{3}-\d\d-\d{4})(?![\d-])"),
    _Detector(
        "ip",
        rf"(?a)(?<!\d)(?<!\d\.)({_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})(?!\.?\d)",
        str,
    ),
    _Detector(
        "ipv6",
        r"(?ai)(?<![\w:])((?:[\da-f]{1,4}::?){2,7}[\da-f]{1,4})(?!:?\w)",
        _compress_ipv6,
    ),
    _Detector(
        "phone",
        r"(?a)(?<!\d)(?:\+1[ .-]?)?((?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\d)"
        r"|\+(?:\d{1,3}[ .-]|[17]|\d\d)((?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11})(?!\d)",
    ),
)

# No detector can match without one of these characters, and most texts have none.
_IDENTIFIER_PREFILTER_PATTERN = re.compile(r"[0-9@=:_-]")


def find_mentions(text: str) -> list[Mention]:
    """Return the mentions in text order. Overlaps are resolved by earliest start, then by longest match."""
    mentions, last_end = [], 0
    for mention in sorted(
        [*_find_identifiers(text), *_find_person_names(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if mention.start >= last_end:
            mentions.append(mention)
            last_end = mention.end
    return mentions


def _find_identifiers(text: str) -> Iterator[Mention]:
    if not (
        _IDENTIFIER_PREFILTER_PATTERN.search(text) or "AKIA" in text or "ASIA" in text
    ):
        return
    for detector in _DETECTORS:
        for match in re.finditer(detector.pattern, text):
            if detector.is_valid(value := detector.canonical(match[match.lastindex])):
                yield Mention(*match.span(match.lastindex), detector.kind, value)


def _find_person_names(text: str) -> Iterator[Mention]:
    """Detect names that start with a title or known given name, then yield every occurrence of their parts."""
    kind_by_name = {}
    for run in _CAPITALISED_RUN_PATTERN.findall(text):
        for word, kind in _classify_name_parts(re.findall(_NAME_PATTERN, run)):
            kind_by_name.setdefault(word.lower(), kind)
    if kind_by_name:
        for match in re.finditer(rf"\b{_CAPITAL}\w*(?:['-]{_CAPITAL}\w+)*", text):
            if (value := match[0].lower()) in kind_by_name:
                yield Mention(*match.span(), kind_by_name[value], value)


def _classify_name_parts(words: list[str]) -> Iterator[tuple[str, str]]:
    title_kind, surnames_left = None, 0
    for word, next_word in zip(words, [*words[1:], None], strict=True):
        if word in TITLES:
            title_kind = TITLES[word]
            surnames_left = _MAX_SURNAMES
        elif next_word and (
            kind := _GENDER_BY_NAME.get(word.lower().partition("-")[0], title_kind)
        ):
            yield word, kind
            title_kind, surnames_left = None, _MAX_SURNAMES
        elif surnames_left:
            yield word, SURNAME
            surnames_left -= 1
