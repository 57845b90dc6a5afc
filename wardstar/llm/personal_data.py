"""Personal data (PII) detection using regex matching, validation and context-based scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from wardstar.llm.spans import Span, with_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "other_card", "ssn", "local_phone", "ipv6")

# Context keywords within this many characters of a span adjust its score by the given step.
_CONTEXT_LENGTH = 40
_CONTEXT_SCORE_STEP = 0.3

# Keywords that raise the score for a specific kind, and keywords that lower it for all kinds.
_EMAIL_WORDS = frozenset("contact correo courriel email mail mailto".split())
_IP_WORDS = frozenset("address client host ip ipv login server".split())
_CARD_WORDS = frozenset(
    "amex card carte credit debit karte mastercard tarjeta visa".split()
)
_PHONE_WORDS = frozenset(
    "call fax mobile phone tel telefon telephone teléfono téléphone".split()
)
_BANK_WORDS = frozenset("account bank compte cuenta iban konto transfer".split())
_SSN_WORDS = frozenset("security social ssn taxpayer".split())
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order sample serial sku version".split()
)


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    compact = iban.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall(r"\w+", value)) >= 3


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class Recognizer(NamedTuple):
    """A detection rule: ``pattern`` matches validated by ``confirm`` get an initial ``score``."""

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]


# The email and IP lookbehinds don't affect results. They keep matching linear on long character runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        _EMAIL_WORDS,
    ),
    Recognizer("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.6, _IP_WORDS),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 16 <= len(_extract_digits(value)) <= 19
        and passes_luhn(_extract_digits(value)),
        0.8,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
        0.7,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        passes_mod_97,
        0.9,
        _BANK_WORDS,
    ),
    # Shorter card numbers, and those adjacent to other digits such as an expiry date.
    Recognizer(
        "other_card",
        r"\b[2-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{3,5})\b",
        lambda value: passes_luhn(_extract_digits(value)),
        0.4,
        _CARD_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.4,
        _SSN_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}\b",
        lambda value: 9 <= len(_extract_digits(value)) <= 12,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_WORDS,
    ),
)

_PATTERNS = tuple(regex.compile(recognizer.pattern) for recognizer in RECOGNIZERS)
# Line prefilter: every pattern matches within a single line and requires one of these characters.
_TRIGGER = re.compile(r"[0-9@:].*")
_WORD = re.compile(r"[^\W\d_]+")


def scan_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan each full text and add scored ``personal_data`` spans and ``redacted_text``.

    Validated email addresses, IPv4 addresses, card numbers of 16 to 19 digits and international
    phone numbers are base spans and are always reported. Other ``KINDS`` must reach ``min_score``
    and must not overlap a reported span. Ambiguous kinds need a nearby context keyword to qualify.

    Null or empty text has no spans and is left unchanged. Rows are scanned independently.
    """
    return with_spans(
        docs, "personal_data", lambda text: find_personal_data(text, min_score)
    )


def find_personal_data(text: str, min_score: float = 0.5) -> Iterator[Span]:
    for trigger in _TRIGGER.finditer(text):
        offset = text.rfind("\n", 0, trigger.start()) + 1
        line = text[offset : trigger.end()]
        span_mask = bytearray(len(line))
        for recognizer, pattern in zip(RECOGNIZERS, _PATTERNS, strict=True):
            is_base = recognizer.kind in BASE_KINDS
            for match in filter(
                lambda m: recognizer.confirm(m[0]), pattern.finditer(line)
            ):
                start, end = match.span()
                score = _score_match(recognizer, text, offset + start, offset + end)
                if is_base or (score >= min_score and not any(span_mask[start:end])):
                    span_mask[start:end] = b"\x01" * (end - start)
                    yield Span(
                        offset + start, offset + end, recognizer.kind, score, is_base
                    )


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    before = text[max(start - _CONTEXT_LENGTH, 0) : start]
    after = text[end : end + _CONTEXT_LENGTH]
    context_words = set(_WORD.findall(f"{before} {after}".lower()))
    steps = bool(context_words & recognizer.context) - bool(
        context_words & _NEGATIVE_CONTEXT_WORDS
    )
    return round(min(recognizer.score + steps * _CONTEXT_SCORE_STEP, 1.0), 2)
