"""Detect credentials by pattern matching and by the names they are assigned to."""

import re
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame

from wardstar.llm.assignments import Assignment, parse_assignments
from wardstar.llm.spans import Span, with_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Confidence that a name holds a secret, keyed by a word or two concatenated words in the name.
_SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "privatekey": 1.0,
    "accesskey": 1.0,
    "signingkey": 1.0,
    "encryptionkey": 1.0,
    "token": 0.9,
    "pwd": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "authorization": 0.9,
    "pass": 0.7,
    "auth": 0.7,
    "salt": 0.6,
    "key": 0.5,
}
# Names ending in one of these words hold metadata about a secret, not the secret itself.
_METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length name path "
    "pattern policy prompt size timeout ttl type uri url".split()
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(.)\1*+|\$\w+|\$?\{.*\}|<.*>|%.*%|(?:your|my)[ _-].*|(?:os|process|env|self|config)\..*"
    r"|change[_-]?me|example|placeholder|redacted|password|none|null|true|false|todo",
    re.IGNORECASE,
)
# Entropy needed for a full score, estimated from the value's length and distinct characters.
_FULL_SCORE_ENTROPY_BITS = 32


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan each document's full text and add ``secrets`` spans and ``redacted_text``.

    The three base kinds are purely pattern-based: ``assign`` (a credential name with a value of 12
    or more characters), ``access`` (a cloud access key id) and ``hex`` (16 or more hex digits).
    A ``literal`` is a value assigned to a sensitive name, directly or through other constants,
    that scores at least ``min_score``. Spans of different kinds may overlap.

    Null and empty texts have no spans and are unchanged. Rows are scanned independently.
    """
    return with_spans(docs, "secrets", lambda text: find_secrets(text, min_score))


def find_secrets(text: str, min_score: float = 0.5) -> Iterator[Span]:
    yield from (
        Span(*match.span(), "access", 1.0, True) for match in _ACCESS_KEY.finditer(text)
    )
    yield from (Span(*match.span(), "hex", 0.5, True) for match in _HEX.finditer(text))
    if any(marker in text for marker in ("=", ":", "<", "(", "--", "#define", "ENV ")):
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield Span(*match.span(), "assign", 0.9, True)
        yield from _find_sensitive_literals(text, min_score)


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Span]:
    """Yield sensitive literals, propagating each assignment's score to its source constants."""
    assignments = parse_assignments(text)
    scores = [
        _score_name_sensitivity(assignment.name) * _score_value_plausibility(assignment)
        for assignment in assignments
    ]
    literal_scores: dict[tuple[int, int], float] = {}
    for i in reversed(range(len(assignments))):
        for source in assignments[i].sources:
            scores[source] = max(scores[source], scores[i])
        if scores[i] >= min_score:
            literal_scores |= dict.fromkeys(assignments[i].literals, scores[i])
    for (start, end), score in literal_scores.items():
        if not _PLACEHOLDER.fullmatch(text, start, end):
            yield Span(start, end, "literal", score, False)


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS or "public" in words:
        return 0.0
    bigrams = map(str.__add__, words, words[1:])
    return max(_SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *bigrams))


def _score_value_plausibility(assignment: Assignment) -> float:
    """Score a value by entropy. Unquoted values without digits are usually prose or code."""
    entropy_bits = assignment.length * log2(len(assignment.characters) or 1)
    is_likely_literal = assignment.quoted or any(
        map(str.isdigit, assignment.characters)
    )
    return min(entropy_bits / _FULL_SCORE_ENTROPY_BITS, 1.0) * (
        1.0 if is_likely_literal else 0.4
    )
