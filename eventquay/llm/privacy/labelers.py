"""Noisy labelling functions that vote on a candidate span: 1 (PII), -1 (not PII) or 0 (abstain)."""

import zlib
from collections.abc import Callable
from typing import NamedTuple

import regex

from eventquay.llm.privacy import gazetteers
from eventquay.llm.privacy.candidates import (
    KINDS,
    Candidate,
    extract_digits,
    is_ip_address,
    passes_luhn,
)

# Number of hash buckets for a span's shape, and for the shape of the preceding character.
NUM_SHAPE_BUCKETS = 16

_CONTEXT_CHARS = 32
_WORD_PATTERN = regex.compile(r"\p{L}+")
_CHAR_RUN_PATTERN = regex.compile(r"(\p{Lu}+)|(\p{Ll}+)|(\d+)")
_GLUED_BEFORE = regex.compile(r"(\w|\d[.,-])\Z")
_GLUED_AFTER = regex.compile(r"\w|[.,-]\d")

# Common formats for each kind of PII.
_COMMON_FORMAT_PATTERNS = {
    kind: regex.compile(pattern)
    for kind, pattern in {
        "email": r".{3,254}(\.|dot[\])] ?)[A-Za-z]{2,}",
        "ip": r"((25[0-5]|2[0-4]\d|1?\d?\d)(\.|$)){4}|[0-9A-Fa-f]{4}:.{6,}",
        "card": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3\d{3}([ -]?)\d{6}\2\d{5}",
        "phone": r"\+.{8,22}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}",
        "ssn": r"\d{3}-\d\d-\d{4}",
    }.items()
}


class Mention(NamedTuple):
    """A candidate's text and its surrounding context."""

    kind: str
    before: str
    span: str
    after: str


class Labeler(NamedTuple):
    """A labelling function and its prior accuracy."""

    vote: Callable[[Mention], int]
    presumed_accuracy: float


def usual_form(mention: Mention) -> int:
    pattern = _COMMON_FORMAT_PATTERNS.get(mention.kind)
    if pattern and pattern.fullmatch(mention.span):
        return 1
    return -1 if mention.kind in ("ip", "card") else 0


def valid_number(mention: Mention) -> int:
    digits = extract_digits(mention.span)
    match mention.kind:
        case "ip":
            is_valid = is_ip_address(mention.span)
        case "card":
            is_valid = len(digits) <= 19 and passes_luhn(digits)
        case "phone" if mention.span.startswith("+"):
            is_valid = 8 <= len(digits) <= 15
        case "ssn":
            area, group, serial = map(int, mention.span.split("-"))
            is_valid = 0 < area < 900 and area != 666 and group > 0 and serial > 0
        case _:
            return 0
    return 1 if is_valid else -1


def listed(mention: Mention) -> int:
    words = _extract_words(mention.span)
    match mention.kind:
        case "email":
            return int(not gazetteers.DOMAIN_ENDINGS.isdisjoint(words[-1:]))
        case "card":
            return int(mention.span.startswith(gazetteers.CARD_PREFIXES))
        case "phone":
            return int(mention.span.startswith(gazetteers.CALLING_CODES))
        case "secret":
            return int(mention.span.startswith(gazetteers.KEY_PREFIXES))
        case "name":
            lacks_given_name = len(words) > 1 and gazetteers.GIVEN_NAMES.isdisjoint(
                words[:-1]
            )
            return (words[-1] in gazetteers.SURNAMES) - lacks_given_name
        case "address":
            return -1 if gazetteers.STREET_TYPES.isdisjoint(words[1:]) else 1
    return 0


def impersonal(mention: Mention) -> int:
    has_impersonal_word = not gazetteers.IMPERSONAL_WORDS.isdisjoint(
        _extract_words(mention.span)
    )
    return -(mention.kind in ("email", "name") and has_impersonal_word)


def announced(mention: Mention) -> int:
    if not gazetteers.CUES[mention.kind].isdisjoint(_extract_words(mention.before)):
        return 1
    # Random-looking strings are common and rarely secrets, so vote against unknown prefixes.
    return -(
        mention.kind == "secret"
        and not mention.span.startswith(gazetteers.KEY_PREFIXES)
    )


def announced_as_other(mention: Mention) -> int:
    return -(
        not gazetteers.NEGATIVE_CUES.isdisjoint(_extract_words(mention.before)[-2:])
    )


def glued(mention: Mention) -> int:
    return -bool(
        _GLUED_BEFORE.search(mention.before) or _GLUED_AFTER.match(mention.after)
    )


LABELERS = (
    # Pattern-based.
    Labeler(usual_form, 0.92),
    Labeler(valid_number, 0.8),
    # Gazetteer-based.
    Labeler(listed, 0.85),
    Labeler(impersonal, 0.9),
    # Context-based.
    Labeler(announced, 0.9),
    Labeler(announced_as_other, 0.95),
    Labeler(glued, 0.95),
)


def profile(text: str, candidate: Candidate) -> tuple[int, ...]:
    """Return a candidate's feature profile: kind, shape, preceding character's shape and votes.

    Every feature has low cardinality, so the number of distinct profiles is bounded regardless of
    corpus size.
    """
    kind, start, end, _ = candidate
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    mention = Mention(kind, before, text[start:end], text[end : end + 2])
    votes = (labeler.vote(mention) for labeler in LABELERS)
    return (
        KINDS.index(kind),
        _hash_shape(mention.span),
        _hash_shape(before.rstrip()[-1:]),
        *votes,
    )


def _hash_shape(text: str) -> int:
    """Hash `text` after collapsing each run of uppercase, lowercase or digits to one symbol."""
    return (
        zlib.crc32(
            _CHAR_RUN_PATTERN.sub(lambda run: "Aa0"[run.lastindex - 1], text).encode()
        )
        % NUM_SHAPE_BUCKETS
    )


def _extract_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())
