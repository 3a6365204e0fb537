"""Generate candidate PII spans.

Base rules match e-mail addresses, IPv4 addresses, payment cards and international phone numbers.
A base match that passes validation is treated as confirmed PII. All other matches are candidates.
Patterns never retry inside a run that failed to match, so matching is linear in the text length.
"""

import ipaddress
from bisect import bisect_right
from itertools import accumulate, filterfalse
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "secret", "name", "address")


class Candidate(NamedTuple):
    """A text span from `start` (inclusive) to `end` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    is_base: bool


class _DetectionRule(NamedTuple):
    """A regex rule. `hint` is an RE2 prefilter found in every match; other texts are skipped."""

    kind: str
    hint: str
    pattern: str
    is_base: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,20}+"
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof)\. "
_DIGITS = "[0-9]{3}"
_MANY_DIGITS = "(?:[0-9][ -]?){13}"

_DETECTION_RULES = (
    _DetectionRule(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
    ),
    _DetectionRule(
        "ip", r"\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_base=True
    ),
    _DetectionRule("card", _MANY_DIGITS, "[0-9](?:[ -]?[0-9]){12,}+", is_base=True),
    _DetectionRule("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    _DetectionRule(
        "email",
        r"[\[(]at[\])]",
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,5}",
    ),
    _DetectionRule(
        "ip",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
    ),
    _DetectionRule(
        "card", _MANY_DIGITS, r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"
    ),
    _DetectionRule(
        "phone", _DIGITS, r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
    ),
    _DetectionRule("phone", "0[1-9]", r"\b0[1-9](?:[ ./-]?[0-9]){7,11}\b"),
    _DetectionRule("ssn", _DIGITS, r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    _DetectionRule(
        "secret",
        "[0-9][A-Za-z_-]|[A-Za-z_-][0-9]",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
    ),
    _DetectionRule(
        "name",
        rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}\p{{Ll}}|{_TITLE}",
        rf"\b(?:{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{1,2}}|(?<=\b{_TITLE}){_CAPITALISED_WORD})\b",
    ),
    _DetectionRule(
        "address",
        r"[0-9] \p{Lu}",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}\b",
    ),
)
_PATTERNS = {rule: regex.compile(rule.pattern) for rule in _DETECTION_RULES}
_NON_DIGIT_PATTERN = regex.compile("[^0-9]+")


def find_candidates(texts: pa.Array) -> dict[int, tuple[str, list[Candidate]]]:
    """Map each row passing a prefilter to its text and candidates, sorted by kind and position."""
    rows_by_hint = {
        hint: pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_pylist()
        for hint in {rule.hint for rule in _DETECTION_RULES}
    }
    rules_by_row: dict[int, list[_DetectionRule]] = {}
    for rule in _DETECTION_RULES:
        for row in rows_by_hint[rule.hint]:
            rules_by_row.setdefault(row, []).append(rule)
    text_by_row = {row: texts[row].as_py() for row in rules_by_row}
    return {
        row: (text, _match_rules(text, rules_by_row[row]))
        for row, text in text_by_row.items()
    }


def extract_digits(span: str) -> str:
    """Return the ASCII digits in `span`."""
    return _NON_DIGIT_PATTERN.sub("", span)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def is_ip_address(span: str) -> bool:
    """Return whether `span` is a dotted address with no octet above 255, or valid IPv6."""
    if ":" not in span:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in span.split("."))
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True


def _passes_base_check(kind: str, span: str) -> bool:
    digits = extract_digits(span)
    match kind:
        case "ip":
            return is_ip_address(span)
        case "card":
            return 16 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 8 <= len(digits) <= 15
    return True


def _match_rules(text: str, rules: list[_DetectionRule]) -> list[Candidate]:
    """Return the matches of `rules`, dropping unconfirmed ones contained in a confirmed span."""
    candidates = {
        Candidate(
            rule.kind,
            *hit.span(),
            rule.is_base and _passes_base_check(rule.kind, hit[0]),
        )
        for rule in rules
        for hit in _PATTERNS[rule].finditer(text)
    }
    confirmed = sorted((span.start, span.end) for span in candidates if span.is_base)
    starts = [start for start, _ in confirmed]
    max_ends = [0, *accumulate((end for _, end in confirmed), max)]

    def is_covered(span: Candidate) -> bool:
        return (
            not span.is_base and span.end <= max_ends[bisect_right(starts, span.start)]
        )

    return sorted(
        filterfalse(is_covered, candidates),
        key=lambda span: (KINDS.index(span.kind), span),
    )
