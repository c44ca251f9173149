"""Extract candidate PII spans from text. Every scan runs in linear time."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

CONTEXT_CHARS = 40
CANDIDATE_SCHEMA = (
    "struct<start long, rank int, end long, kind string, verified boolean,"
    " value string, before string>"
)

Span = tuple[int, int]
SpanFinder = Callable[[str], Iterator[Span]]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT_PATTERN = re.compile("[0-9]")


class Candidate(NamedTuple):
    """A span in code points, end exclusive. `rank` is its kind's index in `FINDERS_BY_KIND`."""

    start: int
    rank: int
    end: int
    kind: str
    verified: bool
    value: str
    before: str


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from each `@`; a left-to-right scan is quadratic in word length."""
    end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _EMAIL_LOCAL_CHARS:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def _make_regex_finder(
    pattern: str, trigger_chars: str = "", is_valid: Callable[[str], bool] = bool
) -> SpanFinder:
    """Build a finder that yields the span of each valid match, or of its capture group.

    If `trigger_chars` is set, texts containing none of those characters are skipped.
    """
    compiled = re.compile(pattern)

    def find_spans(text: str) -> Iterator[Span]:
        if not trigger_chars or any(char in text for char in trigger_chars):
            for match in compiled.finditer(text):
                if is_valid(match[compiled.groups]):
                    yield match.span(compiled.groups)

    return find_spans


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(value)) <= 15


# Span kinds that can be verified by format and check digits alone.
VERIFIED_FINDERS: dict[str, SpanFinder] = {
    "email": _find_emails,
    "ip": _make_regex_finder(
        r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}", string.digits, _is_ip
    ),
    "card": _make_regex_finder(r"[0-9](?:[ -]?[0-9])+", string.digits, _is_card),
    "phone": _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
}

# Patterns that are PII only in some contexts, ordered from most to least specific.
UNVERIFIED_FINDERS: dict[str, SpanFinder] = {
    "national_id": _make_regex_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", string.digits),
    "local_phone": _make_regex_finder(
        r"(?<!\w)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b", string.digits
    ),
    "birth_date": _make_regex_finder(
        r"\b[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}\b", string.digits
    ),
    "account": _make_regex_finder(
        r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9]{8,19})\b", string.digits
    ),
    "address": _make_regex_finder(
        r"\b[0-9]{1,5}(?: [A-Z][a-z]+){2,4}\b", string.digits
    ),
    "password": _make_regex_finder(r"[=:] ?[\"']?([^\s\"'<>,;]{6,})", "=:"),
    "key": _make_regex_finder(
        r"[A-Za-z0-9_-]{20,}", string.digits + "_K", lambda value: not value.istitle()
    ),
    "name": _make_regex_finder(r"[A-Z](?<!\w.)[a-z]+(?: [A-Z][a-z]+){1,2}\b"),
}

FINDERS_BY_KIND = VERIFIED_FINDERS | UNVERIFIED_FINDERS


def propose(text: str) -> list[Candidate]:
    """Return all verified spans, plus unverified spans that overlap no higher-priority span."""
    candidates = []
    covered_mask = bytearray(len(text))
    for rank, (kind, finder) in enumerate(FINDERS_BY_KIND.items()):
        for start, end in finder(text):
            if kind in VERIFIED_FINDERS or covered_mask.find(1, start, end) < 0:
                covered_mask[start:end] = b"\1" * (end - start)
                value = text[start:end]
                left_context = text[max(start - CONTEXT_CHARS, 0) : start]
                candidates.append(
                    Candidate(
                        start,
                        rank,
                        end,
                        kind,
                        kind in VERIFIED_FINDERS,
                        value,
                        left_context,
                    )
                )
    return sorted(candidates)
