"""Weak labelling functions for candidate spans. Each votes 1 (PII), -1 (non-PII) or 0 (abstain)."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, coalesce, lit, split, when

Labeler = Callable[[Column], Column]

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco Hans Isabelle Jacques James Jane Javier Jean Jennifer Jessica
    John Jose Joseph Juan Julia Karen Klaus Laura Linda Louis Lucia Lukas Manuel Maria Marie Mark
    Mary Michael Michel Miguel Monika Nicolas Olivia Patricia Paul Peter Pierre Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
# Street address suffixes.
STREET_TYPES = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
)
# Words in the names of institutions, places and legal texts.
PUBLIC_WORDS = """
    Bank City Commons Company County Department Foundation Inc Institute Kingdom License Ltd
    National Public Reserved Rights River School Software States The University Version
""".split()

# Strict format patterns, for the span kinds that have one.
STRICT_PATTERNS = {
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
    "local_phone": r"^(\([2-9]\d\d\) |[2-9]\d\d[.-])[2-9]\d\d[.-]",
    "account": r"^[A-Z]{2}\d\d",
    "key": r"^(A[KS]IA[A-Z0-9]{16}$|gh[pous]_|xox[abp]-|sk[-_])",
}
# Context keywords that typically precede each kind of PII.
CUES = {
    "email": "e-?mail|contact|write to",
    "ip": "ip|host|client",
    "card": "card|visa|mastercard",
    "phone": "phone|tel|call|mobile|fax",
    "national_id": "ssn|social security|tax id",
    "local_phone": "phone|tel|call|mobile|fax",
    "birth_date": "born|birth|birthday|dob",
    "account": "account|iban|card|passport",
    "address": "lives|address|ship to|resides",
    "password": "password|passwd|pwd|secret|token|api.?key",
    "key": "key|secret|token|bearer",
    "name": "mr|mrs|ms|dr|name|named|patient|signed",
}
# Context keywords that typically precede non-PII numbers and identifiers.
IMPERSONAL_CUES = (
    "version|isbn|order|invoice|serial|commit|checksum|sha|md5|part|sku|published"
)


def _vote(is_pii: Column | bool, is_non_pii: Column | bool = False) -> Column:
    return when(lit(is_pii), 1).when(lit(is_non_pii), -1).otherwise(0)


def _matches_for_kind(span: Column, field: str, patterns: Mapping[str, str]) -> Column:
    """Return whether a field matches the pattern for the span's kind, or null if there is none."""
    checks = (
        when(span["kind"] == kind, span[field].rlike(p)) for kind, p in patterns.items()
    )
    return coalesce(*checks)


def _preceding_cue_pattern(keywords: str) -> str:
    """Build a regex for a context that ends in a keyword followed by at most two words."""
    return rf"(?i)(?<![a-z])({keywords})(\W+\w+){{0,2}}\W*$"


def checked_form(span: Column) -> Column:
    """Regex: vote PII if the span has an unambiguous format and passed validation."""
    return _vote(span["verified"])


def strict_form(span: Column) -> Column:
    """Regex: vote PII on a strict format match, non-PII on a malformed id or local phone number."""
    is_strict_match = _matches_for_kind(span, "value", STRICT_PATTERNS)
    return _vote(
        is_strict_match,
        ~is_strict_match & span["kind"].isin("national_id", "local_phone"),
    )


def personal_word(span: Column) -> Column:
    """Gazetteer: vote PII for a name with a known given name or an address with a street type."""
    gazetteer = when(span["kind"] == "name", lit(GIVEN_NAMES))
    gazetteer = gazetteer.when(span["kind"] == "address", lit(STREET_TYPES))
    return _vote(arrays_overlap(split(span["value"], " "), gazetteer))


def public_word(span: Column) -> Column:
    """Gazetteer: vote non-PII if the span names an institution, a place or a legal text."""
    return _vote(False, arrays_overlap(split(span["value"], " "), lit(PUBLIC_WORDS)))


def personal_cue(span: Column) -> Column:
    """Context: vote PII if a keyword for the span's kind appears just before it."""
    patterns = {
        kind: _preceding_cue_pattern(keywords) for kind, keywords in CUES.items()
    }
    return _vote(_matches_for_kind(span, "before", patterns))


def impersonal_cue(span: Column) -> Column:
    """Context: vote non-PII if a keyword such as "invoice" appears just before the span."""
    return _vote(False, span["before"].rlike(_preceding_cue_pattern(IMPERSONAL_CUES)))


LABELERS = (
    checked_form,
    strict_form,
    personal_word,
    public_word,
    personal_cue,
    impersonal_cue,
)
