"""PII candidate span generation and feature extraction.

Generators favour recall, and their matches may overlap. The patterns run in linear time and use possessive
groups, which Java matches without recursion, so long runs of letters or digits cannot stall a task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    conv,
    flatten,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.arrays import let, prefix_scan

# Context keywords for each kind of PII. The key order defines the order of `PII_KINDS`.
PII_KEYWORDS = {
    "email": "e?-?mail|contact|write|courriel|correo",
    "ip": "ip|ipv6|host|client|address|login",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|compte|konto|cuenta",
    "secret": "key|apikey|token|secret|password|passwd|bearer|auth",
}
PII_KINDS = tuple(PII_KEYWORDS)

# Context keywords that indicate a number or code is not PII.
_NON_PII_KEYWORDS = "order|invoice|isbn|version|commit|checksum|sha256|serial|part|ref|tracking|total|price|date|page"
# API key prefixes of widely used services.
_API_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k[-_]"
_CONTEXT_CHARS = 32

FEATURES = (
    "generator",
    "length",
    "digits",
    "letters",
    "capitals",
    "separators",
    "well_formed",
    "hexadecimal",
    "dated",
    "cued",
    "publicly_cued",
    "assigned",
    "attached",
    "measured",
)


def passes_luhn(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and passes the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    total = aggregate(
        transform(split(reverse(digits), ""), luhn_term),
        lit(0),
        lambda acc, term: acc + term,
    )
    return when(length(digits).between(14, 19), total % 10 == 0).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """Check that the value passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(f"^(?:{pattern})$")


class CandidateGenerator(NamedTuple):
    """A rule that extracts the leftmost, non-overlapping matches of `pattern`, using `hint` as a cheap prefilter.

    If `decisive` is set, a well-formed match is treated as PII regardless of the model's prediction.
    """

    kind: str
    hint: str
    pattern: str
    well_formed: Callable[[Column], Column]
    decisive: bool = False


_OCTET_PATTERN = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SPELLED_AT = r"[\[(](?:at|AT)[\])]"
_SPELLED_DOT = r"[\[(](?:dot|DOT)[\])]"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        decisive=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _regex_validator(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        decisive=True,
    ),
    # Skip shorter digit runs: they can neither pass validation nor mask the start of a longer match.
    CandidateGenerator(
        "card", "[0-9]", "[0-9](?:[ -]?[0-9]){13,}+", passes_luhn, decisive=True
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        decisive=True,
    ),
    CandidateGenerator(
        "email",
        _SPELLED_AT,
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?{_SPELLED_AT} ?[A-Za-z0-9-]++(?:(?:\.| ?{_SPELLED_DOT} ?)[A-Za-z0-9-]++)++",
        _regex_validator(".*[A-Za-z]{2}"),
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _regex_validator("(?:[^:]+:){7}[^:]+|.*::.*"),
    ),
    CandidateGenerator(
        "card",
        "[0-9]{4}",
        r"(?<![0-9])(?:[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{14,19})(?![0-9])",
        passes_luhn,
    ),
    CandidateGenerator(
        "phone",
        "[0-9]{2}",
        r"[(0-9](?<![\w+].)(?:[ ()./-]{0,2}[0-9]){6,14}+(?![0-9])",
        _regex_validator(
            r"\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
        ),
    ),
    CandidateGenerator(
        "national_id",
        "[0-9]{4}",
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        _regex_validator("(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    ),
    CandidateGenerator(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_mod_97,
    ),
    CandidateGenerator(
        "secret",
        "[0-9][A-Za-z]|[A-Za-z_][0-9]|A[KS]IA",
        r"(?<![\w+/-])(?=[\w+/-]{16})(?:A[KS]IA|(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z]))[\w+/-]++",
        _regex_validator(f"(?:{_API_KEY_PREFIXES}).*"),
    ),
)
# A text must match this pattern for any generator to match.
_PREFILTER_PATTERN = r"[0-9@:(\[]|A[KS]IA"


def generate_candidates(text: Column) -> Column:
    """Return all candidates in a text, with `kind`, `start` and `end` code point offsets, `certain` and `FEATURES`."""
    candidates = (
        when(text.rlike(generator.hint), _extract_candidates(text, generator))
        for generator in GENERATORS
    )
    return when(
        text.rlike(_PREFILTER_PATTERN), flatten(array_compact(array(*candidates)))
    ).otherwise(array())


def _extract_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Extract one generator's candidates from a text.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """

    def build_candidates(matches: Column, gaps: Column) -> Column:
        strides = transform(
            matches, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            prefix_scan(strides, lambda acc, x: acc + x),
            lambda end, index: _build_candidate(
                generator, gaps[index], matches[index], gaps[index + 1], end
            ),
        )

    def locate_matches(matches: Column) -> Column:
        candidates = let(
            split(text, generator.pattern), lambda gaps: build_candidates(matches, gaps)
        )
        return when(size(matches) > 0, candidates)

    return let(regexp_extract_all(text, lit(generator.pattern), 0), locate_matches)


def _build_candidate(
    generator: CandidateGenerator,
    before: Column,
    value: Column,
    after: Column,
    end: Column,
) -> Column:
    before, after = right(before, lit(_CONTEXT_CHARS)), left(after, lit(_CONTEXT_CHARS))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(value, f"[^{char_class}]+", ""))

    def preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    features = {
        "generator": lit(GENERATORS.index(generator)),
        "length": length(value),
        "digits": count_chars("0-9"),
        "letters": count_chars("A-Za-z"),
        "capitals": count_chars("A-Z"),
        "separators": count_chars(" ./:_-"),
        "well_formed": generator.well_formed(value),
        "hexadecimal": value.rlike("^[0-9a-f-]++$"),
        "dated": value.rlike("^(?:19|20)[0-9]{2}[ ./-]|[ ./-](?:19|20)[0-9]{2}$"),
        "cued": preceded_by(PII_KEYWORDS[generator.kind]),
        "publicly_cued": preceded_by(_NON_PII_KEYWORDS),
        "assigned": before.rlike(r"[=:] ?[\"']?\z"),
        "attached": before.rlike(r"[\w./$€£]\z") | after.rlike(r"^[.,/]?\w"),
        "measured": after.rlike(r"^ ?(?:[%€$]|(?:km|kg|USD|EUR|bytes|people)\b)"),
    }
    return struct(
        lit(generator.kind).alias("kind"),
        (end - length(value)).alias("start"),
        end.alias("end"),
        (generator.well_formed(value) if generator.decisive else lit(False)).alias(
            "certain"
        ),
        *(features[name].cast("int").alias(name) for name in FEATURES),
    )
