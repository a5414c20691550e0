"""Regex patterns for detecting PII and secrets. Quantifiers are bounded or never backtrack."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.person_names import GIVEN_NAMES, TITLES


class EntityFormat(NamedTuple):
    """Regexes for an entity: a preserved, non-identifying prefix (``lead``) and its ``value``."""

    kind: str
    lead: str
    value: str


def _regex_alternation(word_lists: Iterable[str]) -> str:
    return f"(?:{'|'.join(word for words in word_lists for word in words.split())})"


ALPHANUMERIC = r"\p{L}\p{M}\p{N}"
START = f"(?<![{ALPHANUMERIC}])"
END = f"(?![{ALPHANUMERIC}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = "[0-9A-Fa-f]{1,4}"
HEX_BYTE = "[0-9A-Fa-f]{2}"
SECRET_LABEL = (
    "(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key)"
)

# If two formats match at the same position, the one listed first takes precedence.
ENTITY_FORMATS = (
    EntityFormat(
        "email",
        "",
        rf"[{ALPHANUMERIC}][{ALPHANUMERIC}._%+-]{{0,254}}+@"
        rf"(?:[{ALPHANUMERIC}-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}",
    ),
    EntityFormat(
        "secret",
        rf"""{SECRET_LABEL}["']? {{0,4}}(?:=|:(?= ?(?:["']|\S{{0,64}}\d))) {{0,4}}["']?"""
        r"|Bearer (?=\S{0,64}\d)",
        r"""[^\s"',;]{6,}(?<![.!?])""",
    ),
    EntityFormat(
        "secret", "AKIA|ASIA|AIza|gh[oprsu]_|sk_live_|sk-|xox[abp]-", r"[\w-]{16,}+"
    ),
    EntityFormat("secret", "eyJ", r"(?:[\w-]{8,4096}+\.){2}[\w-]{8,}+"),
    EntityFormat(
        "secret", "BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----", r"[A-Za-z0-9+/=\s]{40,}+"
    ),
    EntityFormat("ipv4", "", rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.\d)"),
    EntityFormat(
        "ipv6",
        "",
        f"(?:{HEXTET}:){{7}}{HEXTET}|(?:{HEXTET}:){{2,6}}(?::{HEXTET}){{1,5}}",
    ),
    EntityFormat("mac", "", f"{HEX_BYTE}(?:(?::{HEX_BYTE}){{5}}|(?:-{HEX_BYTE}){{5}})"),
    EntityFormat(
        "iban",
        "",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}+"
        r"| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){2,6}(?: \d[A-Z\d]{0,2})?(?![.,-]\d))",
    ),
    EntityFormat(
        "card", "", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    ),
    EntityFormat("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    EntityFormat(
        "phone",
        r"(?:\+1[ .-]?)?",
        r"\(\d{3}\)[ -]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    ),
    EntityFormat(
        "phone", r"\+(?:[17]|\d\d)[ .-]?", r"\(?\d(?:[ .()-]{0,2}\d){6,11}(?![.-]\d)"
    ),
)
NUMBER_KINDS = ("card", "phone", "ssn")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac", "name")

NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?=\p{Lu})){1,40}+"
TITLE = rf"{_regex_alternation(TITLES.values())}\.? "
PERSON = (
    rf"(?:(?:{TITLE}){{1,3}}+|(?={_regex_alternation(GIVEN_NAMES.values())} \p{{Lu}}))"
    rf"{NAME_WORD}(?: (?:\p{{Lu}}\. )?{NAME_WORD}){{0,2}}"
)

_ANY_ENTITY_FORMAT = "|".join(
    f"(?:{fmt.lead})(?:{fmt.value})" for fmt in ENTITY_FORMATS
)
ENTITY_PATTERN = f"{START}(?:{_ANY_ENTITY_FORMAT}){END}"
ENTITY_OR_WORD_PATTERN = f"{START}(?:{_ANY_ENTITY_FORMAT}|{NAME_WORD}){END}"
PERSON_PATTERN = rf"(?![a-z ]){START}(?=\p{{L}}++\.? \p{{Lu}}){PERSON}{END}"

# Every format has one of these characters before its first space, unless spaces precede "=" or ":".
# The uppercase letters cover prefixes such as "AKIA", "Bearer", "BEGIN" and "eyJ".
ENTITY_TRIGGER_CHARS = "0123456789@=:_ABJ-"
LOWERCASE_TITLE_INITIALS = "".join(
    sorted(
        {
            title[0]
            for titles in TITLES.values()
            for title in titles.split()
            if title.islower()
        }
    )
)


def has_entity(text: Column) -> Column:
    """Return whether ``ENTITY_PATTERN`` matches, checking only words with a trigger character."""
    return _contains_match(
        text, ENTITY_PATTERN, barren=f" (?! )[^{ENTITY_TRIGGER_CHARS}]*(?= [^ =:])"
    )


def has_person(text: Column) -> Column:
    """Return whether ``PERSON_PATTERN`` matches, checking only where a name could start."""
    return _contains_match(
        text, PERSON_PATTERN, barren=rf"[^\p{{Lu}}{LOWERCASE_TITLE_INITIALS}]++"
    )


def _contains_match(text: Column, pattern: str, barren: str) -> Column:
    """Return whether ``pattern`` matches, skipping ``barren`` spans, where no match can start."""
    return text.rlike(rf"\A(?:{barren}|(?!{pattern})(?s:.))*+(?s:.)")


def parse_mention(mention: Column) -> Column:
    """Return a match's ``kind`` and ``lead``, or null for a plain word or invalid check digits.

    Space-separated IBANs are not validated, since a trailing number may match as the last group.
    """
    cases = []
    for fmt in ENTITY_FORMATS:
        pattern = f"^({fmt.lead})(?:{fmt.value})$"
        is_match = mention.rlike(pattern)
        if fmt.kind == "card":
            is_match &= luhn_sum(extract_digits(mention)) % 10 == 0
        if fmt.kind == "iban":
            is_match &= mention.contains(" ") | (iban_remainder(mention) == 1)
        prefix = F.regexp_extract(mention, pattern, 1)
        cases.append(
            F.when(
                is_match, F.struct(F.lit(fmt.kind).alias("kind"), prefix.alias("lead"))
            )
        )
    return F.coalesce(*cases)


def canonicalize(kind: Column, raw_value: Column) -> Column:
    """Normalize an entity value so that all its formatting variants compare equal."""
    return (
        F.when(kind.isin(*NUMBER_KINDS), extract_digits(raw_value))
        .when(kind == "iban", F.replace(raw_value, F.lit(" ")))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(raw_value))
        .otherwise(raw_value)
    )


def extract_name_words(texts: DataFrame) -> DataFrame:
    """Extract person name words from texts (``key``, ``text``), with ``is_given`` and ``gender``.

    A name follows a title or starts with a known given name. Gender comes from the word itself if
    it is a known given name, then from the person's title or first name, and is otherwise null.
    """
    person, word = F.col("person"), F.col("word")
    words = F.regexp_extract_all(
        F.regexp_replace(person, f"^(?:{TITLE})+", ""), F.lit(NAME_WORD), 0
    )
    genders = ("female", "male")
    given_patterns = {
        g: _regex_alternation(
            names for (_, gender), names in GIVEN_NAMES.items() if gender == g
        )
        for g in genders
    }
    word_gender = F.coalesce(
        *[F.when(word.rlike(f"(?iu)^{given_patterns[g]}$"), g) for g in genders]
    )
    inferred_genders = [
        F.when(
            person.rlike(
                f"^(?:{_regex_alternation([TITLES[g]])}|{given_patterns[g]})[. ]"
            ),
            g,
        )
        for g in genders
    ]
    person_mentions = F.explode(F.regexp_extract_all("text", F.lit(PERSON_PATTERN), 0))
    return (
        texts.select("key", person_mentions.alias("person"))
        .select(
            "*",
            F.size(words).alias("words"),
            F.posexplode(words).alias("place", "word"),
        )
        .select(
            "key",
            F.lower(word).alias("value"),
            (word_gender.isNotNull() | (F.col("place") < F.col("words") - 1)).alias(
                "is_given"
            ),
            F.coalesce(word_gender, *inferred_genders).alias("gender"),
        )
    )


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. A valid card number gives a multiple of 10."""

    def luhn_term(digit: Column, position: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value)


def iban_remainder(account: Column) -> Column:
    """Compute the ISO 7064 mod-97 remainder of an account without spaces. A valid IBAN gives 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
