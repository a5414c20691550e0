"""Generate unique, format-preserving surrogate values for entities from a keyed hash."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.frames import bind_once, materialize_and_clean_shuffles
from snaptally.llm.person_names import (
    FAMILY_NAMES,
    FEMALE_FAMILY_ENDING,
    GIVEN_NAMES,
    SYLLABLE_LETTERS,
)
from snaptally.llm.pii_detection import NUMBER_KINDS, iban_remainder, luhn_sum

# Regex character classes, each with the first and last character of its replacement range.
ALPHABETS = (
    (r"\p{N}", "0", "9"),
    (r"\p{IsCyrillic}", "а", "я"),
    (r"\p{IsGreek}", "α", "ρ"),
    (r"\p{IsArabic}", "ا", "غ"),
    (r"\p{IsHebrew}", "א", "ת"),
    (r"\p{IsDevanagari}", "क", "न"),
    (r"\p{IsHiragana}", "か", "も"),
    (r"\p{IsKatakana}", "カ", "モ"),
    (r"\p{IsHangul}", "가", "걔"),
    (r"\p{IsHan}", "一", "什"),
    (r"\p{L}", "a", "z"),
)

# Number of length-preserving attempts. Later ones get longer, in case all short values are taken.
SAME_LENGTH_ATTEMPTS = 6
LISTED_NAME_ATTEMPTS = 2
MAX_ATTEMPTS = 64


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each entity (``kind``, ``value``, ``is_given``, ``gender``) a unique ``surrogate``.

    Each attempt generates a candidate for every unassigned entity from the keyed hash of its value.
    A candidate is rejected if it equals a real entity in the corpus or is already assigned. When
    several entities collide on a candidate, the one with the smallest value gets it.
    """
    reserved = entities.select("kind", F.col("value").alias("surrogate"))
    pending, assignments = entities, []
    for attempt in range(MAX_ATTEMPTS):
        seed = keyed_hash(key, F.concat_ws("\n", F.lit(str(attempt)), "kind", "value"))
        candidates = pending.withColumn("seed", seed).withColumn(
            "surrogate", _generate_candidate(attempt)
        )
        unique_candidates = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        assignments.append(
            materialize_and_clean_shuffles(
                unique_candidates.join(reserved, ["kind", "surrogate"], "left_anti")
            )
        )
        pending = materialize_and_clean_shuffles(
            pending.join(assignments[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(assignments[-1].drop("value"))
    raise RuntimeError(
        "the corpus has more entities of one kind than there are surrogates"
    )


def match_original_format(kind: Column, surrogate: Column, original: Column) -> Column:
    """Apply the original mention's separators and letter case to a surrogate."""
    characters = F.split(surrogate, "")
    is_uppercase = original == F.upper(original)
    return (
        F.when(
            kind.isin(*NUMBER_KINDS), interleave(F.split(original, "[0-9]"), characters)
        )
        .when(kind == "iban", interleave(F.split(original, "[^ ]"), characters))
        .when(kind == "secret", surrogate)
        .when(is_uppercase, F.upper(surrogate))
        .when(kind == "name", F.initcap(surrogate))
        .otherwise(
            F.array_join(F.zip_with(F.split(original, ""), characters, _match_case), "")
        )
    )


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with ``left``."""
    return F.array_join(F.zip_with(left, right, lambda a, b: F.concat_ws("", a, b)), "")


def keyed_hash(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, digest), 256)


def _generate_candidate(attempt: int) -> Column:
    kind, value = F.col("kind"), F.col("value")
    padding = F.lit("0" * max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS))

    # Preserve the first digit, which identifies a card's network or a phone's trunk prefix.
    number = F.concat(
        F.left(value, F.lit(1)), _scramble(F.concat(F.substr(value, F.lit(2)), padding))
    )
    account = _scramble(F.concat(F.substr(value, F.lit(5)), padding))
    tld = F.regexp_extract(value, r"\.[^.]+$", 0)
    email_without_tld = F.left(value, F.length(value) - F.length(tld))
    return (
        F.when(kind == "name", _generate_name(attempt))
        .when(
            kind == "ipv4", _generate_ipv4(keep_lengths=attempt < SAME_LENGTH_ATTEMPTS)
        )
        .when(kind == "card", bind_once(number, _with_check_digit))
        .when(kind.isin(*NUMBER_KINDS), number)
        .when(
            kind == "iban",
            bind_once(account, lambda bban: _build_iban(F.left(value, F.lit(2)), bban)),
        )
        .when(
            kind == "email",
            F.concat(_scramble(F.concat(padding, email_without_tld)), tld),
        )
        .otherwise(_scramble(F.concat(value, padding)))
    )


def _random_index(position: Column | int, n_choices: Column | int) -> Column:
    """Return an index below ``n_choices``, determined by the entity's seed and ``position``."""
    return F.pmod(F.xxhash64("seed", F.lit(position)), F.lit(n_choices)).cast("int")


def _random_letter(alphabet: str, position: Column | int) -> Column:
    return F.substring(F.lit(alphabet), _random_index(position, len(alphabet)) + 1, 1)


def _match_case(model: Column, letter: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(letter)).otherwise(letter)


def _scramble(text: Column) -> Column:
    """Randomize each letter and digit, preserving script and case. Hex strings remain valid hex."""

    def scramble(is_hexadecimal: Column) -> Column:
        def randomize_character(character: Column, position: Column) -> Column:
            replacement = F.when(
                is_hexadecimal & character.rlike("[A-Fa-f]"),
                _random_letter("abcdef", position),
            )
            for char_class, first, last in ALPHABETS:
                alphabet = "".join(map(chr, range(ord(first), ord(last) + 1)))
                replacement = replacement.when(
                    character.rlike(char_class), _random_letter(alphabet, position)
                )
            return _match_case(character, replacement.otherwise(character))

        return F.array_join(F.transform(F.split(text, ""), randomize_character), "")

    return bind_once(text.rlike("^[0-9A-Fa-f:-]+$"), scramble)


def _with_check_digit(number: Column) -> Column:
    payload = F.left(number, F.length(number) - 1)
    return F.concat(
        payload,
        F.pmod(-luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string"),
    )


def _build_iban(country: Column, account: Column) -> Column:
    check_digits = 98 - iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_ipv4(keep_lengths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        same_length_octet = (
            F.when(F.length(octet) == 1, 1 + _random_index(position, 9))
            .when(F.length(octet) == 2, 10 + _random_index(position, 90))
            .otherwise(100 + _random_index(position, 155))
        )
        return (
            same_length_octet if keep_lengths else _random_index(position, 256)
        ).cast("string")

    return F.array_join(F.transform(F.split("value", r"\."), randomize_octet), ".")


def _generate_name(attempt: int) -> Column:
    """Pick a listed name matching script, name type and gender. Later attempts prepend syllables."""
    value = F.col("value")
    is_given = F.col("is_given")
    script_cases = [
        F.when(value.rlike(rf"\p{{Is{name}}}"), name) for name in SYLLABLE_LETTERS
    ]
    script = F.coalesce(*script_cases, F.lit("Latin"))
    suffix_gender = F.when(
        value.rlike(f"a$|{FEMALE_FAMILY_ENDING}"), "female"
    ).otherwise("male")
    gender = F.coalesce(F.when(is_given, F.col("gender")), suffix_gender)

    n_syllables = max(0, attempt + 1 - LISTED_NAME_ATTEMPTS)
    cases = []
    for is_given_list, name_lists in ((True, GIVEN_NAMES), (False, FAMILY_NAMES)):
        for (list_script, list_gender), words in name_lists.items():
            alphabets = SYLLABLE_LETTERS[list_script] * n_syllables
            prefix_letters = [
                _random_letter(alphabet, position)
                for position, alphabet in enumerate(alphabets, 1)
            ]
            names = words.lower().split()
            is_match = (is_given == is_given_list) & (script == list_script)
            if list_gender != "any":
                is_match &= gender == list_gender
            cases.append(
                F.when(
                    is_match,
                    F.concat(
                        *prefix_letters, F.lit(names)[_random_index(0, len(names))]
                    ),
                )
            )
    return F.coalesce(*cases)
