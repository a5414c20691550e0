"""String expressions for SQL text and names."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaptally.functions import ColumnOrName, as_column

# An escaped quote ('') is matched as two adjacent strings. Possessive quantifiers keep the regex
# engine from overflowing the stack on long literals.
_QUOTED_STRING = r"(?:'[^']*+'?+)++"
_NUMBER_TOKEN = r"(?<![A-Za-z0-9_.])[0-9][A-Za-z0-9_.]*+"
_WHITE_SPACE = r"[ \t\r\n]+"


def normalize_sql_text(sql_text: ColumnOrName) -> Column:
    """Replace string and numeric literals with ``?``, lowercase the SQL and collapse whitespace.

    Only ASCII letters are lowercased, and SQL comments are treated like any other text.
    """
    without_strings = F.regexp_replace(sql_text, _QUOTED_STRING, "?")
    without_numbers = F.regexp_replace(without_strings, _NUMBER_TOKEN, "?")
    lowercased = F.translate(without_numbers, ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, _WHITE_SPACE, " "))


def starts_with_any(text: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Check whether ``text`` starts with any of the prefixes (case-sensitive)."""
    matches = F.lit(False)
    for prefix in prefixes:
        matches |= as_column(text).startswith(prefix)
    return matches


def coalesce_text(text: ColumnOrName, default: str) -> Column:
    """Return ``text``, or ``default`` if it is null."""
    return F.coalesce(text, F.lit(default))


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Returns null if any column is null."""
    return F.concat(*[F.lit(part).cast("string") for part in parts])
