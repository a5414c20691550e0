"""Replacing personal data and secrets by surrogates, with built-in functions only.

Masks such as ``[EMAIL]`` teach a model to write masks, and make anything that was missed stand
out. Surrogates keep a text natural, and keep apart the people and accounts that it keeps apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.llm.frames import document_key, materialize_and_clean_shuffles
from snaptally.llm.pii_detection import (
    ENTITY_OR_WORD_PATTERN,
    ENTITY_PATTERN,
    canonicalize,
    has_person,
    has_entity,
    extract_name_words,
    parse_mention,
)
from snaptally.llm.surrogates import (
    assign_surrogates,
    interleave,
    match_original_format,
)


def pseudonymize(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace names, network and e-mail addresses, personal and account numbers, and secrets.

    An entity gets the same surrogate throughout the corpus, however it is spaced or capitalised,
    and no surrogate equals another or any entity found. Once a text has introduced a name, its
    words are also replaced where they stand alone. Surrogates keep format and script, names their
    gender, and card and account numbers valid check digits.

    Runs with the same secret ``key`` agree on an entity unless it collides with one that only one
    of them has. The key appears in query plans, so keep those private. Without a key, one is
    derived from all entities found: reruns agree, and computing it takes the raw corpus.

    Every row comes back with its new ``text``, ``n_replaced`` and the ``replaced_kinds`` in reading
    order, which replace columns of those names; other columns pass through. Null and empty texts,
    and texts without entities, stay as they are. Texts may be of any length, ids may be null or
    repeated, repeated rows get the same result, and an empty table gives an empty table.

    Only the texts in which something matches are ever shuffled or written down.
    """
    flagged = materialize_and_clean_shuffles(_filter_documents_with_pii(documents))
    texts = flagged.select("key", "row.text", "has_people")
    names = materialize_and_clean_shuffles(
        extract_name_words(texts.filter("has_people")).distinct()
    )
    mentions = materialize_and_clean_shuffles(
        _extract_mentions(texts, names).distinct()
    )
    found = mentions.dropna(subset="kind")

    roles = names.groupBy(F.lit("name").alias("kind"), "value").agg(
        F.max("is_given").alias("is_given"), F.min("gender").alias("gender")
    )
    entities = materialize_and_clean_shuffles(
        found.select("kind", "value").distinct().join(roles, ["kind", "value"], "left")
    )
    surrogates = assign_surrogates(
        entities, _derive_corpus_key(entities) if key is None else key
    )

    surrogate = match_original_format(
        F.col("kind"), F.col("surrogate"), F.col("written")
    )
    piece = F.struct("place", "kind", "mention")
    replaced = found.join(surrogates, ["kind", "value"])
    edits = (
        replaced.withColumn("mention", F.concat("lead", surrogate))
        .unionByName(mentions.filter(F.col("kind").isNull()), allowMissingColumns=True)
        .groupBy("key", "has_people")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    )

    gaps = _search_with_pii_pattern(
        F.col("has_people"), lambda pattern: F.split("row.text", pattern)
    )
    columns = {name: F.col("row")[name] for name in documents.columns}
    columns["text"] = interleave(gaps, F.col("pieces.mention"))
    columns |= _replacement_summary_columns(F.array_compact("pieces.kind"))
    rewritten = flagged.join(edits, ["key", "has_people"]).select(
        [value.alias(name) for name, value in columns.items()]
    )
    clean = documents.filter(_detect_pii().isNull())
    return clean.withColumns(
        _replacement_summary_columns(F.array().cast("array<string>"))
    ).union(rewritten)


def _replacement_summary_columns(kinds: Column) -> dict[str, Column]:
    return {"n_replaced": F.size(kinds), "replaced_kinds": kinds}


def _detect_pii() -> Column:
    """Null for a text in which nothing matches, else a list of whether it names people."""
    text = F.col("text")
    names_people = F.when(has_person(text), F.lit([True]))
    return names_people.when(has_entity(text), F.lit([False]))


def _filter_documents_with_pii(documents: DataFrame) -> DataFrame:
    """Exploding the finding both filters by it and keeps it, with a single search."""
    packed = documents.select(
        document_key().alias("key"), F.struct("*").alias("row"), "text"
    )
    return packed.select("key", "row", F.explode(_detect_pii()).alias("has_people"))


def _search_with_pii_pattern(
    has_people: Column, search: Callable[[str], Column]
) -> Column:
    """In a text that names people, every capitalised word may be a mention."""
    return F.when(has_people, search(ENTITY_OR_WORD_PATTERN)).otherwise(
        search(ENTITY_PATTERN)
    )


def _extract_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Every match by its ``place``. Those that are no entity have a null ``kind``."""
    matches = _search_with_pii_pattern(
        F.col("has_people"),
        lambda pattern: F.regexp_extract_all("text", F.lit(pattern), 0),
    )
    introduced = names.select(
        "key", F.col("value").alias("word"), F.lit("name").alias("role")
    )
    lead = F.coalesce("shape.lead", F.lit(""))
    return (
        texts.select(
            "key", "has_people", F.posexplode(matches).alias("place", "mention")
        )
        .withColumns(
            {"shape": parse_mention(F.col("mention")), "word": F.lower("mention")}
        )
        .join(introduced.distinct(), ["key", "word"], "left")
        .select(
            *("key", "has_people", "place", "mention"),
            F.coalesce("shape.kind", "role").alias("kind"),
            lead.alias("lead"),
            F.substr("mention", F.length(lead) + 1).alias("written"),
        )
        .withColumn("value", canonicalize(F.col("kind"), F.col("written")))
    )


def _derive_corpus_key(entities: DataFrame) -> bytes:
    digest = F.sha2(F.concat_ws("\n", "kind", "value"), 256)
    parts = [
        F.conv(F.substring(digest, start, 15), 16, 10) for start in range(1, 61, 15)
    ]
    folded = entities.agg(*[F.bit_xor(part.cast("long")) for part in parts]).first()
    return repr(tuple(folded)).encode()
