"""Test Lempel-Ziv fingerprints against the exact Jaccard similarity of phrase sets."""

import pytest

from snaptally.llm.fingerprints import (
    SIGNATURE_SIZE,
    dictionary_phrases,
    estimate_jaccard_similarity,
    phrase_signature,
    signature_to_hex,
)
from tests.llm.corpora import prose


def compare_signatures(spark, pairs):
    texts = spark.createDataFrame(pairs, "left string, right string")
    signatures = texts.select(
        phrase_signature("left").alias("a"), phrase_signature("right").alias("b")
    )
    return signatures.select(
        estimate_jaccard_similarity("a", "b"),
        signature_to_hex("a"),
        signature_to_hex("b"),
    ).collect()


def exact_jaccard(left, right):
    a = dictionary_phrases(left)
    b = dictionary_phrases(right)
    return len(a & b) / len(a | b)


def test_each_phrase_extends_an_earlier_phrase():
    assert dictionary_phrases("aababcaé😀aa") == {"a", "ab", "abc", "aé", "😀", "aa"}


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    short_pair = "the cat sat on the mat", "the cat sat on a hat"
    long_pairs = [
        (prose(1, 3000), f"{prose(1, n)} {prose(2, 3000 - n)}")
        for n in (0, 1000, 2000, 2900)
    ]
    similarities = [
        row[0] for row in compare_signatures(spark, [short_pair, *long_pairs])
    ]
    assert similarities[0] == exact_jaccard(*short_pair)
    assert similarities[1:] == pytest.approx(
        [exact_jaccard(*pair) for pair in long_pairs], abs=0.13
    )
    assert similarities[1:] == sorted(similarities[1:])


def test_handles_null_empty_and_duplicate_texts(spark):
    rows = compare_signatures(
        spark, [(None, ""), ("", "a"), ("same", "same"), ("same", "same")]
    )
    assert [row[0] for row in rows] == [1.0, 0.0, 1.0, 1.0]
    assert rows[0][1:] == ("", "")
    assert rows[2] == rows[3] and rows[2][1] == rows[2][2]
    assert compare_signatures(spark, []) == []


def test_very_long_text_is_not_truncated(spark):
    prefix = prose(1, 150_000)
    [(similarity, left, right)] = compare_signatures(
        spark, [(prefix, prefix + prose(2, 150_000).upper())]
    )
    assert len(left) == len(right) == 8 * SIGNATURE_SIZE
    assert 0.3 < similarity < 0.75
