"""Test byte-pair encoding against the tokenizers library and a naive merge implementation."""

import hashlib
import os
from pathlib import Path

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaptally.llm import bpe
from snaptally.llm.queries import TOKENIZER_FILE, token_round_trips, with_tokens
from tests.compare import rows
from tests.llm.corpora import make_documents_df, prose, read_sample_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "same",
    "same",
    "It's  they'LL\tdo\r\n\n  it 123,456.7 \x00\x1c\x85\xa0  ",
    "naïve Ωμέγα Привет 你好 👩‍👩‍👧 é �",
    "a<|endoftext|> b <|endoftext|><|endoftext|>  <|endoftext",
    "\u088f's \U000323b0'll \U00011de0'd",
    "a" * 100_001,
    prose(1, 200_000),
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_edge_case_texts_match_tokenizers_library_and_round_trip(spark, path):
    tokenizer = Tokenizer.from_file(str(path))
    documents = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    actual = with_tokens(documents.withColumn("token_ids", F.lit("clash"))).collect()
    assert [row.text for row in actual] == EDGE_CASE_TEXTS
    for row in actual:
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), row.text or "")
    assert with_tokens(make_documents_df(spark, [])).collect() == []


def test_encode_matches_round_trip_ids_and_round_trip_udf_runs_once(
    spark, path, capsys
):
    documents = make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS[:8])))
    round_tripped = with_tokens(documents)
    encoded = documents.select(bpe.encode(spark, "text", bpe.Vocabulary.load(path)))
    assert rows(encoded) == rows(round_tripped, "token_ids")
    round_tripped.explain()
    assert capsys.readouterr().out.count("encode_and_decode(") == 1


def test_pre_tokenization_matches_tokenizers_library_for_every_code_point(path):
    pre_tokenizer = Tokenizer.from_file(str(path)).pre_tokenizer
    pattern = regex.compile(bpe.PIECE_PATTERN)
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(characters), 1024):
        text = "".join(
            f"a{character}1" for character in characters[start : start + 1024]
        )
        expected = [span for _, span in pre_tokenizer.pre_tokenize_str(text)]
        assert [piece.span() for piece in pattern.finditer(text)] == expected


def test_decode_matches_tokenizers_library_for_arbitrary_ids(spark, path):
    tokenizer = Tokenizer.from_file(str(path))
    id_lists = [[160], [160, 121, 15496], [50256, 999_999, 0], []]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    actual = [
        row[0]
        for row in ids_df.select(
            bpe.decode(spark, "ids", bpe.Vocabulary.load(path))
        ).collect()
    ]
    assert actual == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
    ]


@given(st.lists(st.integers(0, 1), max_size=30))
def test_heap_merge_matches_naive_merge(symbols):
    pairs = [(0, 0), (0, 1), (2, 2), (1, 2), (3, 3), (2, 0), (5, 1), (4, 3)]
    merges = {pair: (rank, rank + 2) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[pair], index)
        for index, pair in enumerate(zip(expected, expected[1:]))
        if pair in merges
    ]:
        (_, merged), index = min(candidates)
        expected[index : index + 2] = [merged]
    merge_table = bpe.Merges.of(
        [(*pair, merged) for pair, (_, merged) in merges.items()], 10
    )
    assert bpe.merge_symbols(symbols, merge_table) == expected


def test_rejects_unsupported_tokenizer(path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(path.with_name("word_bpe_49k.json"))


def test_sample_corpus_digests_match_tokenizers_library(spark, sample_folder, path):
    tokenizer = Tokenizer.from_file(str(path))

    def compute_digests(row):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *[hashlib.sha256(t.encode()).hexdigest() for t in texts],
        )

    expected = sorted(
        map(compute_digests, read_sample_rows(sample_folder, "documents"))
    )
    assert rows(token_round_trips(spark, sample_folder)) == expected
