"""Tests for content-defined line chunking, and deduplication against a sequential reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from snaptally.llm import line_dedup
from snaptally.llm.frames import read_table
from snaptally.llm.line_dedup import LINE_BREAK, line_chunks, remove_repeated_chunks
from snaptally.llm.queries import texts_without_repeated_chunks
from tests.compare import rows
from tests.llm.corpora import make_documents_df


def make_lines(prefix: str, count: int) -> list[str]:
    return [f"{prefix} line {line_no}" for line_no in range(count)]


def collect_chunks(spark, texts, **options):
    chunks_df = make_documents_df(spark, list(enumerate(texts))).select(
        line_chunks(F.col("text"), **options)
    )
    return [row[0] for row in chunks_df.collect()]


def reference_line_dedup(docs_df, min_lines=2):
    """Return each text with repeated ``min_lines``-line windows removed, plus removal counts."""
    first_seen, seen_chunks, expected = {}, set(), []
    chunked_df = docs_df.select("doc_id", "text", line_chunks(F.col("text"), min_lines))
    for doc_id, text, chunks in rows(chunked_df):
        lines, removed_indices = re.split(LINE_BREAK, text), set()
        for start in range(len(lines) - min_lines + 1):
            passage = "\n".join(lines[start : start + min_lines]).rstrip("\r\n")
            if first_seen.setdefault(passage, (doc_id, start)) <= (
                doc_id,
                start - min_lines,
            ):
                removed_indices.update(range(start, start + min_lines))
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        removed_chunks = end = 0
        for chunk in (raw_chunk.rstrip("\r\n") for raw_chunk in chunks):
            start = end
            end = end + len(re.split(LINE_BREAK, chunk))
            if chunk in seen_chunks:
                removed_chunks += 1
                removed_indices -= set(range(start, end))
            seen_chunks.add(chunk)
        removed_chunks += sum(i - 1 not in removed_indices for i in removed_indices)
        expected.append(
            (doc_id, deduplicated, removed_chunks, len(text) - len(deduplicated))
        )
    return expected


def test_chunks_reconstruct_text_and_respect_min_lines(spark):
    texts = ["\n".join(make_lines("a", count)) for count in range(3, 40)]
    texts += ["\n".join(["same"] * 31), "a\r\n\r\nb\n\n\nc\nd\n"]
    for min_lines in (2, 3):
        for text, chunks in zip(
            texts, collect_chunks(spark, texts, min_lines=min_lines, window=min_lines)
        ):
            assert "\n".join(chunks) == text
            assert all(chunk.count("\n") >= min_lines - 1 for chunk in chunks)


def test_removes_shifted_passage_including_boundary_lines(spark):
    passage = make_lines("shared", 60)
    texts = [
        [*make_lines(f"before{n}", 5 + n), *passage, *make_lines(f"after{n}", 5)]
        for n in range(6)
    ]
    docs_df = make_documents_df(
        spark, [(n, "\n".join(text)) for n, text in enumerate(texts)]
    )
    actual = [
        text.split("\n")
        for _, text in rows(remove_repeated_chunks(docs_df), "doc_id", "text")
    ]
    assert actual[0] == texts[0]
    for text, remaining_lines in zip(texts[1:], actual[1:]):
        assert [line for line in remaining_lines if line not in passage] == [
            line for line in text if line not in passage
        ]
        assert not set(remaining_lines) & set(passage)


def test_keeps_only_first_occurrence_of_short_embedded_passages(spark):
    texts, expected = [], []
    for length in range(2, 7):
        passage = make_lines(f"shared{length}", length)
        for n in range(5):
            before = make_lines(f"before{length}.{n}", n)
            after = make_lines(f"after{length}.{n}", 4 - n)
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if n else texts[-1])
    result_df = remove_repeated_chunks(make_documents_df(spark, list(enumerate(texts))))
    assert rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_duplicate_detection_ignores_trailing_line_breaks(spark):
    texts = ["a\n\nb", "c\n\na\n\nb\n\nd", "e\r\nf\r\ng", "h\ne\r\nf"]
    result_df = remove_repeated_chunks(make_documents_df(spark, list(enumerate(texts))))
    assert rows(result_df, "doc_id", "text") == list(
        enumerate([texts[0], "c\n\nd", texts[2], "h"])
    )


@pytest.mark.parametrize("least, collide", [(2, False), (3, False), (2, True)])
def test_overlapping_duplicate_removal_matches_reference(
    spark, monkeypatch, least, collide
):
    if collide:
        monkeypatch.setattr(line_dedup, "_chunk_hash", lambda chunk: F.lit(0))
    rng, texts = random.Random(least), []
    for n in range(300):
        choices = [f"a{n // 4}", f"b{n // 4}", f"b{n // 4}\n", "c"]
        texts.append((n, "\n".join(rng.choices(choices, k=rng.randrange(25)))))
    docs_df = make_documents_df(spark, texts)
    result_df = remove_repeated_chunks(docs_df, least).drop("source")
    assert rows(result_df) == reference_line_dedup(docs_df, least)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda chunk: F.lit(0))
    docs_df = make_documents_df(
        spark, [(1, "a\nb"), (2, "a\nc"), (3, "a\nb"), (4, "a\nc")]
    )
    actual = rows(remove_repeated_chunks(docs_df), "doc_id", "text")
    assert actual == [(1, "a\nb"), (2, "a\nc"), (3, ""), (4, "")]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [(1, None), (2, ""), (3, "one"), (4, "one"), (None, "a\nb"), (5, "a\nb")]
    texts += [(6, "c\nd"), (6, "c\nd"), (6, "e\nf"), (7, "c\nd"), (7, "c\nd")]
    extra_cols = {
        name: F.lit(name)
        for name in ("key", "facts", "numbers", "a.b", "removed_chunks")
    }
    result_df = remove_repeated_chunks(
        make_documents_df(spark, texts).withColumns(extra_cols)
    )
    assert rows(result_df, "doc_id", "text", "removed_chunks", "removed_chars") == [
        (None, "a\nb", 0, 0),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "one", 0, 0),
        (4, "one", 0, 0),
        (5, "", 1, 3),
        *[(6, "c\nd", 0, 0)] * 2,
        (6, "e\nf", 0, 0),
        *[(7, "", 1, 3)] * 2,
    ]
    assert set(rows(result_df, "key", "facts", "numbers", "`a.b`")) == {
        ("key", "facts", "numbers", "a.b")
    }
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_removes_duplicates_within_long_texts(spark):
    unique_lines = make_lines("long", 60_000)
    docs_df = make_documents_df(
        spark, [(1, "\n".join(unique_lines * 2)), (2, "\n".join(["again"] * 50_000))]
    )
    (_, repeated_block_text), (_, repeated_line_text) = rows(
        remove_repeated_chunks(docs_df), "doc_id", "text"
    )
    assert repeated_block_text.split("\n") == unique_lines
    assert repeated_line_text.split("\n") == ["again"] * 2


def test_keeps_first_occurrences_in_sample_corpus(spark, sample_folder):
    expected = reference_line_dedup(read_table(spark, sample_folder, "documents"))
    result_df = texts_without_repeated_chunks(spark, sample_folder)
    assert (
        rows(result_df, "doc_id", "text", "removed_chunks", "removed_chars") == expected
    )
    assert sum(row[2] for row in expected) > 0


def test_plan_shuffles_text_once_and_has_no_python_udfs(
    spark, sample_folder, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    remove_repeated_chunks(read_table(spark, sample_folder, "documents")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("partial_max(text#") == 1 and "ReusedExchange" in plan
    assert not re.search(r"\) Exchange\nInput.*text#", plan)
    assert "Python" not in plan
