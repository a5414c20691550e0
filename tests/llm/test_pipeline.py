"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snaptally.llm.frames import read_table, materialize_and_clean_shuffles
from tests.compare import rows
from tests.llm.corpora import make_document_table, prose

CONFLICTING_COLUMNS = (
    "row",
    "key",
    "score",
    "rank",
    "removed_chunks",
    "copies",
    "token_ids",
)
PASSAGE = "\n".join(prose(500 + n, 12) for n in range(30))
SHORT_PASSAGE = "\n".join(prose(600 + n, 20) for n in range(3))
INJECTED_DOCUMENTS = {
    100: f"{prose(100, 200)}\n{PASSAGE}",
    101: f"{prose(101, 200)}\n{PASSAGE}",
    102: f"{prose(100, 200)}\n{PASSAGE}",
    103: prose(103, 300),
    104: prose(103, 301),
    105: prose(105, 100_000),
    **{
        n: f"{prose(n, 80)}\n{SHORT_PASSAGE}\n{prose(n + 100, 80)}"
        for n in (106, 107, 108)
    },
}


def write_corpus(folder, texts: list[tuple], labels: dict) -> str:
    table = make_document_table(texts)
    table = table.append_column(
        "n_chars", pa.array([t and len(t) or None for _, t, _ in texts], pa.int64())
    )
    pq.write_table(table, folder / "documents.parquet")
    columns = {"doc_id": list(labels), "quality": list(labels.values())}
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.table(columns, schema), folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    # Every fourth text is synthetic spam.
    texts = [
        (n, prose(n, 60).replace(" ", " " if n % 4 else "$$$ "), "ab"[n % 2])
        for n in range(80)
    ]
    texts += [(doc_id, text, "c") for doc_id, text in INJECTED_DOCUMENTS.items()]
    texts += [(90, None, None), (91, "", "a"), (None, prose(92, 50), None)]
    texts += [(93, prose(93, 50), "a")] * 2
    labels = {n: int(n % 4 > 0) for n in range(60)} | {90: 1, 91: 1}
    folder = write_corpus(tmp_path_factory.mktemp("corpus"), texts, labels)
    docs_df = read_table(spark, folder, "documents").withColumns(
        {name: F.lit(7) for name in CONFLICTING_COLUMNS}
    )
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = materialize_and_clean_shuffles(
            stage(spark, docs_df, folder)
        )
    return stage_outputs


def get_dropped_ids(results, stage: str) -> set:
    previous_stage = list(results)[list(results).index(stage) - 1]
    id_dfs = [results[name].select("doc_id") for name in (previous_stage, stage)]
    return {doc_id for (doc_id,) in rows(id_dfs[0].exceptAll(id_dfs[1]))}


def test_all_stages_except_last_preserve_schema(results):
    *stage_dfs, _ = results.values()
    assert all(df.dtypes == results["input"].dtypes for df in stage_dfs)
    assert set(rows(stage_dfs[-1], *CONFLICTING_COLUMNS)) == {
        (7,) * len(CONFLICTING_COLUMNS)
    }


def test_each_filter_drops_only_expected_documents(results):
    assert get_dropped_ids(results, "quality_classifier") == set(range(0, 80, 4))
    assert get_dropped_ids(results, "line_dedup") == {102}
    assert get_dropped_ids(results, "ngram_jaccard_join") == {93, 104}


def test_keeps_only_first_occurrence_of_repeated_passage(results):
    docs_by_id = {row.doc_id: row for row in results["line_dedup"].collect()}
    assert docs_by_id[100].text == INJECTED_DOCUMENTS[100]
    assert (
        docs_by_id[101].n_chars
        == len(docs_by_id[101].text)
        < len(INJECTED_DOCUMENTS[101]) - len(PASSAGE) * 0.7
    )
    assert docs_by_id[101].text == prose(101, 200)


def test_keeps_only_first_occurrence_of_short_embedded_passage(results):
    docs_by_id = {row.doc_id: row for row in results["line_dedup"].collect()}
    assert docs_by_id[106].text == INJECTED_DOCUMENTS[106]
    for n in (107, 108):
        assert docs_by_id[n].text == f"{prose(n, 80)}\n{prose(n + 100, 80)}"
        assert docs_by_id[n].n_chars == len(docs_by_id[n].text)


def test_mixing_upsamples_rows_and_every_copy_is_tokenized(results):
    mixed_df = results["source_mixing"]
    tokenized_df = results["bpe_encoding"]
    assert mixed_df.filter("doc_id = 1").count() == 2
    assert rows(tokenized_df, "doc_id", "source") == rows(mixed_df, "doc_id", "source")
    assert (
        tokenized_df.filter("round_trips AND n_tokens = size(token_ids)").count()
        == mixed_df.count()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []
