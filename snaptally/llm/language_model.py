"""A word-level hidden Markov language model, trained with Baum-Welch on a full corpus.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. States emit the
end token, a bounded vocabulary of frequent words, and a single symbol for all rare words, whose
probability is split among them by add-one smoothed counts. Only the bounded model tables are
broadcast. Rare word counts stay in a DataFrame that grows with the corpus; frequent words are never
looked up in it, so the join has no hot keys.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.llm.batches import (
    TokenizedTexts,
    list_array,
    lengths_to_offsets,
    slice_by_weight,
    split_words,
    split_text_batches,
)
from snaptally.llm.frames import materialize_and_clean_shuffles
from snaptally.llm.hmm import Hmm

END, RARE, FIRST_WORD = 0, 1, 2
END_TOKEN = ""
MAX_FREQUENT_WORD_LENGTH = 64

SEGMENT_TOKENS = 256
TOKEN_BATCH_SIZE = 250_000
BACKGROUND_WEIGHT = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM and the token counts of its training corpus.

    ``masses`` holds the total add-one smoothed count per symbol. Unknown words are treated as rare.
    """

    hmm: Hmm
    frequent_words: list[str]
    masses: np.ndarray
    token_counts: DataFrame
    train_tokens: int


def fit_language_model(
    documents: DataFrame,
    states: int = 12,
    passes: int = 5,
    max_frequent_words: int = 60_000,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens, then run ``passes`` Baum-Welch iterations over the full corpus.

    Texts are split into consecutive 256-token segments to bound memory use during training. Rows
    are not deduplicated, null text is treated as empty, and only the ``text`` column is read.
    Empty input produces a model with an empty vocabulary.
    """
    texts = documents.select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    counts = materialize_and_clean_shuffles(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    is_word = F.col("token") != END_TOKEN
    end_count = F.when(~is_word, F.col("count"))
    totals = counts.agg(F.sum("count"), F.sum(end_count), F.count_if(is_word))
    n_tokens, n_end_tokens, n_distinct_words = [total or 0 for total in totals.first()]
    frequent = (
        counts.filter(F.octet_length("token").between(1, MAX_FREQUENT_WORD_LENGTH))
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "token")
        .limit(max_frequent_words)
        .toArrow()
    )
    words = frequent["token"].to_pylist()
    symbol_counts = np.concatenate([[n_end_tokens, 0], frequent["count"].to_numpy()])
    symbol_counts[RARE] = n_tokens - symbol_counts.sum()
    pseudocounts = np.ones_like(symbol_counts)
    pseudocounts[RARE] += n_distinct_words - len(words)
    masses = symbol_counts + pseudocounts

    segments = materialize_and_clean_shuffles(_build_segments(texts, words))
    hmm = _initialize_hmm(segments, masses, states, seed)
    for _ in range(passes if n_tokens else 0):
        hmm = _maximization_step(_expectation_step(segments, hmm), pseudocounts)
    return LanguageModel(hmm, words, masses, counts, n_tokens)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``score``, the exact log10 probability of each full text, regardless of length.

    Returns one row per input row, regardless of ids or duplicates: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``base_score`` and ``score``. ``base_score`` is an
    add-one unigram baseline for measuring the HMM's gain. Null or empty text is scored as a single
    end token. Other columns are ignored, and empty input produces empty output.
    """
    partial_scores = materialize_and_clean_shuffles(
        _score_symbols(documents, model).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_stats = (
        partial_scores.select("row", F.explode("rare_words").alias("token"))
        .join(model.token_counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(F.log10(F.col("count") + 1).cast("decimal(18, 14)")).alias(
                "rare_mass"
            ),
        )
    )
    rare_mass = F.coalesce(F.col("rare_mass").cast("double"), F.lit(0.0))
    total_mass = float(model.masses.sum()) if model.train_tokens else 1.0
    base_score = (
        F.col("frequent_mass")
        + rare_mass
        - F.col("n_tokens") * F.log10(F.lit(total_mass))
    )
    rare_score = rare_mass - F.col("n_rare") * F.log10(F.lit(float(model.masses[RARE])))
    frequent_known = (
        F.col("n_tokens") - F.col("n_rare") - (0 if model.train_tokens else 1)
    )
    return partial_scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (frequent_known + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (F.col("symbols_score") + rare_score).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        )
        counts = np.append(np.bincount(words.codes), len(batch))
        yield pa.record_batch({"token": tokens, "count": counts})


def _encode_words(words: TokenizedTexts, frequent_words: pa.Array) -> np.ndarray:
    indices = pc.index_in(words.vocabulary, frequent_words).fill_null(RARE - FIRST_WORD)
    return (indices.to_numpy() + FIRST_WORD)[words.codes]


def _insert_end_symbols(symbols: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    return np.insert(symbols, np.cumsum(words.lengths), END)


def _build_segments(texts: DataFrame, frequent_words: list[str]) -> DataFrame:
    """Encode texts as symbols and pack them into one binary row per segment."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        pa.array(frequent_words, pa.string())
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            symbols = _insert_end_symbols(
                _encode_words(words, broadcast_vocab.value), words
            ).astype(np.int32)
            packed = [
                text[start : start + SEGMENT_TOKENS].tobytes()
                for text in np.split(
                    symbols, lengths_to_offsets(words.lengths + 1)[1:-1]
                )
                for start in range(0, len(text), SEGMENT_TOKENS)
            ]
            yield pa.record_batch({"symbols": pa.array(packed, pa.binary())})

    return texts.mapInArrow(encode, "symbols binary")


def _initialize_hmm(
    segments: DataFrame, masses: np.ndarray, states: int, seed: int
) -> Hmm:
    """Break symmetry by biasing each state towards the words that follow a common anchor word.

    Words following the same anchor tend to share a language and a part of speech. Anchors are
    drawn from random segments so that every large part of the corpus is represented.
    """
    anchors: list[int] = []
    for segment in (
        segments.orderBy(F.xxhash64(F.lit(seed), "symbols")).limit(states).collect()
    ):
        ranked = Counter(
            np.frombuffer(segment.symbols, np.int32).tolist()
        ).most_common()
        anchors += [
            word for word, _ in ranked if word >= FIRST_WORD and word not in anchors
        ][:1]
    shape = states, len(masses)

    def count_successors(symbols: np.ndarray, _: np.ndarray) -> np.ndarray:
        successor_counts = np.zeros(shape)
        for state_counts, anchor in zip(successor_counts, anchors):
            np.add.at(state_counts, symbols[1:][symbols[:-1] == anchor], 1)
        return successor_counts

    background = (
        masses / masses.sum() * np.random.default_rng(seed).uniform(0.5, 1.5, shape)
    )
    successor_probs = _normalize(
        _sum_segment_counts(segments, shape, count_successors) + background
    )
    emission = successor_probs + BACKGROUND_WEIGHT * background
    return Hmm(*map(_normalize, (np.ones(states), np.eye(states) + 1, emission)))


def _expectation_step(segments: DataFrame, hmm: Hmm) -> Hmm:
    """Run the E-step, aggregating start, transition and emission counts in one stacked matrix.

    Single precision is sufficient within a segment. Totals are accumulated in double precision.
    """
    tables = [np.asfortranarray(table, np.float32) for table in hmm]
    broadcast_tables = segments.sparkSession.sparkContext.broadcast(tables)

    def compute_expected_counts(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.column_stack(
            Hmm(*broadcast_tables.value).expected_counts(symbols, lengths)
        )

    totals = _sum_segment_counts(
        segments, np.column_stack(hmm).shape, compute_expected_counts
    )
    broadcast_tables.unpersist()
    return Hmm(totals[:, 0], *np.hsplit(totals[:, 1:], [len(hmm.start)]))


def _sum_segment_counts(
    segments: DataFrame,
    shape: tuple[int, int],
    count_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``count_fn(symbols, lengths)``, a matrix with a row per state, over all segments.

    Per-partition sums are merged in a shuffle, so only one matrix is collected to the driver.
    """
    state_cols = [f"state_{state}" for state in range(shape[0])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            lengths = pc.binary_length(batch["symbols"]).to_numpy() // np.int32().nbytes
            for row_slice in slice_by_weight(lengths, TOKEN_BATCH_SIZE):
                symbols = np.frombuffer(
                    b"".join(batch["symbols"][row_slice].to_pylist()), np.int32
                )
                totals += count_fn(symbols, lengths[row_slice])
        nonzero_indices = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *totals.take(nonzero_indices, axis=1)],
            ["place", *state_cols],
        )

    partial_sums = segments.mapInArrow(
        sum_partition, ", ".join(["place long", *[f"{n} double" for n in state_cols]])
    )
    summed = (
        partial_sums.groupBy("place")
        .agg(*[F.sum(name).alias(name) for name in state_cols])
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[:, summed["place"].to_numpy()] = [
        summed[name].to_numpy() for name in state_cols
    ]
    return totals


def _maximization_step(counts: Hmm, pseudocounts: np.ndarray) -> Hmm:
    """Run the M-step, splitting pseudocounts across states in proportion to their occupancy."""
    emission = counts.emission + np.outer(
        _normalize(counts.emission.sum(axis=1) + 1), pseudocounts
    )
    prior = 1 / len(counts.start)
    return Hmm(
        *map(_normalize, (counts.start + prior, counts.transition + prior, emission))
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _score_symbols(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores from the broadcast tables and list the rare words to look up."""
    tables = (
        tuple(model.hmm),
        pa.array(model.frequent_words, pa.string()),
        np.log10(model.masses),
    )
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(tables)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm, frequent_words, log_masses = broadcast_tables.value
        for batch in batches:
            stats_batches, sequences = [], []
            for sub_batch in split_text_batches([batch]):
                words = split_words(sub_batch["text"])
                symbols = _encode_words(words, frequent_words)
                stats_batches.append(
                    _build_document_stats(
                        sub_batch["doc_id"], words, symbols, log_masses
                    )
                )
                sequences.append(_insert_end_symbols(symbols, words))
            # The forward pass loops over positions, so batch many texts to amortize each step.
            stats = pa.concat_batches(stats_batches)
            lengths = stats["n_tokens"].to_numpy()
            scores = Hmm(*hmm).log10_likelihoods(np.concatenate(sequences), lengths)
            yield stats.append_column("symbols_score", pa.array(scores))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        score,
        "doc_id long, n_tokens long, n_rare long, rare_words array<string>, "
        "frequent_mass double, symbols_score double",
    )


def _build_document_stats(
    ids: pa.Array, words: TokenizedTexts, symbols: np.ndarray, log_masses: np.ndarray
) -> pa.RecordBatch:
    is_rare = symbols == RARE
    n_rare = np.bincount(words.owners[is_rare], minlength=len(ids))
    frequent_mass = np.bincount(
        words.owners[~is_rare], log_masses[symbols[~is_rare]], len(ids)
    )
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_tokens": words.lengths + 1,
            "n_rare": n_rare,
            "rare_words": list_array(
                words.vocabulary.take(words.codes[is_rare]), n_rare
            ),
            "frequent_mass": frequent_mass + log_masses[END],
        }
    )
