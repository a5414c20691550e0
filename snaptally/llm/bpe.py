"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

These column functions require no shuffle, process each row independently (including duplicates)
and read only their input column. Only the vocabulary is broadcast, and its size is fixed by the
tokenizer file.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from snaptally.functions import ColumnOrName
from snaptally.llm.batches import list_array, slice_by_weight, slice_texts

# Hexadecimal code points assigned as letters or numbers after Unicode 16. The tokenizers
# library still treats them as unassigned, so it splits them like punctuation.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHAR_RANGES = regex.sub(
    r"\s*(\w+)\s*", lambda m: chr(int(m[1], 16)), NEWER_CODE_POINTS
)
LETTER = rf"[a-z[\p{{L}}--[{_NEWER_CHAR_RANGES}]]]"
NUMBER = rf"[0-9[\p{{N}}--[{_NEWER_CHAR_RANGES}]]]"

# Byte-level pre-tokenization pattern. It splits text into pieces, and no token spans two pieces.
PIECE_PATTERN = rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?[^\s{LETTER}{NUMBER}]+|\s+(?!\S)|\s+"

MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 32
DECODE_BATCH_SIZE = 1 << 20


class Merges(NamedTuple):
    """Lookup tables for BPE merge rules.

    ``ranks[left][right]`` is the merge rank of a pair of token ids, and ``results[rank]`` is the
    merged token id. The last entry of ``ranks`` is empty, so the sentinel id -1 never merges.
    """

    ranks: list[dict[int, int]]
    results: list[int]

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]], vocab_size: int) -> Merges:
        """Build the tables from ``(left, right, merged)`` token id triples in rank order."""
        ranks: list[dict[int, int]] = [{} for _ in range(vocab_size + 1)]
        for rank, (left, right, _) in enumerate(merges):
            ranks[left][right] = rank
        return cls(ranks, [merged_id for _, _, merged_id in merges])


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: id-to-bytes and byte-to-id mappings, merge rules and special tokens."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: Merges
    added_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE model in the JSON format of the tokenizers library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        ids = config["model"]["vocab"]
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        alphabet = _byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}

        tokens = [b""] * (max([*ids.values(), *added_ids.values()]) + 1)
        for token, token_id in (ids | added_ids).items():
            encoded = (
                token.encode()
                if token in added_ids
                else bytes(map(char_to_byte.get, token))
            )
            tokens[token_id] = encoded

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = Merges.of(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], len(tokens)
        )
        return cls(
            tokens, [ids[character] for character in alphabet], merges, added_ids
        )


def encode(spark: SparkSession, text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids without truncation. Null or empty text produces an empty array.

    No special tokens are inserted, but any that appear in the text are encoded as their own ids.
    """
    broadcast = spark.sparkContext.broadcast(_get_encoder_tables(vocabulary))

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _Encoder(*broadcast.value).encode(batches)

    return encode_texts(text)


def decode(
    spark: SparkSession, token_ids: ColumnOrName, vocabulary: Vocabulary
) -> Column:
    """Decode token ids to text, including special tokens. A null array decodes to an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast = spark.sparkContext.broadcast(_build_decode_table(vocabulary))

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists in batches:
            for row_slice in slice_by_weight(
                _list_lengths(token_lists), DECODE_BATCH_SIZE
            ):
                yield _decode_token_lists(token_lists[row_slice], broadcast.value)

    return decode_ids(token_ids)


def round_trip(
    spark: SparkSession, text: ColumnOrName, vocabulary: Vocabulary
) -> Column:
    """Encode and decode text, returning a struct of ``token_ids`` and ``decoded``.

    Equivalent to :func:`encode` followed by :func:`decode`, but uses one Python worker per task
    instead of two.
    """
    broadcast = spark.sparkContext.broadcast(
        (_get_encoder_tables(vocabulary), _build_decode_table(vocabulary))
    )

    @F.arrow_udf("token_ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder_tables, decode_table = broadcast.value
        for ids in _Encoder(*encoder_tables).encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, _decode_token_lists(ids, decode_table)], ["token_ids", "decoded"]
            )

    return encode_and_decode(text)


def merge_symbols(symbols: Iterable[int], merges: Merges) -> list[int]:
    """Apply BPE merges in O(n log n) time, lowest rank first, breaking ties left to right.

    Symbols are stored in a doubly linked list. Candidate merges are stored in a min-heap, with
    rank and position packed into one integer. The heap uses lazy deletion: entries invalidated by
    a neighbouring merge are skipped when popped.
    """
    ranks, merged_ids = merges
    sentinel = -1
    symbols = [sentinel, *symbols, sentinel]
    size = len(symbols)
    prev_links = list(range(-1, size - 1))
    next_links = list(range(1, size + 1))
    heap = [
        rank * size + left
        for left in range(1, size - 2)
        if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
    ]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_links[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merged_id = symbols[left] = merged_ids[rank]
        symbols[right] = sentinel
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := ranks[symbols[prev_index]].get(merged_id)) is not None:
            heappush(heap, rank * size + prev_index)
        if (rank := ranks[merged_id].get(symbols[next_index])) is not None:
            heappush(heap, rank * size + left)
    return [symbol for symbol in symbols if symbol != sentinel]


class _Encoder(dict):
    """Maps pre-tokenized pieces to packed token ids, with a bounded cache for short pieces."""

    def __init__(
        self, byte_ids: list[int], merges: Merges, added_ids: dict[str, int]
    ) -> None:
        self._byte_id = byte_ids.__getitem__
        self._merges = merges
        self._added_ids = added_ids
        self._pieces = regex.compile(PIECE_PATTERN)
        added_patterns = map(regex.escape, sorted(added_ids, key=len, reverse=True))
        self._added = regex.compile(f"({'|'.join(added_patterns) or '(?!)'})")

    def __missing__(self, piece: str) -> bytes:
        ids = merge_symbols(map(self._byte_id, piece.encode()), self._merges)
        packed = array("i", ids).tobytes()
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            for row_slice in slice_texts(texts):
                encoded = [
                    self._text_ids(text or "") for text in texts[row_slice].to_pylist()
                ]
                yield list_array(np.concatenate(encoded), [len(ids) for ids in encoded])

    def _text_ids(self, text: str) -> np.ndarray:
        packed: list[bytes] = []
        for part in self._added.split(text):
            if part in self._added_ids:
                packed.append(array("i", [self._added_ids[part]]).tobytes())
            else:
                packed.extend(
                    map(self.__getitem__, self._pieces.findall(part, concurrent=False))
                )
        return np.frombuffer(b"".join(packed), np.int32)


def _get_encoder_tables(vocabulary: Vocabulary) -> tuple:
    return vocabulary.byte_ids, tuple(vocabulary.merges), vocabulary.added_ids


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.tokens, b""])


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _decode_token_lists(token_lists: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    unknown_id = len(decode_table) - 1
    ids = token_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = decode_table.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    joined = pc.binary_join(
        list_array(token_bytes, _list_lengths(token_lists)), b""
    ).to_pylist()
    return pa.array([data.decode(errors="replace") for data in joined], pa.string())


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping. Space and unprintable bytes map to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _require_plain_byte_level(config: dict, path: str | Path) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token.get(flag) for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
