"""Helpers for processing a task's Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An item that exceeds the limit gets its own slice.
    """
    offsets = np.concatenate([[0], np.cumsum(weights)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``SLICE_BYTES``, keeping each text whole."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into sub-batches with about ``SLICE_BYTES`` in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            yield batch[row_slice]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order. ``owners`` holds the text index of each word."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null text produces no words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    lengths = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, lengths
    )
