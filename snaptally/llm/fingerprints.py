"""Lempel-Ziv fingerprints, which measure text similarity by the overlap of LZ78 dictionaries.

Based on Raff and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard
distance" (KDD 2017). These column functions require no shuffle, process each row independently
(including duplicates) and read only their input columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from snaptally.functions import ColumnOrName
from snaptally.llm.batches import list_array, slice_texts
from snaptally.llm.frames import bind_once

SIGNATURE_SIZE = 128


def dictionary_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text. Each phrase extends an earlier one by one character."""
    phrases: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def phrase_signature(text: ColumnOrName, size: int = SIGNATURE_SIZE) -> Column:
    """Compute a bottom-k signature: the ``size`` smallest phrase hashes in ascending order.

    The text is never truncated. Null or empty text produces an empty signature.
    """

    @F.arrow_udf("array<bigint>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts):
                sigs = [
                    _bottom_k_hashes(text or "", size)
                    for text in texts[row_slice].to_pylist()
                ]
                yield list_array(np.concatenate(sigs), [len(hashes) for hashes in sigs])

    return compute_signatures(text)


def estimate_jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from signatures of the given ``size``.

    The smallest hashes of the union form a uniform sample of it, and the estimate is the fraction
    of that sample found in both signatures. It is exact for short texts. Two empty texts have a
    similarity of 1.
    """

    def compute_overlap_ratio(sample: Column) -> Column:
        overlap_count = F.size(
            F.array_intersect(F.array_intersect(left, right), sample)
        )
        return F.when(F.size(sample) == 0, 1.0).otherwise(
            overlap_count / F.size(sample)
        )

    return bind_once(
        F.slice(F.sort_array(F.array_union(left, right)), 1, size),
        compute_overlap_ratio,
    )


def signature_to_hex(signature: ColumnOrName) -> Column:
    """Format a signature as a string with eight hexadecimal digits per hash."""
    hex_hashes = F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def _bottom_k_hashes(text: str, size: int) -> np.ndarray:
    phrases = dictionary_phrases(text)
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, phrases)), np.int64, len(phrases)
    )
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])[:size]
