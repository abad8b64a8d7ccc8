"""Document fingerprints that tell how much of one text is contained in another.

A fingerprint holds every shingle hash below a fixed share of the hash range.
Its size grows with the text, so a paragraph can be found in a book: the
hashes of the paragraph that were kept are kept in the book's fingerprint
too. The fingerprint of several texts together is the union of theirs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SHINGLE_WORDS = 5
#: One shingle hash in so many is kept: about a byte of fingerprint per word of text.
KEPT_ONE_IN = 8
#: Hashes are 63 bits long, so that they fit Spark's long.
HASH_BITS = 63
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Odd multipliers with well spread bits (from the golden ratio and from a common 64-bit mixer).
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``words`` words, A-Z in lower case; of the whole text if it has fewer."""
    found = (text or b"").translate(LOWER).split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    words = min(words, len(found))
    runs = np.zeros(len(found) - words + 1, np.uint64)
    for place in range(words):
        runs = (runs ^ hashes[place:place + len(runs)]) * STEP
        runs ^= runs >> np.uint64(29)
    runs *= MIX
    return ((runs ^ runs >> np.uint64(32)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def kept_hashes(text: bytes | None, words: int = SHINGLE_WORDS, one_in: int = KEPT_ONE_IN) -> np.ndarray:
    """The distinct shingle hashes below the threshold, ascending; if there are none, the smallest hash."""
    hashes = np.unique(shingle_hashes(text, words))
    return hashes[:max(1, np.searchsorted(hashes, (1 << HASH_BITS) // one_in))]


def fingerprint(text: Column, words: int = SHINGLE_WORDS, one_in: int = KEPT_ONE_IN) -> Column:
    """The fingerprint of a text column as a sorted array of longs.

    It is empty for texts without words, null included. Texts with the same
    words in the same order have equal fingerprints.
    """
    @F.arrow_udf("array<long>")
    def kept(texts: pa.Array) -> pa.Array:
        found = [kept_hashes(text.as_py(), words, one_in) for text in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *found])))

    return kept(text.cast("binary"))


def merged(a: Column, b: Column, one_in: int = KEPT_ONE_IN) -> Column:
    """The fingerprint of two texts together (of their shingles; none spans both)."""
    union = F.array_sort(F.array_union(a, b))
    below = F.filter(union, lambda h: h < (1 << HASH_BITS) // one_in)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(union, 1, 1))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the first text's shingles that are in the second one (1 if it has none)."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(a: Column, b: Column) -> Column:
    """How much of the smaller text the larger one contains, from 0 to 1; a text without words is like no other."""
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).when(smaller == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a, b)) / smaller))


def as_text(sketch: Column) -> Column:
    """A fingerprint as hexadecimal numbers, 16 digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
