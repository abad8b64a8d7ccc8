"""Finding benchmark passages in training documents, also with some words replaced.

Fixed masks pick some of the words in a short window and skip the others
(spaced seeds). Windows of the benchmark and of the documents whose picked
words have the same hash are lined up, and the words around the hit are
compared one by one. A passage counts as leaked if, in some stretch of 15
words (or in a shorter item as a whole), at least 80 % are the same. Any such
stretch of 15 words holds a window that one of two masks matches; items of 6
to 14 words have two masks of their own, which pick fewer words.

Benchmarks are small beside the corpus, so their hashes travel to the
documents: in slices of bounded size, one pass over the documents each.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.llm.rows import join_documents, versioned
from viewbridge.sources.lake import read_table

MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
#: For items that are shorter than a stretch.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 4, 5))
STRETCH_WORDS = 15
MIN_SAME = 0.8
#: Items with fewer words say too little to be a leak.
MIN_ITEM_WORDS = 6
#: Characters of benchmark text per pass. A word takes about 56 bytes of index in every worker: about 80 MB in all.
SLICE_CHARS = 8_000_000
#: Words that a worker remembers before it starts afresh.
MEMO_WORDS = 500_000
PUNCTUATION = b".,;:!?\"'()[]"
#: Bits of a hash that index the table with which most windows are passed over.
FILTER_BITS = 22
FOUND = "doc_id long, version long, item_id long, start_word int, n_words int, n_same int"


class WordHashes(dict):
    """Word -> 64-bit hash, without case and outer punctuation."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.strip(PUNCTUATION) or word)
        return value


word_hashes = functools.cache(WordHashes)


def hashed_words(text: str | None) -> np.ndarray:
    words = text.lower().encode().split() if text else []
    return np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """One hash for each window: of the words under the mask."""
    windows = max(0, len(words) - mask[-1])
    found = np.zeros(windows, np.uint64)
    for place in mask:
        found = (found ^ words[place:place + windows]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


class SeedIndex:
    """The seeds of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.words = [hashed_words(text) for _, text in items]
        self.seeds = []
        short = np.array([len(words) < STRETCH_WORDS for words in self.words], bool)
        for mask, members in [(mask, np.flatnonzero(short == (masks is SHORT_MASKS)))
                              for masks in (MASKS, SHORT_MASKS) for mask in masks]:
            if not len(members):
                continue
            hashes = [seed_hashes(self.words[i], mask) for i in members]
            item = np.repeat(members, [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes])
            values = np.concatenate(hashes)
            order = np.argsort(values, kind="stable")
            table = np.zeros(1 << FILTER_BITS, bool)
            table[values >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((mask, np.packbits(table), values[order], item[order], place[order]))

    def hits(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, shift): the item's word 0 would stand at word ``shift`` of the text."""
        found = set()
        for mask, packed, values, item, place in self.seeds:
            seeds = seed_hashes(words, mask)
            top = seeds >> np.uint64(64 - FILTER_BITS)
            at = np.flatnonzero(packed[top >> np.uint64(3)] >> (7 - (top & np.uint64(7))).astype(np.uint8) & 1)
            low, high = (np.searchsorted(values, seeds[at], side) for side in ("left", "right"))
            for position, a, b in zip(at[high > low].tolist(), low[high > low], high[high > low]):
                found.update(zip(item[a:b].tolist(), (position - place[a:b]).tolist()))
        return found

    def leaks(self, text: str | None) -> dict[int, tuple[int, int, int]]:
        """Item -> the best stretch in the text: its first word, length and number of equal words."""
        words, best = hashed_words(text), {}
        for item, shift in self.hits(words):
            own = self.words[item]
            first, last = max(0, -shift), min(len(own), len(words) - shift)
            same = own[first:last] == words[shift + first:shift + last]
            length = min(STRETCH_WORDS, len(own))
            if last - first < length:
                continue
            sums = np.concatenate([[0], np.cumsum(same)])
            counts = sums[length:] - sums[:-length]
            start = int(counts.argmax())
            found = shift + first + start, length, int(counts[start])
            if found[2] >= MIN_SAME * length and (item not in best or (-found[2], found[0]) < (-best[item][2], best[item][0])):
                best[item] = found
        return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns doc_id, version (hash of the text), item_id, and the best matching
    stretch: start_word, n_words and n_same. Null and empty texts hold
    nothing, and items under six words are never reported. Repeated items
    count once; repeated documents are each reported.
    """
    items = (benchmark.select("item_id", "text").filter(F.regexp_count("text", F.lit(r"\S+")) >= MIN_ITEM_WORDS)
             .distinct())
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()["chars"]
    slices = -(-chars // slice_chars)
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    context = docs.sparkSession.sparkContext
    found = docs.sparkSession.createDataFrame([], FOUND)
    for part in range(slices):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).orderBy("item_id", "text").collect()
        if not rows:
            continue
        index = context.broadcast(SeedIndex([(row["item_id"], row["text"]) for row in rows]))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [(doc_id, version, index.value.ids[item], *stretch)
                         for doc_id, version, text in zip(*(column.to_pylist() for column in batch.columns))
                         for item, stretch in sorted(index.value.leaks(text).items())]
                columns = zip(*leaks) if leaks else [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, [pa.int64()] * 3 + [pa.int32()] * 3)],
                    ["doc_id", "version", "item_id", "start_word", "n_words", "n_same"])

        found = found.unionByName(texts.mapInArrow(scan, FOUND))
    return found


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns; see ``benchmark_leaks``."""
    rows, leaked = versioned(docs), benchmark_leaks(docs, benchmark).select("doc_id", "version").distinct()
    return join_documents(rows, leaked, "left_anti").select("row.*")


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the stretch of words they share."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("version")
