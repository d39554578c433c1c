"""Benchmark passages in documents, found by winnowed word fingerprints.

Each window of ten words keeps the smallest hash among its runs of five
words.  Equal windows keep equal hashes, so a join of the kept hashes misses
no shared window.  The windows that it finds are then compared word for word,
and neighbouring ones extend a hit.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.llm.frames import annotate, text_bytes, written

WINDOW = 10
RUN = 5
#: Benchmark text that one pass over the documents compares with.
BLOCK_BYTES = 64 << 20

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IS_WORD = np.zeros(256, bool)
IS_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
CODES = np.arange(256, dtype=np.uint64) + np.uint64(1)
CODES[65:91] += np.uint64(32)  # upper case counts as lower case
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STEP = np.uint64(0xC2B2AE3D27D4EB4F)

FIELDS = [
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType()))]


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * STEP
    return x ^ (x >> np.uint64(29))


def powers(n: int, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of BASE and of its inverse, kept for later calls."""
    if not known or len(known[0]) < n:
        known[:] = [np.cumprod(np.append(np.uint64(1), np.full(2 * n, x)), dtype=np.uint64)
                    for x in (BASE, INVERSE)]
    return known[0][:n], known[1][:n]


def word_hashes(texts: pa.Array, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and the number of words before each text's end."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word must not run on into the next text
    starts[cuts], ends[cuts - 1] = True, True
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = powers(len(data) + 1, known)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * up[:-1], out=total[1:])
    return mixed((total[last] - total[first]) * down[first]), np.searchsorted(first, at[1:])


def joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n words."""
    if len(hashes) < n:
        return hashes[:0]
    out = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = out * BASE + hashes[k:len(hashes) - n + 1 + k]
    return mixed(out)


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """For every window the smallest hash of its runs."""
    runs = joined(hashes, RUN)
    n = max(0, len(hashes) - WINDOW + 1)
    out = runs[:n].copy()
    for k in range(1, WINDOW - RUN + 1):
        np.minimum(out, runs[k:k + n], out=out)
    return out


class Index:
    """The windows of some benchmark items, by words and by fingerprint."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.windows: dict[bytes, set[str | None]] = defaultdict(set)
        prints: dict[int, list[np.ndarray]] = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            n = min(WINDOW, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                self.windows[b" ".join(words[i:i + n])].add(item_id)
            if n:
                hashes, _ = word_hashes(pa.array([text]), [])
                prints[n].append(winnowed(hashes) if n == WINDOW else joined(hashes, n))
        #: Sorted fingerprints by window length; only whole short items have less than WINDOW.
        self.prints = {n: np.unique(np.concatenate(x)) for n, x in prints.items()}
        self.known: list[np.ndarray] = []

    def spans(self, text: str, lengths: set[int]) -> tuple[list[list[int]], set[str | None]]:
        """Word ranges that windows cover, merged, and the items they come from."""
        words, found, items = words_of(text), [], set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if hit := self.windows.get(b" ".join(words[i:i + n])):
                    items |= hit
                    found.append([i, i + n])
        return merged(found), items

    def search(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[list[list[int]], set]]]:
        """Words of each text, and the spans and items of the texts with a hit."""
        hashes, before = word_hashes(texts, self.known)
        lengths = defaultdict(set)
        for n, prints in self.prints.items():
            here = winnowed(hashes) if n == WINDOW else joined(hashes, n)
            at = np.minimum(np.searchsorted(prints, here), len(prints) - 1)
            for row in np.unique(np.searchsorted(before, np.flatnonzero(prints[at] == here), "right")):
                lengths[int(row)].add(n)
        found = {row: self.spans(texts[row].as_py(), ns) for row, ns in lengths.items()}
        return np.diff(before, prepend=0), {row: x for row, x in found.items() if x[0]}


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word ranges, end exclusive)
    and ``items`` (ids of the items found, as strings, sorted).  An item
    with fewer than ten words is one window; an item or document that is
    null or without words has none.  Items without an id mark words but are
    not listed.  The benchmark is sent to the tasks in blocks of about
    ``block_bytes``, one pass over the documents for each.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    spark = docs.sparkSession
    for k in range(blocks):
        items = benchmark.where(part == k).select(F.col("item_id").cast("string"), "text").collect()
        sent = spark.sparkContext.broadcast([tuple(x) for x in items])
        docs = annotate_hits(written(docs, "benchmark-pass") if k else docs, sent, again=k > 0)
    return docs


def annotate_hits(docs: DataFrame, sent, again: bool) -> DataFrame:
    """One pass; ``again`` joins its hits with those of the passes before."""
    if again:
        docs = docs.withColumnsRenamed({"hit_spans": "_spans", "items": "_items"})

    def start():
        index = Index(sent.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            n_words, found = index.search(texts)
            spans = [found[i][0] if i in found else [] for i in range(len(texts))]
            items = [sorted(x for x in found[i][1] if x is not None) if i in found else []
                     for i in range(len(texts))]
            hit = [sum(b - a for a, b in x) for x in spans]
            return [pa.array(n_words, pa.int64()), pa.array(hit, pa.int64()),
                    pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))]

        return compute

    out = annotate(docs, "text", FIELDS, start)
    if again:
        spans = F.array_sort(F.concat("_spans", "hit_spans"))
        start_, end_ = (lambda x: x[0]), (lambda x: x[1])
        merge = F.aggregate(spans, F.expr("cast(array() as array<array<bigint>>)"), lambda acc, x: F.when(
            (F.size(acc) > 0) & (start_(x) <= F.coalesce(F.try_element_at(acc, F.lit(-1))[1], F.lit(-1))),
            F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))),
                     F.array(F.array(F.element_at(acc, -1)[0], F.greatest(F.element_at(acc, -1)[1], end_(x))))),
        ).otherwise(F.concat(acc, F.array(x))))
        out = (out.withColumn("hit_spans", merge)
               .withColumn("items", F.array_sort(F.array_distinct(F.concat("_items", "items"))))
               .withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x[1] - x[0]))
               .drop("_spans", "_items"))
    return out
