"""Spelling variants of the words of a corpus, found by Bloom-guided edits.

Every word is changed in one letter in all ways.  The results are looked up in
Bloom filters of the vocabulary, one for each word length, which every task
holds.  Only what the filters let through is joined with the vocabulary,
which removes their false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.llm.bloom import MOST_BLOCKS, blocks_for, gathered, holds, place
from geoevents.llm.frames import slices, written

#: A letter; all of them lie in Latin-1.
LETTER = "[A-Za-zÀ-ÿ]"
#: Latin-1 with A to Z in lower case and a space for everything but letters.
LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Words of this length and longer share one filter.
LONGEST = 64
#: Blocks of a filter at least, so that the many edits of very long words hardly pass by chance.
LEAST_BLOCKS = 1 << 12
#: Words that one task changes in all ways.
TASK_WORDS = 50_000
#: Letters of the words that a task changes at a time.
STEP = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)
CODES = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)


def words_of(docs: DataFrame, letters: int = 1) -> DataFrame:
    """``doc_id`` and ``word``, one row per whole run of at least ``letters`` letters, A to Z in lower case.

    Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = [(t or "").encode("latin-1", "replace").translate(LOWERED).split() for t in part.column(1).to_pylist()]
                found = [[w for w in words if len(w) >= letters] for words in texts]
                row = np.repeat(np.arange(len(found)), [len(words) for words in found])
                words = b" ".join(chain.from_iterable(found)).decode("latin-1").split(" ") if len(row) else []
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(words, pa.string())],
                                                 names=["doc_id", "word"])

    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([
        docs.schema["doc_id"], T.StructField("word", T.StringType())]))


class Shard(NamedTuple):
    """Part ``part`` of ``parts`` of the words of one length, and its blocks in the filter."""

    part: int
    parts: int
    start: int
    blocks: int


def planned(counts: dict[int, int], most: int) -> list[dict[int, Shard]]:
    """Shards by length for each pass, none of which sends more than ``most`` blocks."""
    passes, start = [{}], 0
    for length, n in sorted(counts.items()):
        blocks = max(LEAST_BLOCKS, blocks_for(n))
        parts = -(-blocks // most)
        for part in range(parts):
            own = -(-blocks // parts)
            if start + own > most or length in passes[-1]:
                passes.append({})
                start = 0
            passes[-1][length] = Shard(part, parts, start, own)
            start += own
    return passes


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, BASE)), dtype=np.uint64)


def located(sums: np.ndarray, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether a key belongs to the shard's part, its block and its bits."""
    keys = mixed(sums)
    block, bits = place(keys, shard.blocks)
    own = mixed(keys) % np.uint64(shard.parts) == shard.part if shard.parts > 1 else np.ones(keys.shape, bool)
    return own, block + np.uint64(shard.start), bits


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Length, letters (one row per word) and source rows of the words, those of one length at a time."""
    for batch in batches:
        words = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            for part in np.array_split(rows, -(-len(rows) * length // STEP)):
                if len(part):
                    letters = np.frombuffer(b"".join([words[i] for i in part.tolist()]), np.uint8)
                    yield length, letters.reshape(-1, length), batch.take(pa.array(part))


def filter_rows(shards: dict[int, Shard]):
    """Rows (block, bits) of the words whose length has a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, letters, _ in by_length(batches):
            if shard := shards.get(min(length, LONGEST)):
                own, block, bits = located((CODES[letters] * powers(length)).sum(axis=1, dtype=np.uint64), shard)
                yield pa.RecordBatch.from_arrays([pa.array(x[own].view(np.int64)) for x in (block, bits)],
                                                 names=["block", "bits"])

    return run


def probed(shards: dict[int, Shard], sent, alphabet: bytes):
    """Rows (other, other_n, word): edits of words that the filters may hold, each pair of near words from one side.

    Letters are replaced by later ones only, and no letter is added: the
    other word of the pair makes those edits.
    """

    def edits(length: int, letters: np.ndarray) -> Iterator[tuple[Shard, np.ndarray, np.ndarray, np.ndarray, int | None]]:
        up = powers(length)
        terms = CODES[letters] * up
        total = terms.sum(axis=1, dtype=np.uint64)
        if shard := shards.get(min(length, LONGEST)):
            for code in alphabet:
                at = np.nonzero(letters < code)
                yield shard, *at, total[at[0]] - terms[at] + CODES[code] * up[at[1]], code
        if length > 1 and (shard := shards.get(min(length - 1, LONGEST))):
            before = np.cumsum(terms, axis=1, dtype=np.uint64)
            moved = np.zeros_like(terms)  # what follows a letter, one place to the left
            moved[:, :-1] = CODES[letters[:, 1:]] * up[:-1]
            after = moved[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1]
            new = np.ones(letters.shape, bool)  # equal letters in a row give one result
            new[:, 1:] = letters[:, 1:] != letters[:, :-1]
            at = np.nonzero(new)
            yield shard, *at, (before - terms + after)[at], None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, letters, rows in by_length(batches):
            for shard, row, spot, sums, code in edits(length, letters):
                own, block, bits = located(sums, shard)
                hit = np.flatnonzero(own & holds(sent, block, bits))
                row, spot = row[hit], spot[hit]
                put = b"" if code is None else bytes([code])
                made = [(w := letters[r].tobytes())[:s] + put + w[s + 1:] for r, s in zip(row.tolist(), spot.tolist())]
                took = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [took.column(0), took.column(1), pa.array([w.decode("latin-1") for w in made], pa.string())],
                    names=["other", "other_n", "word"])

    return run


def near_words(words: DataFrame, most: int = MOST_BLOCKS) -> DataFrame:
    """All pairs of near words, each once: ``word``, ``n``, ``other``, ``other_n``.

    ``words`` has distinct words and their counts.  If their filters exceed
    ``most`` blocks, they are built and probed in several passes.
    """
    length = F.least(F.length("word"), F.lit(LONGEST))
    counts = dict(words.groupBy(length).count().collect())
    alphabet = "".join(r[0] for r in words.select(F.explode(F.split("word", "")).alias("c")).distinct().collect())
    # Edits cost far more than reading words, so the few splits of the vocabulary are dealt out.
    dealt, passes = words.repartition(-(-sum(counts.values()) // TASK_WORDS) or 1, "word"), []
    for shards in planned(counts, most):
        sent = gathered(words.mapInArrow(filter_rows(shards), "block long, bits long"),
                        max((s.start + s.blocks for s in shards.values()), default=1))
        passes.append(dealt.mapInArrow(probed(shards, sent, alphabet.encode("latin-1")),
                                       "other string, other_n long, word string"))
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return found.join(words, "word").select("word", "n", "other", "other_n")


def final_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it; each step doubles the stride."""
    found = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = written(found.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def spelling_variants(occurrences: DataFrame, letters: int = 7, times: int = 2, ratio: int = 10,
                      most: int = MOST_BLOCKS) -> DataFrame:
    """The words of at least ``letters`` letters and ``times`` occurrences, each with the word it is a variant of.

    ``occurrences`` has one row per occurrence in column ``word``; nulls and
    words with other characters than letters are left out.  Two words are near if one letter
    added, removed or replaced turns one into the other.  ``form`` is the near
    word with most occurrences (the smallest of several), if it has at least
    ``ratio`` times as many; else null.  ``root`` is the last word reached
    over forms.  ``n``, ``n_near`` and ``form_n`` count occurrences of the
    word, its near words and occurrences of the form.
    """
    words = written(occurrences.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
                    .where((F.col("n") >= times) & F.col("word").rlike(f"^{LETTER}+$")), "vocabulary")
    near = near_words(words, most)
    sides = near.select(F.inline(F.array(
        F.struct("word", "n", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))))
    # The words themselves take part, so that those without near ones stay.
    best = F.min(F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = written(sides.unionByName(words, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")), "variants")
    roots = final_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
