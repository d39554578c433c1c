"""Paragraphs and other passages that repeat across documents, by MinHash banding.

Every line of at least 20 words is a passage.  For repeats inside longer
lines and across lines there are also slices of 20 words, taken at places
that the text itself chooses: of every 32 places in a row, the one with the
smallest hash.  Any 51 words shared by two documents thus hold a slice that is
taken in both.  Passages that share a band of MinHash values are compared by
exact Jaccard similarity of their five-word runs, and linked ones form clusters.
Slices are then extended on both sides as far as two documents agree; 32 words
are enough for that, since the next slice begins within them if more agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.llm.components import connected_components
from geoevents.llm.decontamination import RUN, joined, mixed, word_hashes
from geoevents.llm.frames import BATCH_BYTES, slices, text_bytes, written

WORDS = 20
SPREAD = 32
#: Three bands of two values find 95 % of the pairs at similarity 0.8 and all equal ones.
BANDS, ROWS = 3, 2
SIMILARITY = 0.8
#: Different passages of one band that a task compares at a time.
BLOCK = 1024
#: Size of the filter for bands that occur once; a full filter costs time, not results.
FILTER_BITS = 1 << 25
FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def smallest(x: np.ndarray, n: int, least=np.minimum) -> np.ndarray:
    """The smallest of every n values in a row; n is a power of two."""
    k = 1
    while k < n:
        x = least(x[:-k], x[k:]) if len(x) > k else x[:0]
        k *= 2
    return x


class Passages(NamedTuple):
    """Passages of some texts, in text order; ``first`` counts words from the first text on, ``start`` from its own."""

    row: np.ndarray
    start: np.ndarray
    first: np.ndarray
    words: np.ndarray
    ids: np.ndarray
    bands: np.ndarray
    runs: np.ndarray
    hashes: np.ndarray
    after: np.ndarray  # words between the passage and the end of its text


def passages(texts: pa.Array, known: list[np.ndarray]) -> Passages:
    """All lines, slices and whole texts too short for slices; equal passages have equal ids."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    hashes, ends = word_hashes(lines.values, known)
    edges = np.append(0, ends)
    begin, end = (x := edges[lines.offsets.to_numpy()])[:-1], x[1:]
    runs = joined(hashes, RUN)
    low = smallest(runs, SPREAD)
    low[np.arange(len(low)) + SPREAD + WORDS - 1 > np.repeat(end, end - begin)[:len(low)]] = 0  # runs on into the next text
    edge = np.zeros(SPREAD - 1, np.uint64)
    at = np.flatnonzero(runs == smallest(np.concatenate([edge, low, edge]), SPREAD, np.maximum)[:len(runs)])
    short = end - begin < WORDS + SPREAD - 1
    first = np.concatenate([at, edges[:-1], begin[short]])
    words = np.concatenate([np.full(len(at), WORDS), np.diff(edges), (end - begin)[short]])
    places = np.unique((first << 32 | words)[words >= WORDS])
    first, words = places >> 32, places & 0xFFFFFFFF
    row = np.searchsorted(end, first, "right")
    cuts = np.stack([first, first + words - RUN + 1], axis=1)
    least = [np.minimum.reduceat(np.append(mixed(runs * f), f), cuts.ravel())[::2] for f in FACTORS]
    bands = np.stack([mixed(least[b * ROWS] * FACTORS[b] + least[b * ROWS + 1]) for b in range(BANDS)], axis=1)
    total = np.append(np.uint64(0), np.cumsum(runs, dtype=np.uint64))
    ids = mixed(total[cuts[:, 1]] - total[cuts[:, 0]])
    return Passages(row, first - begin[row], first, words, ids, bands, runs, hashes, end[row] - first - words)


def around(found: Passages, at: np.ndarray) -> pa.Array:
    """The SPREAD words before each slice, nearest first, and those after it; zero outside the text, null for lines."""
    chosen, k = at[found.words[at] == WORDS], np.arange(SPREAD)
    first = found.first[chosen, None]
    place = np.concatenate([first - 1 - k, first + WORDS + k], axis=1)
    inside = np.concatenate([k < found.start[chosen, None], k < found.after[chosen, None]], axis=1)
    near = np.where(inside, found.hashes[np.where(inside, place, 0)].astype(np.uint32), np.uint32(0))
    ends = np.cumsum(found.words[at] == WORDS) * near.itemsize * 2 * SPREAD
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [
        None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(near)]).cast(pa.binary())
    return pc.if_else(pa.array(found.words[at] == WORDS), words, pa.scalar(None, pa.binary()))


def first_in_text(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values that did not occur before in the same text."""
    order = np.lexsort((values, row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(row[order]) != 0) | (values[order][1:] != values[order][:-1])
    return np.sort(order[new])


def bands_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each band of each text, once."""
    known: list[np.ndarray] = []
    for batch in batches:
        for part in slices(batch, 0):
            found = passages(part.column(0), known)
            bands = found.bands.ravel()
            bands = bands[first_in_text(np.repeat(found.row, BANDS), bands)]
            yield pa.RecordBatch.from_arrays([pa.array(bands.view(np.int64))], names=["band"])


def band_filter(bands: DataFrame):
    """The given bands as FILTER_BITS bits, sent to every task."""
    place = F.pmod("band", F.lit(FILTER_BITS))  # the same bits for signed and unsigned values
    words = (bands.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(band, 64) as int))")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 64, np.int64)  # 4 MB
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bands.sparkSession.sparkContext.broadcast(bits.tobytes())


def in_filter(bands: np.ndarray, sent) -> np.ndarray:
    bits, place = np.frombuffer(sent.value, np.uint64), bands % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def bands_with(sent):
    """Rows (doc_id, id, bands) of the passages with a band in the filter, and those bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, 1):
                found = passages(part.column(1), known)
                hit = in_filter(found.bands, sent)
                at = np.flatnonzero(hit.any(axis=1))
                bands = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(hit[at].sum(axis=1))), pa.int32()),
                                                 pa.array(found.bands[at][hit[at]].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(found.row[at])), pa.array(found.ids[at].view(np.int64)), bands],
                    names=["doc_id", "id", "bands"])

    return run


def places_with(sent):
    """Rows (doc_id, start, end, id, around) of the passages whose id is in the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, 1):
                found = passages(part.column(1), known)
                at = np.flatnonzero(in_filter(found.ids, sent))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(found.row[at])), pa.array(found.start[at], pa.int64()),
                     pa.array((found.start + found.words)[at], pa.int64()), pa.array(found.ids[at].view(np.int64)),
                     around(found, at)], names=["doc_id", "start", "end", "id", "around"])

    return run


def sets_with(sent):
    """Rows (band, id, shingles) for the bands in the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, 0):
                found = passages(part.column(0), known)
                at, band = np.nonzero(in_filter(found.bands, sent))
                bands = found.bands[at, band]
                new = first_in_text(found.ids[at], bands)
                at, bands = at[new], bands[new]
                size = found.words[at] - RUN + 1
                ends = np.cumsum(size)
                shingles = found.runs[np.arange(size.sum()) + np.repeat(found.first[at] - ends + size, size)].astype(np.uint32)
                sets = pa.Array.from_buffers(pa.large_binary(), len(at), [
                    None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int64)), pa.py_buffer(shingles)])
                yield pa.RecordBatch.from_arrays([pa.array(bands.view(np.int64)), pa.array(found.ids[at].view(np.int64)),
                                                  sets.cast(pa.binary())], names=["band", "id", "shingles"])

    return run


def distinct_shingles(sets: pa.Array) -> np.ndarray:
    """Number of the set and shingle as one value each, sorted."""
    data, at = text_bytes(sets)
    number = np.repeat(np.arange(len(sets), dtype=np.uint64), np.diff(at) // 4)
    return np.unique(number << np.uint64(32) | data.view(np.uint32))


def sizes(keys: np.ndarray, n: int) -> np.ndarray:
    return np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=n)


def similar(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Which pairs of sets, one from each array, have at least SIMILARITY."""
    own, other = distinct_shingles(a), distinct_shingles(b)
    shared = sizes(np.intersect1d(own, other, assume_unique=True), len(a))
    return shared >= SIMILARITY * (sizes(own, len(a)) + sizes(other, len(a)) - shared)


def linked(ids: np.ndarray, sets: pa.Array) -> Iterator[np.ndarray]:
    """Links that connect all similar sets of one band, fewer than there are sets."""
    keys = distinct_shingles(sets)
    size = sizes(keys, len(ids))
    number, shingles = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
    own = np.split(shingles, np.cumsum(size)[:-1])
    rest, queue = np.ones(len(ids), bool), []
    while rest.any():
        if not queue:
            queue = [int(rest.argmax())]
            rest[queue] = False
            continue
        one = queue.pop()
        shared = np.bincount(number[np.isin(shingles, own[one])], minlength=len(ids))
        hit = np.flatnonzero(rest & (shared >= SIMILARITY * (size + size[one] - shared)))
        if len(hit):
            yield np.stack([np.full(len(hit), ids[one]), ids[hit]])
            queue += hit.tolist()
            rest[hit] = False
            left = rest[number]
            number, shingles = number[left], shingles[left]


def in_blocks(sets: DataFrame, counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """The sets with each band of more than ``block`` dealt out, one group in ``band`` for each pair of blocks."""
    large = written(counts.where(F.col("n") > block).select("band", F.ceil(F.col("n") / block).alias("blocks")), "large-bands")
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.col("other")
    group = F.when(F.col("blocks").isNull(), F.col("band")).otherwise(
        F.xxhash64("band", F.least(own, other), F.greatest(own, other)))
    return (sets.join(large, "band", "left")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
            .select(group.alias("band"), "id", "shingles"))


def links_in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From distinct rows (band, id, shingles) sorted by band: links a, b between similar sets."""
    band, ids, sets = np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.large_binary())
    for batch in chain(batches, [None]):
        if batch is not None:
            band, ids = np.append(band, batch.column(0).to_numpy()), np.append(ids, batch.column(1).to_numpy())
            sets = pa.concat_arrays([sets, batch.column(2).cast(pa.large_binary())])
        done = len(band) if batch is None else int(np.searchsorted(band == band[-1:], True)) if len(band) else 0
        start = np.flatnonzero(np.append(True, band[1:done] != band[:max(done - 1, 0)])[:done])
        size = np.diff(np.append(start, done))
        out = [np.zeros((2, 0), np.int64)]
        if len(pair := start[size == 2]):
            hit = pair[similar(sets.take(pa.array(pair)), sets.take(pa.array(pair + 1)))]
            out.append(np.stack([ids[hit], ids[hit + 1]]))
        for s, n in zip(start[size > 2].tolist(), size[size > 2].tolist()):
            out += linked(ids[s:s + n], sets[s:s + n])
        a, b = np.concatenate(out, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        band, ids, sets = band[done:], ids[done:], sets[done:]


def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moves start and end as far as the words around a slice and around its copy agree, and drops both columns."""
    for batch in batches:
        start, end = (batch.column(batch.schema.get_field_index(c)).to_numpy().copy() for c in ("start", "end"))
        words, copy = batch.column("around"), batch.column("copy")
        at = np.flatnonzero(pc.and_(words.is_valid(), copy.is_valid()).to_numpy(zero_copy_only=False))
        a, b = (text_bytes(x.take(pa.array(at)))[0].view(np.uint32).reshape(-1, 2, SPREAD) for x in (words, copy))
        agree = np.logical_and.accumulate((a == b) & (a != 0), axis=2).sum(axis=2)
        start[at] -= agree[:, 0]
        end[at] += agree[:, 1]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("passage_id", "doc_id", "first_doc_id")), pa.array(start), pa.array(end)],
            names=["passage_id", "doc_id", "first_doc_id", "start", "end"])


def shared_ids(found: DataFrame, roots: DataFrame) -> DataFrame:
    """Ids of the passages in clusters that more than one document holds."""
    ids = (found.groupBy("id").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
           .join(roots.withColumnRenamed("node", "id"), "id", "left"))
    ids = written(ids.select("id", "root", "low", "high"), "passage-ids")
    # Most clusters are one id, which needs no grouping.
    joint = (ids.where("root is not null").groupBy("root").agg(F.min("low").alias("low"), F.max("high").alias("high"))
             .where("low != high").select("root"))
    return ids.where("root is null and low != high").select("id").unionByName(ids.join(joint, "root").select("id"))


def with_copies(found: DataFrame, roots: DataFrame) -> DataFrame:
    """The places of clusters that several documents hold, each with the text around the copy it is compared with.

    Places are dealt out once, by id.  Only clusters of several ids send their first and last place further.
    """
    found, roots = found.where("id is not null").repartition("id"), roots.withColumnRenamed("node", "id")
    place, low, high = (F.struct("doc_id", *c) for c in (["around"], ["start", -F.col("end")], ["start", "end"]))
    ends = [F.min_by(place, low).alias("first"), F.max_by(place, high).alias("last")]
    joint = roots.join(found.join(roots, "id").groupBy("root").agg(*ends), "root").select(
        "id", "root", F.col("first").alias("joint_first"), F.col("last").alias("joint_last"))
    first, last = F.coalesce("joint_first", "first"), F.coalesce("joint_last", "last")
    copy = F.when(F.col("doc_id") == first["doc_id"], last["around"]).otherwise(first["around"])
    return (found.join(found.groupBy("id").agg(*ends), "id").join(joint, "id", "left")
            .where(first["doc_id"] != last["doc_id"])
            .select(F.coalesce("root", "id").alias("passage_id"), "doc_id", first["doc_id"].alias("first_doc_id"),
                    "start", "end", "around", copy.alias("copy")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that occur, alike or nearly so, in more than one document.

    One row per document and cluster of passages: ``doc_id``, ``passage_id``,
    ``first_doc_id`` (the smallest id in the cluster, whose copy is the one
    to keep), ``spans`` (word ranges, end exclusive) and ``removed``.  Null
    texts and those under 20 words have no passage, and rows without an id take
    no part.  Every place of a passage in a document is listed, as far as it
    agrees with the copy to keep, or that copy with the one of the largest id.
    """
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    common = docs.select("text").mapInArrow(bands_of, "band long").groupBy("band").count().where("count > 1")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = written(docs.mapInArrow(bands_with(band_filter(common)), f"doc_id {kind}, id long, bands array<long>"), "passages")
    # Sets are compared only where a band holds different ones, so only those are shuffled.
    mixed_bands = written(found.select(F.explode("bands").alias("band"), "id").distinct()
                          .groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "mixed-bands")
    sets = docs.select("text").mapInArrow(sets_with(band_filter(mixed_bands)), "band long, id long, shingles binary")
    sets = sets.groupBy("band", "id").agg(F.first("shingles").alias("shingles"))
    links = (in_blocks(sets, mixed_bands).repartition("band").sortWithinPartitions("band", "id")
             .mapInArrow(links_in_bands, "a long, b long"))
    roots = connected_components(links)
    # Most passages share a band with others but no cluster; only for the rest is the text around them kept.
    shared = band_filter(shared_ids(found, roots).withColumnRenamed("id", "band"))
    found = written(docs.mapInArrow(places_with(shared), f"doc_id {kind}, start long, end long, id long, around binary"), "places")
    return (with_copies(found, roots)
            .mapInArrow(extended, f"passage_id long, doc_id {kind}, first_doc_id {kind}, start long, end long")
            .groupBy("passage_id", "doc_id", "first_doc_id")
            .agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans"))
            .select("doc_id", "passage_id", "first_doc_id", "spans",
                    (F.col("doc_id") != F.col("first_doc_id")).alias("removed")))
