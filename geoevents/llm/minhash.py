"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word runs.  Of the set's smallest hash values
under many functions only the low bits are kept, packed into a signature.
Documents that share a band of whole values are candidates; their similarity
is estimated by counting equal fields, corrected for those equal by chance.
What may be similar is gathered once more with full sets and compared exactly.
Both comparisons link the rows of a cell without forming all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.llm.bloom import MOST_BLOCKS, blocks_for, gathered, holds, place
from geoevents.llm.components import connected_components
from geoevents.llm.decontamination import CODES, joined, mixed, powers
from geoevents.llm.frames import slices, text_bytes, written

#: Bands of four values miss three in a million of the pairs at similarity 0.8.
BANDS, ROWS = 24, 4
#: Low bits kept of each value; a field of a signature.
BITS = 2
FIELDS = 0x5555555555555555
#: Estimates under this are five deviations below a similarity of 0.8.
DOUBTFUL = 0.55
FACTORS = np.random.default_rng(0).integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)
#: Bytes of the rows of one cell that a task compares at a time.
CELL_BYTES = 16 << 20
STEP = 4096

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

Near = Callable[[int, np.ndarray], np.ndarray]


def word_hashes(texts: pa.Array, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and the number of words before each text's start and after the last."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word must not run on into the next text
    starts[cuts], ends[cuts - 1] = True, True
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = powers(len(data) + 1, known)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * up[:-1], out=total[1:])
    return mixed((total[last] - total[first]) * down[first]), np.searchsorted(first, at)


def shingle_sets(texts: pa.Array, words: int, known: list[np.ndarray]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``words`` words; of fewer words all together are one."""
    hashes, at = word_hashes(texts, known)
    runs = joined(hashes, words)
    return [np.unique(runs[a:b - words + 1] if b - a >= words else joined(hashes[a:b], b - a) if b > a else hashes[:0])
            for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    out = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), STEP):
        np.minimum(out, np.multiply.outer(FACTORS, shingles[k:k + STEP]).min(axis=1), out=out)
    return out


def packed(values: np.ndarray) -> np.ndarray:
    """Signatures: BITS bits of each value, a row of 64-bit words for each row of values."""
    low = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
    low = low.reshape(len(values), -1, 64 // BITS) << np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low, axis=2)


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of sets by their signatures, without the fields that are equal by chance."""
    x = a ^ b
    differ = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(FIELDS)).sum(axis=-1)
    chance = 2.0 ** -BITS
    return (1 - differ / (BANDS * ROWS) - chance) / (1 - chance)


def binaries(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, n_shingles, digest of the set, signature, bands); an empty set has no digest."""
    known: list[np.ndarray] = []
    for batch in batches:
        for part in slices(batch, 1):
            sets = shingle_sets(part.column(1), words, known)
            least = np.stack([minima(s) for s in sets])
            # The bands are hashes of their values and of their own number.
            mix = np.multiply(least.reshape(-1, BANDS, ROWS), FACTORS.reshape(BANDS, ROWS)).sum(axis=2, dtype=np.uint64)
            bands = (mix ^ mix >> np.uint64(31)) * FACTORS[:BANDS]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                binaries(packed(least)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()),
                                         pa.array(bands.view(np.int64).ravel()))],
                names=["doc_id", "n_shingles", "digest", "data", "bands"])


def print_of(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64)[::2]


def wanted_prints(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = place(print_of(batch.column(0)), blocks)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["block", "bits"])


def full_sets(batches: Iterator[pa.RecordBatch], words: int, sent, blocks: int) -> Iterator[pa.RecordBatch]:
    """Rows (digest, shingles) of the sets that the filter may hold, equal ones of a batch once."""
    known: list[np.ndarray] = []
    for batch in batches:
        for part in slices(batch, 0):
            found = {xxhash.xxh3_128_digest(s.tobytes()): s for s in shingle_sets(part.column(0), words, known) if len(s)}
            if found:
                digests = pa.array(list(found), pa.binary())
                hit = np.flatnonzero(holds(sent, *place(print_of(digests), blocks))).tolist()
                own = list(found.values())
                yield pa.RecordBatch.from_arrays([digests.take(pa.array(hit, pa.int64())), pa.array(
                    [own[i].tobytes() for i in hit], pa.binary())], names=["digest", "data"])


def near_by_signature(data: list[bytes], percent: int) -> Near:
    rows = np.frombuffer(b"".join(data), np.uint64).reshape(len(data), -1)
    return lambda one, rest: estimated(rows[one], rows[rest]) >= DOUBTFUL * percent / 80


def near_by_set(data: list[bytes], percent: int) -> Near:
    """Exact: 100 * intersection >= percent * union."""
    sets = [np.frombuffer(x, np.uint64) for x in data]
    size = np.array([len(s) for s in sets])

    def near(one: int, rest: np.ndarray) -> np.ndarray:
        out = np.minimum(size[rest], size[one]) * 100 >= percent * np.maximum(size[rest], size[one])
        close = rest[out]
        if len(close):
            at = np.cumsum(size[close])
            found = np.cumsum(np.isin(np.concatenate([sets[i] for i in close.tolist()]), sets[one]))[at - 1]
            shared = np.diff(found, prepend=0)
            out[out] = 100 * shared >= percent * (size[close] + size[one] - shared)
        return out

    return near


def spanning(n: int, near: Near) -> tuple[list[np.ndarray], np.ndarray]:
    """Links that connect all near items, fewer than n, and the items that item 0 does not reach."""
    rest, queue, links, late = np.arange(1, n), [0], [], None
    while len(rest):
        if not queue:
            late = rest if late is None else late
            queue, rest = [int(rest[0])], rest[1:]
            continue
        one = queue.pop()
        hit = near(one, rest)
        if hit.any():
            links.append(np.stack([np.full(hit.sum(), one), rest[hit]]))
            queue += rest[hit].tolist()
            rest = rest[~hit]
    return links, np.zeros(0, np.int64) if late is None else late


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each cell with more than one, from rows sorted by their first column."""
    held: list[pa.RecordBatch] = []  # of the last cell, which may go on in the next batch
    for batch in chain(batches, [None]):
        key = batch.column(0).to_numpy() if batch is not None else np.zeros(0, np.int64)
        if batch is not None and not len(key):
            continue
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        size = np.diff(np.append(start, len(key)))
        if held and len(key) and held[0].column(0)[0].as_py() == key[0]:
            held.append(batch.slice(0, size[0]))
            start, size = start[1:], size[1:]
        if held and (len(start) or batch is None):
            if sum(map(len, held)) > 1:
                yield pa.concat_batches(held)
            held = []
        for k in np.flatnonzero(size[:-1] > 1).tolist():
            yield batch.slice(start[k], size[k])
        if len(start):
            held = [batch.slice(start[-1], size[-1])]


def links_in_cells(near_of: Callable[[list[bytes], int], Near], percent: int):
    """From rows (key, cell, id, data) sorted by key and id: links a, b; and as ``late`` what the first row does not reach."""

    def found(rows: pa.RecordBatch) -> list[np.ndarray]:
        """Columns cell, whether it has late rows, a and b."""
        ids = rows.column(2).to_numpy()
        links, late = spanning(len(ids), near_of(rows.column(3).to_pylist(), percent))
        out = [np.stack([np.zeros_like(a), np.zeros_like(a), ids[a], ids[b]]) for a, b in links]
        if len(late) and rows.column(1)[0].is_valid:
            cell = np.full(len(late), rows.column(1)[0].as_py())
            out.append(np.stack([cell, np.ones_like(late), ids[late], np.zeros_like(late)]))
        return out

    def made(rows: list[np.ndarray]) -> pa.RecordBatch:
        cell, late, a, b = np.concatenate(rows, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(cell, mask=late == 0), pa.array(a), pa.array(b, mask=late > 0)],
                                          names=["late", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for rows in whole_cells(batches):
            held += found(rows)
            if len(held) >= STEP:
                yield made(held)
                held = []
        if held:
            yield made(held)

    return run


def links_within(rows: DataFrame, near_of: Callable[[list[bytes], int], Near], percent: int,
                 limit: int = CELL_BYTES) -> DataFrame:
    """Links a, b that connect all near rows (cell, id, data) of each cell, however many a cell holds.

    Cells above ``limit`` bytes are dealt out in blocks, each with a copy of
    the cell's first row.  Rows that it does not reach within their block are
    then compared with every block.  So a cell of rows alike costs no more
    than its size.
    """
    compare = links_in_cells(near_of, percent)

    def compared(dealt: DataFrame) -> DataFrame:
        return written(dealt.repartition("key").sortWithinPartitions("key", "id")
                       .mapInArrow(compare, "late long, a long, b long"), "cell-links")

    def blocks(total) -> F.Column:
        return F.ceil(total / F.lit(limit))

    large = written(rows.groupBy("cell").agg(F.sum(F.octet_length("data")).alias("total"), F.min("id").alias("first"))
                    .where(F.col("total") > limit).select("cell", "first", blocks(F.col("total")).alias("blocks")), "large-cells")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = rows.join(large, "cell", "left").withColumn("large", F.col("blocks").isNotNull())
    first = compared(dealt.select(
        "cell", "id", "data", "large", F.explode(F.when(~F.col("large"), F.array(F.lit(0).cast("long")))
                                                 .when(F.col("id") == F.col("first"), everywhere).otherwise(F.array(own))).alias("block"))
        .select(F.when(F.col("large"), F.xxhash64("cell", "block")).otherwise(F.col("cell")).alias("key"),
                F.when(F.col("large"), F.col("cell")).alias("cell"), "id", "data"))
    links = first.where("late is null").select("a", "b")
    late = first.where("late is not null").select(F.col("late").alias("cell"), F.col("a").alias("id"))
    if late.isEmpty():
        return links
    late = rows.join(late, ["cell", "id"])
    groups = late.groupBy("cell").agg(blocks(F.sum(F.octet_length("data"))).alias("groups"))
    late = late.join(groups, "cell").join(large, "cell").select(
        "cell", "id", "data", F.pmod(F.xxhash64("id", F.lit(1)), F.col("groups")).alias("group"), F.explode(everywhere).alias("block"))
    others = rows.join(large, "cell").join(groups, "cell").select(
        "cell", "id", "data", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"), own.alias("block"))
    again = others.unionByName(late).select(F.xxhash64("cell", "group", "block").alias("key"),
                                            F.lit(None).cast("long").alias("cell"), "id", "data")
    return links.unionByName(compared(again).select("a", "b"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, limit: int = CELL_BYTES) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row.

    Documents are linked if their sets of runs of ``words`` words have a
    Jaccard similarity of at least ``percent`` hundredths.  The component's id
    is the smallest doc_id reachable, and its document is kept.  Null texts
    and those without words are linked with nothing.  Rows without an id take
    part, but name no component unless nobody else does (then null).
    """
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"]])
    for name, kind in (("n_shingles", T.LongType()), ("digest", T.BinaryType()), ("data", T.BinaryType()),
                       ("bands", T.ArrayType(T.LongType()))):
        schema = schema.add(name, kind)
    rows = written(docs.mapInArrow(lambda batches: signed(batches, words), schema), "signatures")
    # Equal sets count once from here on.
    sets = written(rows.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("data").alias("data"), F.first("bands").alias("bands"))
        .withColumn("id", F.monotonically_increasing_id()), "distinct-sets")
    cells = sets.select(F.explode("bands").alias("cell"), "id", "data")
    maybe = written(connected_components(links_within(cells, near_by_signature, percent, limit)), "candidates")
    wanted = written(maybe.join(sets.select("id", "digest"), maybe["node"] == sets["id"]).select("digest", "id", "root"), "wanted-sets")
    blocks = min(MOST_BLOCKS, blocks_for(wanted.count()))
    sent = gathered(wanted.select("digest").mapInArrow(lambda b: wanted_prints(b, blocks), "block long, bits long"), blocks)
    full = (docs.select("text").mapInArrow(lambda b: full_sets(b, words, sent, blocks), "digest binary, data binary")
            .groupBy("digest").agg(F.first("data").alias("data")).join(wanted, "digest")
            .select(F.col("root").alias("cell"), "id", "data"))
    roots = connected_components(links_within(written(full, "full-sets"), near_by_set, percent, limit))
    members = sets.select("id", "digest", "first").join(roots, sets["id"] == roots["node"], "left").select(
        "digest", "first", F.coalesce("root", "id").alias("root"))
    ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rows.join(members.join(ids, "root").select("digest", "component_id"), "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
