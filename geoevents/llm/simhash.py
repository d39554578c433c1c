"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so fingerprints within ``distance`` bits agree in all but ``distance``
of any groups of segments.  Each choice of the groups left over is a grid;
only fingerprints that share a cell are compared, first by the lower bound,
then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.llm.components import connected_components
from geoevents.llm.frames import annotate, written

HASH_SEED = 42
#: Groups of segments; each holds 8 bits.
GROUPS = 8
LOW = 0x5555555555555555
#: Fingerprints of one cell that a task compares at a time.
CELL = 4096


def fingerprint(text: bytes, words: int) -> int:
    """Signed 64-bit SimHash of the runs of ``words`` words, repeats included."""
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(parts) - n + 1].tolist(), ends[n - 1:].tolist())], "<u8")
    bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Add ``fingerprint`` (long) of the whole text; no words give zero."""

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            return [pa.array([fingerprint(t or b"", words) for t in texts.cast(pa.binary()).to_pylist()],
                             pa.int64())]

        return compute

    return annotate(docs, "text", [T.StructField("fingerprint", T.LongType())], start)


def embedding(x: Column) -> Column:
    """Bit counts of the two-bit segments, each as that many low ones.

    In this form the Manhattan distance of two embeddings is the number of
    bits in which they differ.
    """
    low, high = x.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(LOW))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def embedded(x: np.ndarray) -> np.ndarray:
    low, high = x & LOW, (x >> 1) & LOW
    return low | high | ((low & high) << 1)


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs are within the distance: lower bound first, then exactly."""
    out = np.bitwise_count((embedded(a) ^ embedded(b)).view(np.uint64)) <= distance
    out[out] = np.bitwise_count((a[out] ^ b[out]).view(np.uint64)) <= distance
    return out


def linked(x: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect all near fingerprints of one cell, fewer than there are fingerprints."""
    out, rest, queue = [], x[1:], [x[0]]
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
            continue
        a = queue.pop()
        hit = near(np.broadcast_to(a, rest.shape), rest, distance)
        if hit.any():
            out.append(np.stack([np.full(hit.sum(), a), rest[hit]]))
            queue += rest[hit].tolist()
            rest = rest[~hit]
    return out


def links_in_cells(distance: int, limit: int):
    """Over rows (cell, fingerprint) sorted by cell: links a, b; a null b puts off a row of a large cell."""

    def compare(cell: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        size = np.diff(np.append(start, len(cell)))
        out = []
        for s, n in zip(start[size > 24].tolist(), size[size > 24].tolist()):
            out += linked(x[s:s + n], distance)
        small = np.repeat(size <= 24, size)
        left = np.repeat(start + size, size) - np.arange(len(cell)) - 1  # rows after this one in its cell
        for k in range(1, 24):
            at = np.flatnonzero(small & (left >= k))
            if not len(at):
                break
            hit = at[near(x[at], x[at + k], distance)]
            out.append(np.stack([x[hit], x[hit + k]]))
        a, b = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.nulls(pairs.shape[1], pa.int64()), pa.array(pairs[0], pa.int64()),
                                          pa.array(pairs[1], pa.int64())], names=["cell", "a", "b"])

    def put_off(cell: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(x), pa.nulls(len(x), pa.int64())],
                                          names=["cell", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = x = np.zeros(0, np.int64)
        large = None  # the cell whose rows are being put off
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            x = np.concatenate([x, batch.column(1).to_numpy()])
            if large is not None:
                n = np.searchsorted(cell != large, True)
                yield put_off(cell[:n], x[:n])
                cell, x = cell[n:], x[n:]
            if not len(cell):
                continue
            large, n = None, int(np.flatnonzero(cell == cell[-1])[0])
            if n:
                yield from compare(cell[:n], x[:n])
                cell, x = cell[n:], x[n:]
            if len(cell) > limit:
                large = cell[0]
                yield put_off(cell, x)
                cell, x = cell[:0], x[:0]
        if len(cell):
            yield from compare(cell, x)

    return run


def near_links(prints: DataFrame, distance: int, limit: int = CELL) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all within the distance.

    A cell with more than ``limit`` fingerprints is dealt again in blocks,
    and each pair of blocks is compared in a group of its own.
    """
    groups = max(GROUPS, distance + 4)
    width = -(-32 // groups) * 2
    masks = []
    for kept in combinations(range(groups), groups - distance):
        mask = sum(((1 << width) - 1) << (g * width) for g in kept) & (2**64 - 1)
        masks.append(F.lit(mask - 2**64 if mask >= 2**63 else mask))
    cells = (prints.select("fingerprint", embedding(F.col("fingerprint")).alias("e"),
                           F.explode(F.array(*masks)).alias("grid"))
             .select(F.xxhash64("grid", F.col("e").bitwiseAND(F.col("grid"))).alias("cell"), "fingerprint"))
    schema = "cell long, a long, b long"
    found = written(cells.repartition("cell").sortWithinPartitions("cell")
                    .mapInArrow(links_in_cells(distance, limit), schema), "near")
    late = found.where("b is null").select("cell", F.col("a").alias("fingerprint"))
    sizes = late.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(limit)).alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    late = (late.join(sizes, "cell").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                    "fingerprint"))
    late = (late.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(links_in_cells(distance, 1 << 40), schema))
    return found.unionByName(late).where("b is not null").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int, distance: int, limit: int = CELL) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are linked if their fingerprints differ in at most
    ``distance`` bits; the component's id is the smallest doc_id reachable
    over links.  Null and empty texts have fingerprint zero and are linked
    like any other.  Rows without an id take part, but name no component
    unless nobody else does (then null).
    """
    prints = written(add_fingerprints(docs.select("doc_id", "text"), words).select("doc_id", "fingerprint"),
                     "fingerprints")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(first.select("fingerprint"), distance, limit))
    members = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
