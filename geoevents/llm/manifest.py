"""Merkle manifest of a dataset: proves each document against one digest.

Documents are leaves in a tree per source, and the roots of these trees are
leaves of one more.  Every three neighbours have a parent.  Leaves are dealt
out in blocks that are whole subtrees.  A block derives the digests inside it
itself; of the rest it needs only those beside its own path to the root, which
it fetches once for all its proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from geoevents.llm.frames import written

RUN = 3
#: Levels of the subtree that one block holds.
LEVELS = 6
BLOCK = RUN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document's fields, each as its length in bytes and its value, or ``-`` for null."""
    fields = [replaced.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.when(f.isNull(), "-").otherwise(
        F.concat(F.octet_length(f).cast("string"), F.lit(":"), f)) for f in fields]).cast("binary"), 256)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``place``, from 0 in each ``tree`` by ``order``, and ``size``, the rows of their tree.

    Rows are dealt out by ranges, so that a tree of any size spreads over
    many tasks; equal rows are told apart by where they were read.
    """
    sort = ["tree", *order, "read"]
    rows = written(rows.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*sort)
                   .sortWithinPartitions(*sort).withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("row", 33)
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return rows.withColumn("part", part).join(parts, ["tree", "part"]).withColumn(
        "place", F.col("row") + F.col("shift")).drop("read", "row", "part", "shift")


def depth(size: Column) -> Column:
    """Levels above the leaves of a tree: the least d with RUN ** d >= size."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(39)), lambda k: F.when(F.pow(F.lit(float(RUN)), k) < size, 1).otherwise(0))
    return F.aggregate(steps, F.lit(0), lambda a, x: a + x)


def layers(leaves: list[str], levels: int) -> list[list[str]]:
    """The digests of a subtree, level by level."""
    out = [leaves]
    for _ in range(levels):
        out.append([digest(out[-1][i:i + RUN]) for i in range(0, len(out[-1]), RUN)])
    return out


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block, at most BLOCK and one, from rows sorted by tree and block."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["tree"], row["block"]) != (held[0]["tree"], held[0]["block"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All digests above the nodes of each block, up to LEVELS levels."""
    for rows in blocks(batches):
        own = rows[0]
        up = layers([r["digest"] for r in rows], min(LEVELS, own["depth"] - own["level"]))
        made = [(own["tree"], own["level"] + k, own["block"] * RUN ** (LEVELS - k) + i, d, own["depth"])
                for k, layer in enumerate(up) if k for i, d in enumerate(layer)]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*made) if made else [[]] * 5, [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int32()])],
            names=["tree", "level", "place", "digest", "depth"])


NODE = "tree string, level int, place long, digest string, depth int"


def tree_nodes(leaves: DataFrame, inner: bool = False) -> DataFrame:
    """The nodes of all trees (tree, level, place, digest, depth), from the blocks' own roots upwards.

    With ``inner``, leaves and all that lies between them and the blocks'
    roots are there too.  The root of a tree is its node at level ``depth``.
    """
    nodes, level = leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "depth"), 0
    kept = nodes if inner else nodes.where("depth = 0")
    while True:
        below = nodes.where((F.col("level") == level) & (F.col("depth") > level))
        grown = (below.withColumn("block", F.expr(f"place div {BLOCK}")).repartition("tree", "block")
                 .sortWithinPartitions("tree", "block", "place").mapInArrow(parents, NODE))
        if not inner and not level:
            grown = grown.where(F.col("level") == F.least(F.lit(LEVELS), "depth"))
        nodes, level = written(grown, "tree-nodes"), level + LEVELS
        kept = kept.unionByName(nodes)
        if nodes.where(F.col("depth") > level).isEmpty():
            return kept


def beside(paths: DataFrame, nodes: DataFrame, lowest: int) -> DataFrame:
    """Add ``beside``: the digests next to the way from each node (tree, place, at level ``lowest``) to the root.

    Each digest carries its level and its distance from the own node within its run.
    """
    own = F.floor(F.col("place") / F.pow(F.lit(float(RUN)), F.col("level") - lowest)).cast("long")
    wanted = (paths.where(F.col("depth") > lowest)
              .select("tree", F.col("place").alias("at"), "place", F.explode(F.sequence(F.lit(lowest), F.col("depth") - 1)).alias("level"))
              .withColumn("own", own).withColumn("step", F.explode(F.array(*[F.lit(k) for k in range(1 - RUN, RUN) if k])))
              .withColumn("place", F.col("own") + F.col("step"))
              .where(f"place >= 0 and place div {RUN} = own div {RUN}"))
    found = (wanted.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
             .groupBy("tree", F.col("at").alias("place"))
             .agg(F.sort_array(F.collect_list(F.struct("level", "step", "digest"))).alias("beside")))
    return paths.join(found, ["tree", "place"], "left")


def steps(found: list[dict] | None, lowest: int, depth: int) -> list[tuple[list[str], list[str]]]:
    """For each level the digests before and after the own node."""
    out: list[tuple[list[str], list[str]]] = [([], []) for _ in range(lowest, depth)]
    for x in found or []:
        out[x["level"] - lowest][x["step"] > 0].append(x["digest"])
    return out


def folded(own: str, way: list[tuple[list[str], list[str]]]) -> str:
    for before, after in way:
        own = digest([*before, own, *after])
    return own


def proofs(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row per leaf; the first row of each block carries what lies beside the block's own path."""
    for head, *rows in blocks(batches):
        lowest = min(LEVELS, head["depth"])
        inside = layers([r["digest"] for r in rows], lowest)
        source, top = steps(head["beside"], lowest, head["depth"]), steps(head["above"], 0, head["top_depth"])
        subroot = folded(inside[-1][0], source)
        root, rest = folded(subroot, top), [d for before, after in source + top for d in before + after]
        out = []
        for i, row in enumerate(rows):
            way = []
            for layer in inside[:lowest]:
                run = i - i % RUN
                way.append((layer[run:i], layer[i + 1:run + RUN]))
                i //= RUN
            out.append((row["digest"], subroot, root, [d for before, after in way for d in before + after] + rest,
                        folded(row["received"], way + source + top)))
        names = ["leaf", "subroot", "root", "proof", "folded_root"]
        kinds = [pa.string()] * 3 + [pa.list_(pa.string()), pa.string()]
        ids = pa.array([r["doc_id"] for r in rows], id_type)
        yield pa.RecordBatch.from_arrays([ids, *[pa.array(x, t) for x, t in zip(zip(*out), kinds)]], names=["doc_id", *names])


def prove_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """A proof for every document, checked against a received copy of its text.

    Per row: ``doc_id``, ``leaf`` (digest of doc_id, source, lang, n_chars and
    text), ``subroot`` of its source, ``root`` of the dataset, ``proof`` (the
    digests beside its path, from the leaf up, left to right) and
    ``folded_root``, which the proof gives for the text in column
    ``received``; the copy is sound if it equals ``root``.  Leaves are ordered
    by doc_id, trees by source, nulls first.  Repeated rows are leaves of
    their own, next to each other.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = placed(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"),
                                leaf_digest(text=F.col(received)).alias("received")), ["doc_id", "digest"])
    leaves = written(leaves.withColumn("depth", depth(F.col("size"))), "leaves")
    nodes = tree_nodes(leaves)
    roots = nodes.where("level = depth").select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    roots = placed(roots, ["source"]).withColumn("top_depth", depth(F.col("size")))
    tops = roots.withColumnRenamed("top_depth", "depth")
    tops = beside(tops, tree_nodes(tops, inner=True), 0).select(
        F.col("source").alias("tree"), F.col("beside").alias("above"), F.col("depth").alias("top_depth"))
    block = F.expr(f"place div {BLOCK}")
    firsts = leaves.where(F.col("place") % BLOCK == 0).select("tree", block.alias("place"), "depth")
    heads = beside(firsts, nodes, LEVELS).join(tops, "tree").withColumn("block", F.col("place")).withColumn(
        "place", F.lit(-1).cast("long"))
    rows = leaves.withColumn("block", block).drop("size").unionByName(heads, allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType
    id_type = to_arrow_type(kind)
    return (rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
            .mapInArrow(lambda batches: proofs(batches, id_type), f"doc_id {kind.simpleString()}, leaf string, subroot string, root string, proof array<string>, "
                                "folded_root string"))
