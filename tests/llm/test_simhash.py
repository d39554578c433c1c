"""Fingerprints bit by bit, and groups against all pairs."""

import re

import xxhash
from pyspark.sql import functions as F

from geoevents.llm.components import connected_components
from geoevents.llm.simhash import near_duplicates, near_links
from tests.llm.conftest import prose


def fingerprint(text, k=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    n = min(k, len(w))
    h = [xxhash.xxh64_intdigest(" ".join(w[i:i + n]).encode(), 42) for i in range(len(w) - n + 1)] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(prints, distance):
    root = dict(zip(prints, prints))
    def find(a):
        while root[a] != a:
            a = root[a]
        return a
    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (a ^ b).bit_count() <= distance:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {a: find(a) for a in keys}


def test_groups_equal_all_pairs(spark, odd_documents):
    near = [(200 + i, " ".join(prose(9, 400).split()[:400 - i])) for i in range(30)]
    docs = odd_documents.unionByName(spark.createDataFrame(near, "doc_id long, text string"), allowMissingColumns=True)
    source = docs.select("doc_id", "text").collect()
    prints = [fingerprint(r.text) for r in source]
    root, ids = groups(set(prints), 4), {}
    for r, p in zip(source, prints):
        ids.setdefault(root[p], []).append(r.doc_id)
    want = sorted((str(r.doc_id), p, min(x for x in ids[root[p]] if x is not None)) for r, p in zip(source, prints))
    for limit in (4096, 3):
        rows = near_duplicates(docs, 4, 4, limit).collect()
        assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in rows) == want


def test_links_connect_fingerprints_at_the_greatest_distance(spark):
    bits = [0, 0b1111, 0b1111 << 60, (0b1111 << 60) | 0b1010 << 20, 1 << 10 | 1 << 30 | 1 << 50 | 1 << 63, 0xFFFF << 24]
    signed = [b - 2**64 if b >= 2**63 else b for b in bits]
    rows = near_links(spark.createDataFrame([(b,) for b in signed], "fingerprint long"), 4).collect()
    assert {frozenset((r.a % 2**64, r.b % 2**64)) for r in rows} >= {
        frozenset((0, bits[1])), frozenset((bits[2], bits[3])), frozenset((0, bits[4]))}
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 4 for r in rows)


def test_long_chains_and_stars_have_one_root(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1000, 1500).select(F.col("id").alias("a"), F.lit(1499).cast("long").alias("b"))
    rows = connected_components(chain.union(star)).collect()
    assert {r.node: r.root for r in rows} == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1500)}


def test_no_documents(no_documents):
    assert near_duplicates(no_documents, 4, 4).count() == 0
