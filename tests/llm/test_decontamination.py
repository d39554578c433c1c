"""Benchmark passages against every window compared one by one."""

import re

from geoevents.llm.decontamination import find_benchmark_passages
from tests.llm.conftest import prose

ITEMS = [(1, prose(50, 30)), (2, prose(51, 10)), (3, prose(52, 4)), (10, prose(50, 30)), (4, None), (5, "--"), (None, prose(53, 12))]


def words(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text):
    own, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        w = words(passage)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    items |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(items)


def test_hits_equal_brute_force_in_one_pass_and_in_blocks(spark, odd_documents):
    part = prose(50, 30).split()
    texts = [prose(50, 30).upper(), "é" + prose(51, 10), "x. " + "; ".join(part[5:17]) + " y", " ".join(part[5:14]),
             prose(52, 4) + "!", prose(53, 12), " ".join(part[:12] + ["gap"] + part[15:]), prose(51, 10) + "é"]
    docs = odd_documents.unionByName(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"),
                                     allowMissingColumns=True)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (1 << 20, 150):
        rows = find_benchmark_passages(docs, benchmark, size).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r.n_words, r.n_hit, r["items"]) == brute(r.text)
            assert r.n_hit == sum(b - a for a, b in r.hit_spans)


def test_empty_tables(spark, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(no_documents, none).count() == 0
    one = spark.createDataFrame([(1, prose(1, 20))], "doc_id long, text string")
    assert find_benchmark_passages(one, none).first().n_hit == 0
