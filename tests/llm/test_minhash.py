"""Groups of similar documents against all pairs of full sets."""

import numpy as np
import pytest

from geoevents.llm.minhash import BANDS, ROWS, estimated, minima, packed, similar_documents
from tests.llm.conftest import prose


def shingles(text, k):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
    n = min(k, len(words))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if words else frozenset()


def expected(rows, k, percent=80):
    sets = [shingles(r.text, k) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * (len(a) + len(sets[j]) - shared) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    return sorted(((r.doc_id, len(s), ids[g], r.doc_id == ids[g]) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("limit", [16 << 20, 2000])
def test_groups_equal_all_pairs(spark, odd_documents, limit):
    """Chains of texts that lose words one by one, also where a cell is dealt out in blocks."""
    chains = [(200 + 100 * c + i, " ".join(prose(20 + c, 90).split()[i:i + 60])) for c in range(3) for i in range(0, 30, 1 + c)]
    docs = odd_documents.unionByName(spark.createDataFrame(chains, "doc_id long, text string"), allowMissingColumns=True)
    got = sorted(map(tuple, similar_documents(docs, 2, 80, limit).collect()), key=str)
    assert got == expected(docs.select("doc_id", "text").collect(), 2)


def test_estimates_follow_similarity():
    rng = np.random.default_rng(1)
    for shared in (0, 500, 800, 950, 1000):
        both, a, b = (rng.integers(0, 1 << 63, n, np.uint64) for n in (shared, 1000 - shared, 1000 - shared))
        one, two = (packed(minima(np.concatenate([both, x]))[None]) for x in (a, b))
        true = shared / (2000 - shared)
        assert abs(estimated(one, two)[0] - true) < 5 * (1 / (BANDS * ROWS)) ** 0.5
        assert shared < 1000 or estimated(one, two)[0] == 1


def test_no_documents(no_documents):
    assert similar_documents(no_documents, 2).count() == 0
