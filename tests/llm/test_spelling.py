"""Variants of small word lists, with filters in one and in several passes."""

import pytest

from geoevents.llm.spelling import LEAST_BLOCKS, spelling_variants, words_of

#: Made-up word counts; "colour" and its neighbours form a chain of forms.
WORDS = {"colours": 400, "coulours": 30, "coulour": 2, "coulourss": 3, "colors": 5, "colouré": 2, "x" * 3000: 2, "x" * 3001: 20,
         "x" * 3003: 2, "aabbaabb": 2, "aabbabb": 2, "lonely": 9, "once": 1}


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("most", [1 << 21, LEAST_BLOCKS])
def test_variants_equal_all_pairs(spark, most):
    rows = [(w,) for w, n in WORDS.items() for _ in range(n)] + [(None,), (None,), ("no word",), ("no word",)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string"), 6, 2, 10, most).collect()}
    words = {w: n for w, n in WORDS.items() if n > 1}
    near = {w: [x for x in words if differ_by_one(w, x)] for w in words}
    best = {w: min(x, key=lambda v: (-words[v], v)) for w, x in near.items() if x}
    forms = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    assert got == {w: (forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}
    assert got["coulour"][:2] == ("coulours", "colours")


def test_words_are_whole_runs_of_letters(spark, odd_documents, no_documents):
    docs = spark.createDataFrame([(1, "Ünï-CODE, code2go ÀB×c ābc"), (2, None), (None, "x")], "doc_id long, text string")
    assert [tuple(r) for r in words_of(docs).collect()] == [
        (1, "Ünï"), (1, "code"), (1, "code"), (1, "go"), (1, "Àb×c"), (1, "bc"), (None, "x")]
    assert {r.word for r in words_of(docs, 4).collect()} == {"code", "Àb×c"}
    assert spelling_variants(words_of(odd_documents)).count() > 0
    assert spelling_variants(words_of(no_documents)).count() == 0
