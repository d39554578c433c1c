"""Small tables that the corpus tests build; all texts, people and credentials are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abcdefghiklmnoprstuvw") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, long, repeated and strange texts, nulls in every column, and a clashing extra column."""
    texts = [None, "", " ", "\n\n", "12345 --- !!!", "é", "Ünï " * 3000, "x" * 300_000, prose(1, 60), prose(1, 60),
             prose(1, 60).upper(), "a  b \n c\t\td   e", "<|endoftext|> tail", "\U0001f600 smile", prose(2, 5000)]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", None) for i, t in enumerate(texts)]
    rows += [(8, prose(1, 60), "en", "s", 1), (None, prose(1, 60), None, None, None)]
    return (spark.createDataFrame(rows, DOCUMENTS)
            .selectExpr("*", "'kept' as SCORE", "1 as secrets", "2 as fingerprint", "3 as n_words"))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
