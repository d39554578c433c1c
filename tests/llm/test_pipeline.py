"""Stages of the corpus pipeline on rows made up for the tests."""

import corpus_pipeline
from tests.llm.conftest import DOCUMENTS, prose


def test_one_row_of_each_group_stays(spark, no_documents):
    copy, other = prose(1, 80), prose(2, 80)
    rows = [(1, copy), (1, copy), (1, copy), (2, copy), (2, other), (None, other), (None, prose(3, 80)), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], DOCUMENTS).selectExpr("*", "1 as row_number")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted(["", copy, other, prose(3, 80)])
    assert corpus_pipeline.drop_near_duplicates(spark, no_documents, "").count() == 0
