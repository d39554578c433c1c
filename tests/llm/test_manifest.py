"""Proofs of odd documents, each folded by itself."""

from hashlib import sha256

from pyspark.sql import functions as F

from geoevents.llm.manifest import prove_documents


def test_proofs_hold_for_equal_copies_only(spark, odd_documents):
    many = spark.range(2000).select((F.col("id") + 100).alias("doc_id"), F.lit("big").alias("source"), F.col("id").cast("string").alias("text"))
    docs = odd_documents.unionByName(many, allowMissingColumns=True)
    changed = F.col("doc_id") % 7 == 3
    docs = docs.withColumn("copy", F.when(changed, F.concat(F.coalesce("text", F.lit("")), F.lit("!"))).otherwise(F.col("text")))
    rows = prove_documents(docs, "copy").collect()
    assert len(rows) == docs.count() and len({r.root for r in rows}) == 1
    assert all((r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 7 != 3) for r in rows)
    assert sorted(len({r.subroot for r in rows if r.doc_id in ids}) for ids in (range(100, 2100), range(0, 12))) == [1, 2]


def test_one_document_is_its_own_root(spark, no_documents):
    one = spark.createDataFrame([(5, "a\nb", None, "é", 3)], no_documents.schema)
    (row,) = prove_documents(one).collect()
    leaf = sha256("1:52:é-1:33:a\nb".encode()).hexdigest()
    assert (row.leaf, row.subroot, row.root, row.folded_root, row.proof) == (leaf, leaf, leaf, leaf, [])


def test_no_documents(no_documents):
    assert prove_documents(no_documents).count() == 0
