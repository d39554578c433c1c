"""Packing: exact ids, gapless sequences and the limits."""

import os

import numpy as np
from tokenizers import Tokenizer

from geoevents.llm.packing import END_ID, pack_documents


def test_pieces_are_the_documents_ids(odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = ["a <|endoftext|> b", " <|endoftext|><|endoftext|>", "x<|endoftext|>  y <|endoftext|", "<|endoftext|>"]
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    docs = docs.union(docs.sparkSession.createDataFrame(list(enumerate(marked, 100)), docs.schema))
    pieces = pack_documents(docs).toPandas().sort_values(["doc_id", "start"])
    got = {k: np.frombuffer(b"".join(g.ids), "<u4").tolist() for k, g in pieces.groupby("doc_id")}
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [END_ID] for r in docs.collect()}
    assert got == want
    for _, g in pieces.sort_values("offset").groupby("sequence_id"):
        n = int(g.length.sum())
        assert g.offset.tolist() == np.append(0, g.length.cumsum())[:-1].tolist()
        assert n == 2048 or n & (n - 1) == 0 and n < 2048


def test_limits_on_segments_and_loss_hold_together(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 40), float(i % 3) / 2) for i in range(400)],
                                 "doc_id long, text string, loss_share double")
    pieces = pack_documents(docs, tokens=256, segments=6, loss_tokens=100).toPandas()
    share = pieces.doc_id % 3 / 2
    by = pieces.assign(loss=share * pieces.length).groupby("sequence_id").agg({"length": ["sum", "size"], "loss": "sum"})
    assert by["length"]["sum"].max() <= 256 and by["length"]["size"].max() <= 6 and by["loss"]["sum"].max() <= 100
    assert pieces.groupby("doc_id").length.sum().equals(pieces.groupby("doc_id").doc_tokens.first().rename("length"))


def test_no_documents(no_documents):
    assert pack_documents(no_documents).count() == 0
