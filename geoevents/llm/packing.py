"""Packing of tokenised documents into training sequences of limited size.

Vector bin packing: a sequence has room for so many tokens, segments and
loss-bearing tokens at once.  The next segment is the waiting one whose
demands, as a vector, have the largest dot product with the room left, so a
sequence short of one resource takes segments that need little of it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.llm.frames import BATCH_BYTES, slices

VOCABULARY = "byte_bpe_50k.tiktoken"
END_ID = 1
#: The vocabulary's own mark, one token wherever a text holds it.
MARK, MARK_ID = "<|endoftext|>", np.array([50256], "<u4").tobytes()
#: The vocabulary's own rule for cutting text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers.
REMEMBERED = 400_000
#: Waiting segments among which the best is chosen.
WAITING = 256

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType())])


class Encoder:
    """Text to token ids, as little-endian 32-bit bytes.

    Text is cut before each single space, where the vocabulary's split rule
    always cuts too, and ids of frequent cuts are remembered.  A text in
    which a space comes before other white space is encoded as a whole.
    """

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={})
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        return MARK_ID.join(map(self.unmarked, text.split(MARK)))

    def unmarked(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not rest:
            return self.whole(text)
        known = self.known
        try:
            return self.whole(first) + b"".join([known[w] for w in rest])
        except KeyError:
            pass
        if any(not w or w[0].isspace() for w in rest):
            return self.whole(text)
        if len(known) > REMEMBERED:
            known.clear()
        for w in rest:
            if w not in known:
                known[w] = self.whole(" " + w)
        return self.whole(first) + b"".join([known[w] for w in rest])


class Packer:
    """Fills one sequence after another from the segments that wait.

    A segment is [doc_id, start, ids, loss per token, tokens of its document].
    A sequence with room but no fitting segment takes the front of one.  One
    that stays short, for lack of room for segments or loss or at the very
    end, is cut back to a power of two; the rest waits again.
    """

    def __init__(self, tokens: int, segments: int, loss: int, first_id: int):
        self.limits = np.array([tokens, segments, loss], float)
        self.next_id = first_id
        self.waiting: list[list] = []

    def add(self, segment: list) -> Iterator[list]:
        doc_id, start, ids, loss, total = segment
        full = int(self.limits[0])
        while len(ids) >= full and loss * full <= self.limits[2]:
            yield [doc_id, start, ids[:full], total, self.next_id, 0]
            self.next_id += 1
            start, ids = start + full, ids[full:]
        if len(ids):
            self.waiting.append([doc_id, start, ids, loss, total])
        if len(self.waiting) >= 2 * WAITING:
            yield from self.pack(WAITING)

    def demands(self, items: list[list]) -> np.ndarray:
        return np.array([[len(s[2]), 1, s[3] * len(s[2])] for s in items], float).reshape(-1, 3)

    def pack(self, leave: int) -> Iterator[list]:
        """Whole sequences, until at most ``leave`` segments wait."""
        items, need = self.waiting, self.demands(self.waiting)
        free = np.ones(len(items), bool)
        weight = need.mean(axis=0) / self.limits**2 if items else None
        while np.count_nonzero(free) > leave:
            room, chosen, tails = self.limits.copy(), [], []
            while room[0] >= 1 and room[1] >= 1:
                score = np.where(free, need @ (weight * room / self.limits), -1)
                fitting = np.where((need <= room).all(axis=1), score, -1)
                if fitting.max() >= 0:
                    score = fitting
                elif room[2] < 1:
                    score = np.where(need[:, 2] == 0, score, -1)
                i = int(np.argmax(score))
                if score[i] < 0:
                    break
                doc_id, start, ids, loss, total = items[i]
                n = int(min(len(ids), room[0], room[2] // loss if loss else room[0]))
                free[i] = False
                chosen.append([doc_id, start, ids[:n], loss, total])
                if n < len(ids):
                    tails.append([doc_id, start + n, ids[n:], loss, total])
                room -= [n, 1, n * loss]
            filled = int(self.limits[0] - room[0])
            size = filled if room[0] < 1 else 1 << (filled.bit_length() - 1)
            at = 0
            for doc_id, start, ids, loss, total in chosen:
                n = min(len(ids), size - at)
                if n:
                    yield [doc_id, start, ids[:n], total, self.next_id, at]
                if n < len(ids):
                    tails.append([doc_id, start + n, ids[n:], loss, total])
                at += n
            self.next_id += 1
            if tails:
                items += tails
                need = np.vstack([need, self.demands(tails)])
                free = np.append(free, np.ones(len(tails), bool))
        self.waiting = [s for s, f in zip(items, free) if f]


def vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file's bytes, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def pack_documents(docs: DataFrame, tokens: int = 2048, segments: int = 512,
                   loss_tokens: int | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise each document and pack the ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's ids, ``doc_tokens``, ``sequence_id``, ``offset`` there and the
    ``ids`` (little-endian unsigned 32-bit).  Each document ends in END_ID.  A
    null text is an empty one; repeated rows are packed once each.  Pieces
    never leave their task, so nothing is shuffled.  ``loss_tokens`` limits
    the loss-bearing tokens of a sequence (all tokens unless given).  If
    the documents have a column ``loss_share``, it says what share of a
    document's tokens bears loss: prompts of instruction data bear none.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    words = docs.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))  # under 1 MB
    share = F.lit(1.0)
    if "loss_share" in docs.columns:
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("loss_share", F.lit(1.0))))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"),
                       share.cast("double").alias("share"))
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(words.value)
        packer = Packer(tokens, segments, loss_tokens or tokens, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch, 1):
                out = []
                for doc_id, text, loss in zip(*(c.to_pylist() for c in part.columns)):
                    ids = np.frombuffer(encode(text or "") + end, "<u4")
                    out += packer.add([doc_id, 0, ids, loss, len(ids)])
                yield table(out)
        yield table(list(packer.pack(0)))

    return rows.mapInArrow(run, PIECES)


def table(pieces: list[list]) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*pieces) if pieces else [()] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
         pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
         pa.array([x.tobytes() for x in ids], pa.binary())], names=PIECES.names)
