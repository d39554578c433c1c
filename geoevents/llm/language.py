"""Language of a text, by sparse multinomial logistic regression.

Features are the TF-IDF weights of hashed character runs of one to three.
The weights are trained with the follow-the-regularised-leader rule under an
elastic-net penalty, which leaves most of them zero; a temperature fitted on
held-back examples then turns scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.llm.frames import annotate

#: Hashed features.
BUCKETS = 1 << 16
#: Labelled texts per language that the weights are fitted on, on average.
SAMPLE = 500
UNKNOWN = "und"

FACTORS = [np.uint32(x) for x in (2654435761, 2246822519, 3266489917)]
#: ASCII to letter codes, both cases alike; all else counts as a gap.
LETTERS = np.zeros(128, np.uint32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


def grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed character runs of one, two and three at every place, and where each text starts and ends."""
    codes = np.frombuffer("\n\n".join([*texts, ""]).lower().encode("utf-32-le", "replace"), np.uint32)
    lengths = np.array([len(t) if t.isascii() else len(t.lower()) for t in texts], np.int64)
    ends = np.cumsum(lengths + 2) - 2
    codes = np.where(codes < 128, LETTERS[np.minimum(codes, 127)], codes)
    shift = np.uint32(16)
    one = codes * FACTORS[0]
    two = one[:-1] + codes[1:] * FACTORS[1]
    three = two[:-1] + codes[2:] * FACTORS[2]
    return [(h[:len(three)] ^ (h[:len(three)] >> np.uint32(15))) * FACTORS[1] >> shift
            for h in (one, two, three)], ends - lengths, ends


@dataclass
class LanguageModel:
    """Languages, a weight per feature and language, intercepts and the temperature."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        runs, starts, ends = grams(texts)
        values = self.weights[runs[0]] + self.weights[runs[1]] + self.weights[runs[2]]
        values = np.vstack([values, np.zeros((1, values.shape[1]), values.dtype)])
        sums = np.add.reduceat(values, np.stack([starts, ends], 1).ravel(), axis=0, dtype=float)[::2]
        mean = sums / np.maximum(ends - starts, 1)[:, None]
        return softmax((mean + self.intercepts) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of one text and their share of its character runs."""
    runs, starts, ends = grams([text])
    found = np.bincount(np.concatenate([r[starts[0]:ends[0]] for r in runs]), minlength=BUCKETS)
    at = np.flatnonzero(found)
    return at.astype(np.int32), (found[at] / max(1, ends[0] - starts[0])).astype(np.float32)


def document_frequencies(labelled: DataFrame) -> np.ndarray:
    """In how many of all the texts each feature occurs; at the end the number of texts."""

    def run(batches):
        total, seen = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS, bool)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                runs, starts, ends = grams([text])
                for r in runs:
                    seen[r[starts[0]:ends[0]]] = True
                total[:-1] += seen
                total[-1] += 1
                seen[:] = False
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], names=["feature", "n"])

    rows = labelled.select("text").mapInArrow(run, "feature long, n long")
    out = np.zeros(BUCKETS + 1)
    for feature, n in rows.groupBy("feature").agg(F.sum("n")).collect():  # BUCKETS + 1 rows at most
        out[feature] = n
    return out


def labelled_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language, chosen by a hash of the text."""
    total = dict(labelled.groupBy("lang").count().collect())
    if not total:
        return labelled
    share = F.create_map(*[F.lit(x) for lang, n in total.items() for x in (lang, per_language / n)])
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)


def train(labelled: DataFrame, per_language: int = SAMPLE, epochs: int = 4, alpha: float = 2.0,
          beta: float = 1.0, l1: float = 0.002, l2: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit a model on rows (text, lang), both not null.

    Document frequencies cover all rows.  The weights are fitted on about
    ``per_language`` rows of each language, which bounds what the driver
    holds; a fifth of them are held back to fit the temperature.
    """
    frequency = document_frequencies(labelled)
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    def run(batches):
        for batch in batches:
            made = [counts(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([a for a, _ in made], pa.list_(pa.int32())),
                 pa.array([b for _, b in made], pa.list_(pa.float32()))], names=["lang", "at", "tf"])

    sample = (labelled_sample(labelled, per_language).select("text", "lang")
              .mapInArrow(run, "lang string, at array<int>, tf array<float>").toPandas())
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    rows = [(languages.index(g), np.append(a, BUCKETS), np.append(t * idf[a], 1.0))
            for g, a, t in zip(sample["lang"], sample["at"], sample["tf"])]
    rng = np.random.default_rng(seed)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    held, rows = rows[:len(rows) // 5], rows[len(rows) // 5:]
    z = np.zeros((BUCKETS + 1, len(languages)))
    n = np.zeros_like(z)

    def weights(a):
        short = -(z[a] - np.sign(z[a]) * l1) / ((beta + np.sqrt(n[a])) / alpha + l2)
        return np.where(np.abs(z[a]) <= l1, 0.0, short)

    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            lang, at, x = rows[i]
            w = weights(at)
            p = softmax(x @ w)
            p[lang] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    scores = np.array([x @ w[at] for _, at, x in held or rows])
    truth = np.array([lang for lang, _, _ in held or rows])
    steps = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in steps]
    return LanguageModel(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1],
                         float(steps[int(np.argmin(loss))]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, from the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is
    every text if the model has learned no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS weights per language
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    def start():
        model = sent.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            whole = [t or "" for t in texts.to_pylist()]
            known = np.array([any(map(str.isalpha, t)) for t in whole]) & bool(model.languages)
            p = model.probabilities(whole)
            best = p.argmax(axis=1)
            return [pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, p.max(axis=1), 0.0))]

        return compute

    return annotate(docs, "text", fields, start)
