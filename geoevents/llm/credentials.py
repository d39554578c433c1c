"""Secrets in texts: fixed rules, and formats learned from what the rules find.

The values that the rules find are labelled credentials.  A prefix tree of
their character classes is merged, state by state, wherever the statistics
of two states are compatible.  The resulting probabilistic automaton of each
kind then scores every long token, against one learned from ordinary tokens.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.llm.frames import annotate, slices, written

#: Kinds of span by rank; ``format`` is what only the automata find.
KINDS = ["assign", "access", "hex", "format"]
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # a run is taken whole, so shorter ones need no match
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CLASSES = str.maketrans({c: k for k, s in {
    "0": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}.items()
    for c in s})
#: Documents that labelled credentials are taken from, on average, and credentials of one kind.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_VALUES = 400
#: Log-probability of a step that an automaton has never seen.
UNSEEN = math.log(1e-4)

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("rank", T.IntegerType()),
                                  T.StructField("end", T.LongType())]))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, rank of the kind, end) that the fixed rules find."""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return out


@dataclass
class Automaton:
    """States with counts of visits, ends and steps; state 0 is the start."""

    visits: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])
    steps: list[dict[str, int]] = field(default_factory=lambda: [{}])
    after: list[dict[str, int]] = field(default_factory=lambda: [{}])
    least: float = 0.0

    def add(self, value: str) -> None:
        state = 0
        for c in value:
            self.visits[state] += 1
            self.steps[state][c] = self.steps[state].get(c, 0) + 1
            if c not in self.after[state]:
                self.after[state][c] = len(self.visits)
                self.visits.append(0)
                self.ends.append(0)
                self.steps.append({})
                self.after.append({})
            state = self.after[state][c]
        self.visits[state] += 1
        self.ends[state] += 1

    def compatible(self, a: int, b: int, bound: float) -> bool:
        """Whether no frequency differs by more than the Hoeffding bound, here and further on."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if most >= 1:
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for c in self.steps[a].keys() | self.steps[b].keys():
                if abs(self.steps[a].get(c, 0) / n - self.steps[b].get(c, 0) / m) > most:
                    return False
                if c in self.after[a] and c in self.after[b]:
                    pairs.append((self.after[a][c], self.after[b][c]))
        return True

    def fold(self, a: int, b: int) -> None:
        """Add the subtree b to the automaton at a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, n in self.steps[b].items():
                self.steps[a][c] = self.steps[a].get(c, 0) + n
                if c in self.after[a]:
                    pairs.append((self.after[a][c], self.after[b][c]))
                else:
                    self.after[a][c] = self.after[b][c]

    def score(self, value: str) -> float:
        """Mean log-probability of the steps."""
        state, total = 0, 0.0
        for c in value:
            n = self.steps[state].get(c)
            if n is None:
                total += UNSEEN
                state = 0
            else:
                total += math.log(n / self.visits[state])
                state = self.after[state][c]
        return total / max(1, len(value))


def learn(values: list[str], alpha: float = 0.05) -> Automaton:
    """The automaton of some values, with the score that a twentieth of them fall below."""
    made = Automaton()
    classes = [v.translate(CLASSES) for v in values]
    for v in classes:
        made.add(v)
    bound = math.sqrt(0.5 * math.log(2 / alpha))
    settled, frontier = [0], [(0, c) for c in sorted(made.after[0])]
    while frontier:
        frontier.sort(key=lambda x: -made.visits[made.after[x[0]][x[1]]])
        parent, c = frontier.pop(0)
        state = made.after[parent][c]
        if state in settled:
            continue
        match = next((s for s in settled if made.compatible(s, state, bound)), None)
        if match is None:
            settled.append(state)
        else:
            made.after[parent][c] = match
            made.fold(match, state)
        known = set(settled)
        frontier = [(s, c) for s in settled for c in sorted(made.after[s]) if made.after[s][c] not in known]
    made.least = sorted(map(made.score, classes))[len(classes) // 20]
    return made


def learn_formats(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                  values: int = SAMPLE_VALUES) -> dict[str, Automaton]:
    """Automata of each kind of credential and of ordinary tokens (``word``).

    They learn from about ``documents`` documents, chosen by a hash of the
    text, and at most ``values`` distinct values of a kind.  A kind with
    fewer than 20 has no automaton.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, 0):
                found = set()
                for text in part.column(0).to_pylist():
                    spans = rule_spans(text)
                    for start, rank, end in spans:
                        value = text[start:end]
                        found.add((KINDS[rank], ASSIGN.match(value)[2] if rank == 0 else value))
                    found |= {("word", m.group()) for m in TOKEN.finditer(text)
                              if not any(a < m.end() and m.start() < b for a, _, b in spans)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], names=["kind", "value"])

    texts = docs.where("text is not null").select("text")
    share = documents / max(1, texts.count())
    rows = written(texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
                   .mapInArrow(run, "kind string, value string").distinct(), "credentials")
    out = {}
    for kind in [*KINDS[:3], "word"]:
        some = [r.value for r in rows.where(F.col("kind") == kind)
                .orderBy(F.xxhash64("value"), "value").limit(values).collect()]
        if len(some) >= 20:
            out[kind] = learn(some)
    return out


def format_spans(text: str, formats: dict[str, Automaton],
                 taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Long tokens, off the spans taken, that look like a credential and not like a word."""
    kinds = [a for k, a in formats.items() if k != "word"]
    out = []
    for m in TOKEN.finditer(text) if kinds else ():
        value = m.group().translate(CLASSES)
        if value.strip("az") and not any(a < m.end() and m.start() < b for a, _, b in taken):
            score, least = max((a.score(value) - a.least, a.score(value)) for a in kinds)
            if score >= 0 and ("word" not in formats or least > formats["word"].score(value)):
                out.append((m.start(), 3, m.end()))
    return out


def find_secrets(docs: DataFrame, formats: dict[str, Automaton], mask: str | None = None) -> DataFrame:
    """Add ``secrets``, the spans (start, rank in KINDS, end) of the whole text, in order.

    Places are code points, ends exclusive.  A null or empty text has no
    span.  With ``mask``, the text's spans are replaced by it, overlapping
    ones together.
    """
    sent = docs.sparkSession.sparkContext.broadcast(formats)  # automata of bounded samples
    fields = [T.StructField("secrets", SPANS)] + [T.StructField("text", T.StringType())] * (mask is not None)

    def start():
        formats = sent.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            spans, masked = [], []
            for text in texts.to_pylist():
                found = rule_spans(text or "")
                found = sorted(found + format_spans(text or "", formats, found))
                spans.append([{"start": a, "rank": k, "end": b} for a, k, b in found])
                masked.append(masked_text(text, found, mask) if found and mask is not None else text)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())]))
            return [pa.array(spans, kind), pa.array(masked, pa.string())][:len(fields)]

        return compute

    return annotate(docs, "text", fields, start)


def masked_text(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")
