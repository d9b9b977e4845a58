"""Finds credentials in texts: by fixed patterns, and by formats learned from what the patterns find.

The patterns label credentials of three kinds.  For each kind a grammar is
inferred from its values: their prefix tree, whose states are merged as long
as their statistics agree, becomes a small probabilistic automaton.  Every
other long run of credential characters is then scored: it is a secret if an
automaton explains it far better than the way characters usually follow each
other in these texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sellerlens.session import scratch_path

#: Base kinds in order: pattern, group that holds the value, and least length of the value.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: The kind of spans that only a learned format finds.
LEARNED = "format"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

#: Character classes: digits, letters of hexadecimal numbers, other letters, single signs; all else is a border.
CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", *"+/_.=-"]
CLASS = np.full(256, len(CLASSES), np.uint8)
for number, members in enumerate(CLASSES):
    CLASS[list(members.encode())] = number
BORDER, SIZE = len(CLASSES), len(CLASSES) + 1

FOUND = "array<struct<kind: string, start: int, stop: int, value: string>>"


def classes(text: str) -> list[int]:
    return CLASS[np.frombuffer(text.encode("ascii"), np.uint8)].tolist()


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of every match of the fixed patterns."""
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        found += [(kind, *m.span(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def candidates(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Other runs of credential characters, without dots at their end."""
    runs = [(m.start(), m[0].rstrip(".")) for m in CANDIDATE.finditer(text)]
    return [(LEARNED, at, at + len(run), run) for at, run in runs if len(run) >= 16 and all(at + len(run) <= start or stop <= at for _, start, stop, _ in taken)]


def ordinary(text: str, spans: list[tuple[str, int, int, str]]) -> str:
    """The text without the given spans."""
    kept, at = [], 0
    for start, stop in sorted(s[1:3] for s in spans):
        kept.append(text[at:start])
        at = max(at, stop)
    return " ".join([*kept, text[at:]])


class Grammar:
    """A probabilistic automaton over character classes."""

    def __init__(self, values: list[str], doubt: float = 0.01):
        """Infer the automaton; a smaller ``doubt`` merges more states."""
        self.total, self.ends, self.next, self.count = [0], [0], [{}], [{}]
        self.margin = math.sqrt(0.5 * math.log(2 / doubt))
        for value in values:
            state = 0
            for c in classes(value):
                self.total[state] += 1
                self.count[state][c] = self.count[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.total)
                    self.total.append(0), self.ends.append(0), self.next.append({}), self.count.append({})
                state = self.next[state][c]
            self.total[state] += 1
            self.ends[state] += 1
        self.merge_states()

    def merge_states(self) -> None:
        kept = [0]
        waiting = [(0, c) for c in sorted(self.next[0])]
        for state, c in waiting:  # grows while states are kept
            child = self.next[state][c]
            if child in kept:
                continue
            same = next((k for k in kept if self.compatible(k, child)), None)
            if same is None:
                kept.append(child)
                waiting += [(child, c) for c in sorted(self.next[child])]
            else:
                self.next[state][c] = same
                self.fold(same, child)
                waiting += [(k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in kept and (k, c) not in waiting]

    def compatible(self, a: int, b: int) -> bool:
        """Whether both states, and those that follow in step, end and go on alike as far as their counts can tell."""
        pairs = [(a, b)]
        for a, b in pairs:
            n, m = self.total[a], self.total[b]
            margin = self.margin * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > margin:
                return False
            for c in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > margin:
                    return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a]]
        return True

    def fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the automaton at ``a``."""
        pairs = [(a, b)]
        for a, b in pairs:
            self.total[a] += self.total[b]
            self.ends[a] += self.ends[b]
            for c, child in self.next[b].items():
                self.count[a][c] = self.count[a].get(c, 0) + self.count[b][c]
                if c in self.next[a]:
                    pairs.append((self.next[a][c], child))
                else:
                    self.next[a][c] = child

    def log_likelihood(self, run: list[int]) -> float:
        """Of the whole run; a class that a state has not seen is unlikely and leads back to the start."""
        state, score = 0, 0.0
        for c in run:
            score += math.log((self.count[state].get(c, 0) + 0.5) / (self.total[state] + 0.5 * SIZE))
            state = self.next[state].get(c, 0)
        return score + math.log((self.ends[state] + 0.5) / (self.total[state] + 0.5 * SIZE))


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id, found, pairs``: each text's base spans and candidates.

    ``pairs`` counts which class follows which elsewhere in the texts; it is filled once a batch of texts.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string())]))
        for batch in batches:
            found, pairs = [], np.zeros(SIZE * SIZE, np.int64)
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                spans = base + candidates(text, base)
                found.append([dict(zip(("kind", "start", "stop", "value"), s)) for s in spans])
                code = CLASS[np.frombuffer(f" {ordinary(text, spans)} ".encode(), np.uint8)]
                pairs += np.bincount(code[:-1] * np.uint8(SIZE) + code[1:], minlength=SIZE * SIZE)
            counts = [pairs.tolist()] + [None] * (len(found) - 1)
            if found:
                yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind), pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "found", "pairs"])

    key = documents.select("doc_id").schema[0].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(spans, f"doc_id {key}, found {FOUND}, pairs array<long>")


def learn(labelled: DataFrame, at_most: int = 2000, at_least: int = 20, longest: int = 200) -> dict[str, Grammar]:
    """A grammar for each kind in ``kind, value``, from its distinct values of up to ``longest`` characters.

    At most ``at_most`` of them are used, those with the smallest hash; a kind
    with fewer than ``at_least`` has no grammar.
    """
    values = labelled.where(F.char_length("value") <= longest).select("kind", "value").distinct()
    parts = [values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(at_most) for kind in KINDS]
    rows = reduce(DataFrame.union, parts).collect()  # at most ``at_most`` a kind
    by_kind = {kind: sorted(r.value for r in rows if r.kind == kind) for kind in KINDS}
    return {kind: Grammar(values) for kind, values in by_kind.items() if len(values) >= at_least}


def find_secrets(documents: DataFrame, evidence: float = 12.0) -> DataFrame:
    """``doc_id, secrets``: the spans of each text by start, then kind.

    ``secrets`` is an array of ``kind, start, stop`` in code points, the end
    exclusive.  Spans of kind ``format`` come from learned formats: there an
    automaton's likelihood is at least e**evidence times that of ordinary
    text.  They don't overlap others.  Only ``doc_id`` and ``text`` are read;
    a null text has no secrets, a repeated row is searched again, and texts
    of any length are searched whole.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "secrets")
    scan(documents).write.parquet(path)
    scanned = spark.read.parquet(path)
    found = scanned.select(F.explode("found").alias("s")).select("s.kind", "s.value").where(F.col("kind") != LEARNED)
    grammars = list(learn(found).values())
    counted = scanned.where("pairs is not null").agg(*[F.sum(F.col("pairs")[i]).alias(str(i)) for i in range(SIZE * SIZE)]).first()
    pairs = np.array([n or 0 for n in counted], float).reshape(SIZE, SIZE) + 1
    usual = np.log(pairs / pairs.sum(axis=1, keepdims=True))

    def is_secret(value: str) -> bool:
        run = classes(value)
        in_prose = usual[[BORDER, *run], [*run, BORDER]].sum()
        return any(g.log_likelihood(run) - in_prose >= evidence for g in grammars)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = [*KINDS, LEARNED].index
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            secrets = [[s for s in spans if s["kind"] != LEARNED or is_secret(s["value"])] for spans in batch.column("found").to_pylist()]
            secrets = [[{c: s[c] for c in ("kind", "start", "stop")} for s in sorted(spans, key=lambda s: (s["start"], order(s["kind"])))] for spans in secrets]
            yield pa.record_batch([batch.column("doc_id"), pa.array(secrets, kind)], names=["doc_id", "secrets"])

    key = scanned.schema["doc_id"].dataType.simpleString()
    return scanned.select("doc_id", "found").mapInArrow(judge, f"doc_id {key}, secrets array<struct<kind: string, start: int, stop: int>>")
