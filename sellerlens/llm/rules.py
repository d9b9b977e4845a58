"""Quality rules learned from labelled documents.

The rules are a decision list over a document's statistics: each rule is a
conjunction of thresholds that rejects what it fits, and a document that no
rule fits is kept.  Rules are learned one after the other (sequential
covering): a rule grows condition by condition on one part of the labelled
rows, is pruned on the other, and takes the rows it covers out of the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sellerlens.llm.text import grams, mix, span_hashes, text_slices, word_spans

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What rules may test: SQL over the counts, free of the text's length where that makes sense.
MEASURES = {
    "words": "n_words",
    "letters per word": "(word_chars - n_symbols) / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "repeated lines": "n_dup_lines",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
}
Condition = tuple[str, bool, float]


def later_copies(keys: np.ndarray) -> np.ndarray:
    """Positions of the values that occur earlier in the array."""
    order = np.argsort(keys, kind="stable")
    return order[1:][keys[order[1:]] == keys[order[:-1]]]


def counts_of_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five counts of each text of a slice."""
    n = len(offsets) - 1
    starts, ends, doc = word_spans(data, offsets)
    n_words = np.bincount(doc, minlength=n)
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    word_chars = np.bincount(doc, letters[ends] - letters[starts], n)
    symbols = np.append(0, np.cumsum(SYMBOLS[data]))

    borders = np.unique(np.concatenate([offsets, np.flatnonzero(data == 0x0A), np.flatnonzero(data == 0x0A) + 1]))
    first, last = borders[:-1], borders[1:]
    words_before = np.searchsorted(starts, borders)
    real = words_before[1:] > words_before[:-1]
    first, last = first[real], last[real]
    owner = np.searchsorted(offsets, first, side="right") - 1
    copies = later_copies(span_hashes(data, first, last) ^ mix(owner.astype(np.uint64) + np.uint64(1)))

    windows = grams(span_hashes(data, starts, ends), 3)
    inside = np.flatnonzero(doc[: len(windows)] == doc[2:]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[inside] ^ mix(doc[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    repeated = inside[order[np.append(same, False) | np.append(False, same)]] if len(keys) else inside
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[repeated + k] = True
    return [n_words, word_chars, symbols[offsets[1:]] - symbols[offsets[:-1]], np.bincount(owner[copies], minlength=n), np.bincount(doc[covered], minlength=n)]


def with_counts(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts of each whole text (0 for null or empty ones); columns of those names are replaced.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: how many
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in three-word windows that occur twice or
    more in the text.
    """
    documents = documents.drop(*COUNTS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [counts_of_slice(data, offsets) for _, _, data, offsets in text_slices(batch.column("text"))]
            counts = [pa.array(np.concatenate(x).astype(np.int64)) if parts else pa.array([], pa.int64()) for x in (zip(*parts) if parts else [[]] * 5)]
            yield pa.record_batch([*batch.columns, *counts], names=[*batch.schema.names, *COUNTS])

    return documents.mapInArrow(scan, StructType([*documents.schema.fields, *(StructField(c, LongType()) for c in COUNTS)]))


def fits(values: dict[str, np.ndarray], rule: list[Condition]) -> np.ndarray:
    return np.logical_and.reduce([values[name] >= limit if at_least else values[name] <= limit for name, at_least, limit in rule])


def best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that gains most: bad rows it keeps times the rise in their log share."""
    base = np.log(bad.mean())
    best: tuple[float, Condition | None] = (1e-9, None)
    for name, value in values.items():
        order = np.argsort(value, kind="stable")
        for at_least in (False, True):
            path = order[::-1] if at_least else order
            hit = np.cumsum(bad[path])
            gain = hit * (np.log(np.maximum(hit, 0.5) / np.arange(1, len(path) + 1)) - base)
            gain[:-1][value[path][1:] == value[path][:-1]] = -1
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                inner, outer = value[path[k]], value[path[min(k + 1, len(path) - 1)]]
                best = float(gain[k]), (name, at_least, float((inner + outer) / 2))
    return best


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, max_rules: int = 16, seed: int = 0) -> list[list[Condition]]:
    """Rules that each reject mostly ``bad`` rows, in the order in which they were found."""
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), dtype=bool)
    rules: list[list[Condition]] = []
    while len(rules) < max_rules and (left & growing & bad).any():
        rule: list[Condition] = []
        rows = left & growing
        while not bad[rows].all() and len(rule) < 4:
            _, condition = best_condition({k: v[rows] for k, v in values.items()}, bad[rows])
            if condition is None:
                break
            rule.append(condition)
            rows = rows & fits(values, [condition])

        def worth(n: int) -> float:
            covered = left & ~growing & fits(values, rule[:n])
            return float((bad[covered].sum() - (~bad[covered]).sum()) / max(1, covered.sum()))

        rule = rule[: max(range(1, len(rule) + 1), key=worth, default=0)]
        if not rule:
            break
        covered = left & fits(values, rule)
        checked = covered & ~growing
        if not checked.any() or bad[checked].mean() < min_precision or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def bounded_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """About max_rows rows of ``labels`` if it has more, chosen by a hash of doc_id."""
    share = max_rows / max(max_rows, labels.count())
    return labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def rules_from_labels(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, **options) -> list[list[Condition]]:
    """Rules learned from ``labels(doc_id, quality)``, of which about ``max_rows`` are used at most.

    Quality 0 is what rules reject; rows without quality or document don't
    count, and without rows of both kinds there are no rules.
    """
    chosen = bounded_sample(labels.where("quality is not null"), max_rows).select("doc_id", "quality")
    rows = with_counts(documents.select("doc_id", "text").join(chosen, "doc_id")).selectExpr("quality", *(f"double({sql}) as `{name}`" for name, sql in MEASURES.items())).toPandas()
    rows = rows.sort_values(list(rows.columns))
    bad = rows["quality"].to_numpy() == 0
    return learn_rules({name: rows[name].to_numpy() for name in MEASURES}, bad, **options) if 0 < bad.sum() < len(bad) else []


def rule_expression(rules: list[list[Condition]]) -> Column:
    """``kept`` as an ordered conditional expression over the counts."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        tests = [F.expr(f"double({MEASURES[name]})") >= limit if at_least else F.expr(f"double({MEASURES[name]})") <= limit for name, at_least, limit in rule]
        verdict = F.when(reduce(Column.__and__, tests), False).otherwise(verdict)
    return verdict


def judge(documents: DataFrame, rules: list[list[Condition]], min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``documents`` with their counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and those of
    which more than ``max_repeat_percent`` are repeated words; they are never
    kept.  The others are kept unless a rule fits.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return with_counts(documents).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & rule_expression(rules))
