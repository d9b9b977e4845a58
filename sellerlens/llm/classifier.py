"""A quality classifier: support vectors on naive Bayes features.

A text is the set of its n-grams: three bytes in a row, words, pairs of words,
and which of three words in a row are equal.  Each n-gram indicator is scaled
by the log of how much more often good documents have it than bad ones; a
linear hinge-loss model over these is fitted by dual coordinate descent, and
its margin becomes a probability by a logistic curve fitted on rows kept aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sellerlens.llm.rules import bounded_sample
from sellerlens.llm.text import grams, mix, span_hashes, text_slices, word_spans

#: N-grams share this many places by their hash.
PLACES = 1 << 18


def indicators(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of whole texts: their number, and each distinct n-gram's text and place, ordered by text."""
    shift = np.uint64(46)
    for first, last, data, offsets in text_slices(texts):
        starts, ends, doc = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        pairs = grams(words, 2)
        wide = data.astype(np.uint64)
        triples = mix(wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)) if len(data) > 2 else wide[:0]
        byte_doc = np.repeat(np.arange(last - first), np.diff(offsets))
        shape = (words[:-2] == words[1:-1]) * 1 + (words[1:-1] == words[2:]) * 2 + (words[:-2] == words[2:]) * 4 if len(words) > 2 else np.zeros(0, int)
        parts = [
            (byte_doc[: len(triples)], byte_doc[2 : 2 + len(triples)], triples),
            (doc, doc, mix(words + np.uint64(1))),
            (doc[: len(pairs)], doc[1:], mix(pairs + np.uint64(2))),
            (doc[: len(shape)], doc[2:], mix(shape.astype(np.uint64) + np.uint64(1 << 40))),
        ]
        codes = np.concatenate([(a * PLACES + (h >> shift).astype(np.int64))[a == b[: len(a)]] for a, b, h in parts])
        codes = np.unique(codes)
        yield last - first, codes // PLACES, codes % PLACES


@dataclass
class Model:
    """Weights per place of an indicator, the square of its scale, and the curve from margin to probability."""

    weight: np.ndarray
    square: np.ndarray
    slope: float
    level: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for n, doc, place in indicators(texts):
            size = np.sqrt(np.bincount(doc, self.square[place], n))
            parts.append(np.bincount(doc, self.weight[place], n) / np.maximum(size, 1e-9))
        return np.concatenate(parts)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.level, -500, 500)))


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, cost: np.ndarray, rounds: int, seed: int) -> np.ndarray:
    """Weights of the hinge-loss model; each step solves one row's dual variable exactly."""
    weight, dual = np.zeros(PLACES), np.zeros(len(rows))
    square = np.array([v @ v for v in values])
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(np.flatnonzero(square > 0)):
            gap = sign[i] * (weight[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gap / square[i], 0.0), cost[i])
            if new != dual[i]:
                weight[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weight


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve through the margins, with both kinds of row weighing the same."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    x = np.stack([margins, np.ones_like(margins)])

    def loss(curve: np.ndarray) -> float:
        z = curve @ x
        return float(share @ (np.logaddexp(0, z) - target * z))

    curve = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -500, 500)))
        step = np.linalg.solve((x * share * p * (1 - p)) @ x.T + 1e-9 * np.eye(2), x @ (share * (target - p)))
        size = 1.0
        while size > 1e-9 and loss(curve + size * step) > loss(curve):
            size /= 2
        curve = curve + size * step
        if size * abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 0)), float(curve[1])


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, smoothing: float = 1.0, rounds: int = 20, seed: int = 0) -> Model:
    """A model from each labelled text's places and whether it is good; a fifth of the rows fit the curve only."""
    aside = np.random.default_rng(seed).random(len(rows)) < 0.2
    if len(set(good[~aside])) < 2:
        return Model(np.zeros(PLACES), np.zeros(PLACES), 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    counts = [np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(~aside & (good == kind))]), minlength=PLACES) + smoothing for kind in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    ratio[counts[0] + counts[1] == 2 * smoothing] = 0
    kept = np.flatnonzero(~aside)
    values = [ratio[rows[i]] / max(np.sqrt((ratio[rows[i]] ** 2).sum()), 1e-9) for i in kept]
    sign = np.where(good[kept], 1.0, -1.0)
    share = np.where(sign > 0, (sign > 0).mean(), (sign < 0).mean())
    weight = dual_coordinate_descent([rows[i] for i in kept], values, sign, cost / (2 * share), rounds, seed) * ratio
    model = Model(weight, ratio**2, 0.0, 0.0)
    margins = np.array([weight[x].sum() / max(np.sqrt(model.square[x].sum()), 1e-9) for x in rows])
    held = aside if len(set(good[aside])) == 2 else np.ones(len(rows), dtype=bool)
    model.slope, model.level = logistic_curve(margins[held], good[held])
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 8_000, **options) -> Model:
    """A model of ``labels(doc_id, quality)``, of which about ``max_rows`` are used at most.

    The sample's n-grams come to the driver as packed numbers, so their size
    is bounded by ``max_rows`` texts.  Labels without quality or document
    don't count; without both kinds of label every text gets the same score.
    """
    chosen = bounded_sample(labels.where("quality is not null"), max_rows).select("doc_id", "quality")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [p.astype(np.uint32).tobytes() for n, doc, place in indicators(batch.column("text")) for p in np.split(place, np.searchsorted(doc, np.arange(1, n)))]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()), pa.array(packed, pa.binary())], names=["doc_id", "quality", "places"])

    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", "text")
    rows = sorted(texts.mapInArrow(scan, "doc_id long, quality int, places binary").collect())
    return fit([np.frombuffer(r.places, np.uint32) for r in rows], np.array([r.quality == 1 for r in rows], dtype=bool), **options)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``score``, the probability of good quality; null and empty texts have one too."""
    documents = documents.drop("score")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(model.margins(batch.column("text")))
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    return documents.mapInArrow(scan, StructType([*documents.schema.fields, StructField("score", DoubleType())]))
