"""Text statistics against plain Python; rules and classifier on rows they have not seen."""

import random
from collections import Counter

import numpy as np
from rows import SCHEMA, WORD, documents, texts

from sellerlens.llm import classifier, rules


def counts(text):
    text = text or ""
    words, seen, copies = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(covered)


def test_counts(spark):
    got = rules.with_counts(documents(spark)).collect()
    assert {r.doc_id: tuple(r[c] for c in rules.COUNTS) for r in got} == {i: counts(t) for i, t in texts().items()}


def labelled(spark, n, first=0):
    """Made-up prose, of which every third text is junk: symbols, or the same words again and again."""
    draw = random.Random(first)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 9)))
    rows = {}
    for i in range(first, first + n):
        words = [word() for _ in range(draw.randrange(60, 200))]
        if i % 6 == 0:
            words = [w + "###" for w in words]
        elif i % 6 == 3:
            words = [w for w in words[:8] for _ in range(12)]
        rows[i] = " ".join(words)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in rows] + [(first, None), (None, 1), (-1, 0)], "doc_id long, quality int")
    return documents(spark, rows), labels


def test_rules_hold_on_other_rows(spark):
    learned = rules.rules_from_labels(*labelled(spark, 300))
    assert 1 <= len(learned) <= 6
    docs, _ = labelled(spark, 120, first=3000)
    assert all(r.kept == (r.doc_id % 3 > 0) for r in rules.judge(docs, learned).collect())


def test_a_rule_is_an_ordered_condition(spark):
    learned = [[("symbols per word", True, 0.5), ("words", False, 3.0)], [("repeated lines", True, 1.0)]]
    docs = documents(spark, {1: "# # #", 2: "# * & $", 3: "a\na", 4: "a b c", 5: None})
    got = {r.doc_id: r.kept for r in rules.judge(docs, learned, min_words=0).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True}


def test_without_both_kinds_of_label_there_are_no_rules(spark):
    docs, labels = labelled(spark, 30)
    assert rules.rules_from_labels(docs, labels.where("quality = 1")) == []
    assert rules.rules_from_labels(docs.limit(0), labels) == []


def test_classifier_on_other_rows(spark):
    model = classifier.train(*labelled(spark, 300))
    docs, _ = labelled(spark, 120, first=3000)
    scores = {r.doc_id: r.score for r in classifier.score(docs, model).collect()}
    good, bad = ([s for i, s in scores.items() if (i % 3 > 0) == kind] for kind in (True, False))
    assert np.mean([a > b for a in good for b in bad]) > 0.98
    assert np.mean(np.array(good) >= 0.3) > 0.95 and np.mean(np.array(bad) < 0.3) > 0.9


def test_every_text_has_a_score(spark):
    model = classifier.train(*labelled(spark, 60))
    got = classifier.score(documents(spark), model).collect()
    assert len(got) == len(texts()) and all(0 <= r.score <= 1 for r in got)
    blank = classifier.train(documents(spark), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in classifier.score(documents(spark), blank).collect()} == {0.5}
    assert classifier.score(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_hinge_loss_is_at_its_minimum():
    """No small change of the weights lowers the objective that the descent solves."""
    draw = np.random.default_rng(1)
    rows = [np.unique(draw.integers(0, 12, 5)) for _ in range(40)]
    values = [np.ones(len(r)) for r in rows]
    sign = np.where(draw.random(40) < 0.5, 1.0, -1.0)
    weight = classifier.dual_coordinate_descent(rows, values, sign, np.ones(40), rounds=3000, seed=0)

    def loss(w):
        return w @ w / 2 + sum(max(0.0, 1 - s * w[r].sum()) for r, s in zip(rows, sign))

    for _ in range(200):
        step = np.zeros_like(weight)
        step[:12] = draw.normal(size=12) * 0.05
        assert loss(weight + step) > loss(weight) - 1e-2
