"""Passages, lines and near copies against plain Python over the same rows."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from rows import LOWER, SCHEMA, SPACE, WORD, documents, texts

from sellerlens.llm.lines import drop_shared_lines
from sellerlens.llm.passages import remove_repeats
from sellerlens.llm import simhash
from sellerlens.llm.simhash import keep_one_of_each, near_duplicates, node_masks


def without_repeats(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows.items()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            if key in seen:
                gone[k : k + window] = [True] * window
            seen.add(key)
        out[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    return out


@pytest.mark.parametrize("window, chunk_bytes", [(20, 16 << 20), (20, 30_000), (6, 200_000)])
def test_repeated_passages(spark, window, chunk_bytes):
    got = remove_repeats(documents(spark), window, chunk_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == without_repeats(texts(), window)
    assert len(got) == len(texts())


def test_repeated_rows_are_documents_one_after_the_other(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 9, r.n_words, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 30, 0), (1, 30, 30), (2, 0, 0), (9, 30, 30)]


def test_odd_windows_are_refused(spark):
    with pytest.raises(ValueError):
        remove_repeats(documents(spark), window=7)


@pytest.mark.parametrize("most", [1, 4])
def test_shared_lines(spark, most):
    rows, holders, want = texts(), defaultdict(set), {}
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for i, text in rows.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in rows.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) <= most or min(holders[key(x)]) == i]
        want[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    got = drop_shared_lines(documents(spark), max_documents=most).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == want
    assert got[0].line == "clash"


def test_repeated_rows_lose_the_same_lines(spark):
    rows = [(1, "a line of many\nx"), (2, "A LINE of many\ny"), (2, "A LINE of many\ny"), (None, "a line of many")]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.text for r in got) == {"a line of many\nx": 1, "y": 2, "a line of many": 1}


def fingerprint(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    ones = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def groups(codes, bits):
    """The smallest id that links reach, by trying all pairs."""
    label = {i: i for i in codes}
    ids = sorted(codes)
    value = np.array([codes[i] for i in ids], dtype=np.uint64)
    changed = True
    while changed:
        changed = False
        for i, v in zip(ids, value):
            least = min(label[ids[k]] for k in np.flatnonzero(np.bitwise_count(value ^ v) <= bits))
            if least < label[i]:
                label[i], changed = least, True
    return label


@pytest.mark.parametrize("bits", [0, 4, 14])
def test_near_duplicates(spark, bits):
    codes = {i: fingerprint(t, 4) for i, t in texts().items()}
    got = near_duplicates(documents(spark), words=4, max_bits=bits).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == codes
    assert {r.doc_id: r.component_id for r in got} == groups(codes, bits)
    assert len(got) == len(codes)


@pytest.mark.parametrize("n, masks", [(10**6, 15), (10**9, 35), (10**11, 70)])
def test_more_fingerprints_have_finer_nodes(spark, monkeypatch, n, masks):
    found = node_masks(n, 4)
    draw = random.Random(n)
    assert len(found) == masks
    for _ in range(2000):
        apart = sum({1 << draw.randrange(64) for _ in range(4)})
        assert any(apart & m % 2**64 == 0 for m in found)
    monkeypatch.setattr(simhash, "node_masks", lambda _, bits: found)
    codes = {i: fingerprint(t, 4) for i, t in texts().items()}
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark), max_bits=4).collect()} == groups(codes, 4)


def test_one_document_of_each_group_stays(spark):
    kept = keep_one_of_each(documents(spark))
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == documents(spark).columns
    assert -5 in ids and not ids & {61, 62, 63, 64}


def chain():
    """Three invented texts, the second within 4 bits of both others, which are further apart."""
    draw = random.Random(1)
    apart = lambda a, b: (fingerprint(a, 4) ^ fingerprint(b, 4)).bit_count()
    while True:
        words = [str(draw.random()) for _ in range(200)]
        a, b, c = (" ".join(words[: 200 - n]) for n in (0, 3, 6))
        if 0 < apart(a, b) <= 4 and 0 < apart(b, c) <= 4 < apart(a, c):
            return a, b, c


def test_rows_without_id_and_repeated_rows_link_like_others(spark):
    a, b, c = chain()
    x, y, z = (" ".join(f"{name}{i}" for i in range(50)) for name in "xyz")
    docs = spark.createDataFrame([(5, a), (None, b), (7, c), (9, x), (9, x), (9, y), (None, z), (None, z)], "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == {(5, 5): 1, (None, 5): 1, (7, 5): 1, (9, 9): 3, (None, None): 2}
    assert Counter(map(tuple, keep_one_of_each(docs).collect())) == {(5, a): 1, (9, x): 1, (9, y): 1, (None, z): 1}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).count() == drop_shared_lines(empty).count() == near_duplicates(empty).count() == 0


def test_digest_of_the_kept_words_is_stable(spark):
    text = remove_repeats(documents(spark, {1: "b  a\nc"})).first().kept_text
    assert hashlib.sha256(text.encode()).hexdigest() == hashlib.sha256(b"b a c").hexdigest()
