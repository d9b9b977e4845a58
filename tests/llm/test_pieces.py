"""Piece encoding against the model's own library, and Viterbi's path against all paths."""

import os
from itertools import product

import pytest
import sentencepiece
from rows import SCHEMA, documents, texts

from sellerlens.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_are_the_librarys_and_decode_to_the_text(spark, model_file):
    rows = texts() | {100: "  two  spaces \n\n\nnew\tline ", 101: "naïve m². x_1 ::_ 日本語 🙂", 102: "=" * 500, 103: " ", 104: "abcdefghij" * 7 + "é" * 70, 105: "internationalisation" * 300}
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    got = pieces.decode(pieces.encode(documents(spark, rows), model_file), model_file).collect()
    assert {r.doc_id: r.pieces for r in got} == {i: model.encode(t or "") for i, t in rows.items()}
    assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t in rows.items()}
    assert got[0].word == "clash"


def test_empty_table(spark, model_file):
    assert pieces.encode(spark.createDataFrame([], SCHEMA), model_file).count() == 0


class Unigrams:
    """A small invented unigram vocabulary."""

    rows = [("▁", 0, -3.0), ("a", 1, -2.0), ("b", 2, -2.5), ("ab", 3, -3.1), ("▁a", 4, -4.2), ("ba", 5, -2.2), ("bab", 6, -5.9), ("▁ab", 7, -7.0)]
    longest, first_byte, unknown, merges = 3, None, 9, False


def test_viterbi_finds_the_best_of_all_paths(spark):
    cost = {piece: -score for piece, _, score in Unigrams.rows}
    name = {i: piece for piece, i, _ in Unigrams.rows}

    def best(word):
        cuts = ([word[i:j] for i, j in zip(b, b[1:])] for b in ([0, *(k + 1 for k, x in enumerate(bits) if x), len(word)] for bits in product([0, 1], repeat=len(word) - 1)))
        return min(sum(cost[p] for p in cut) for cut in cuts if all(p in cost for p in cut))

    words = ["▁" + "".join(x) for n in range(1, 7) for x in product("ab", repeat=n)]
    got = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), Unigrams).collect()
    assert len(got) == len(words)
    for r in got:
        path = [name[i] for i in r.ids]
        assert "".join(path) == r.word and abs(sum(cost[p] for p in path) - best(r.word)) < 1e-9
    unknown = pieces.encode_words(spark.createDataFrame([("axa",)], "word string"), Unigrams)
    assert unknown.first().ids == [1, 9, 1]
