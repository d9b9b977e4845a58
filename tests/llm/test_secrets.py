"""Secret spans; every credential here is made up for the test."""

import random
import re

from sellerlens.llm import secrets

SCHEMA = "doc_id long, text string, secrets string"
WORDS = "the shelf holds nine cups and a lamp stands near Anna's window in room 12 on www.example.com/lamps/index.html".split()


def made_up(draw, letters, size):
    return "".join(draw.choice(letters) for _ in range(size))


def plain_spans(text):
    """Every maximal match by the kinds' rules, without the short ones."""
    kinds = {
        "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    found = [(m.start(), i, m.end(), kind) for i, (kind, (p, n)) in enumerate(kinds.items()) for m in re.finditer(p, text) if len(m[1]) >= n]
    return [(kind, start, stop) for start, _, stop, kind in sorted(found)]


def test_spans_and_learned_formats(spark):
    draw = random.Random(5)
    rows, bare = [], {}
    for i in range(400):
        words = draw.choices(WORDS, k=60)
        key = made_up(draw, "0123456789abcdef", 40)
        if i % 4 == 0:
            words[30] = f'token = "{key}"'
        elif i % 4 == 1:
            words[30] = f"api-key {key.upper()}"  # no pattern names it, but it has the format of upper-case tokens
            bare[i] = key.upper()
        elif i % 4 == 2:
            words[30] = f"API_KEY: {key.upper()}"
        rows.append((i, "ñ " + " ".join(words), "clash"))
    odd = ["", None, "password=abc", "passwd=='x", "tokeN: token=abcdef", "AKIA" + "A" * 15, "AKIAAKIA" + "B" * 12, "a" * 23 + " " + "b" * 24, "ſecret=abcdefgh", "token" + " " * 5000 + "=abcdef", "word " * 200_000 + "secret:abc.def"]
    rows += [(1000 + i, text, "") for i, text in enumerate(odd)] + [rows[0]]
    got = secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    text = {r[0]: r[1] or "" for r in rows}
    learned = {}
    for r in got:
        spans = [tuple(s) for s in r.secrets]
        assert [s for s in spans if s[0] != secrets.LEARNED] == plain_spans(text[r.doc_id])
        learned |= {r.doc_id: text[r.doc_id][start:stop] for kind, start, stop in spans if kind == secrets.LEARNED}
    assert learned == bare | {1005: "AKIA" + "A" * 15, 1007: "a" * 23}  # one character too few for their patterns


def test_no_rows(spark):
    assert secrets.find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_grammar_keeps_the_format():
    draw = random.Random(1)
    grammar = secrets.Grammar([made_up(draw, "ABCDEF", 4) + "-" + made_up(draw, "0123456789", 6) for _ in range(500)])
    assert grammar.log_likelihood(secrets.classes("ABCD-123456")) > -4
    for other in ("ABCD", "123456-ABCD", "ABCD-12-3456", "abcd-123456"):
        assert grammar.log_likelihood(secrets.classes(other)) < -6
