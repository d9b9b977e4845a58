"""Made-up documents with odd rows, and word splitting in plain Python."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, line string, copy int, n_words string, fingerprint long, score string, word string"


def texts():
    """Invented texts by id: copies, shared passages and lines, nulls, empty and very long ones."""
    draw = random.Random(7)
    names = ["al", "Be", "cé", "dó", "ex", "Ze", "ÄT", "qu,", "r.", "x", "<b>", "#", "ぬ"]

    def prose(n):
        return " ".join(draw.choice(names) + draw.choice(names) for _ in range(n))

    passage, line = prose(45), "  A Line that MANY documents hold \t"
    rows = {i: prose(draw.randrange(1, 90)) for i in range(40)}
    rows |= {i: prose(12) + " " + passage + "\n" + prose(12) for i in range(40, 50)}
    rows |= {i: prose(15) + "\n" + line + "\n" + line.upper() + "\n\n" + prose(9) for i in range(50, 60)}
    rows |= {60: None, 61: "", 62: " \t\r\n\n ", 63: rows[41], 64: rows[41], 65: rows[41].upper(), 66: passage + " " + passage, 67: prose(30_000), 68: "ab" * 20_000}
    rows |= {69: "w " * 300, 70: "a b c \x00d \u0085", 71: rows[67] + " end", -5: rows[41]}
    return rows


def documents(spark, rows=None):
    rows = texts() if rows is None else rows
    values = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", "clash", i, "clash", 1, "clash", "clash") for i, t in rows.items()]
    return spark.createDataFrame(values, SCHEMA).repartition(5)
