"""Hash trees and proofs against a plain recursive tree."""

import hashlib

from sellerlens.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root and, for each node, its siblings from the bottom up."""
    proofs, spot = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(spot):
            run = range(at - at % manifest.RUN, min(len(nodes), at - at % manifest.RUN + manifest.RUN))
            proofs[i] += "".join(nodes[j] for j in run if j != at)
            spot[i] = at // manifest.RUN
        nodes = [sha("".join(nodes[i : i + manifest.RUN])) for i in range(0, len(nodes), manifest.RUN)]
    return nodes[0], proofs


def test_proofs(spark):
    sizes = {None: 3, "": 1, "a": manifest.BLOCK + 5, "b": 17, "é": 2, "B": 1, **{f"s{i}": 16 for i in range(12)}}
    rows = [(1000 * g + i, source, sha(f"{g} {i}"), sha("other") if i % 7 == 2 else None, "clash") for g, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[0], (None, "a", sha("no key"), None, "clash")]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, presented string, root string")
    got = {}
    for r in manifest.prove(table, "source", "doc_id").collect():
        got.setdefault((r.doc_id, r.leaf), []).append((r.subroot, r.root, r.proof, r.folded_root == r.root))
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in groups:
        members = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[source] = members, *plain_tree([r[2] for r in members])
    root, above = plain_tree([trees[source][1] for source in groups])
    want = {}
    for source, rest in zip(groups, above):
        members, subroot, proofs = trees[source]
        for r, proof in zip(members, proofs):
            want.setdefault((r[0], r[2]), []).append((subroot, root, proof + rest, r[3] is None))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(1, None, sha("x"), sha("y"))], "doc_id int, source string, leaf string, presented string")
    assert manifest.prove(one.limit(0), "source", "doc_id").count() == 0
    row = manifest.prove(one, "source", "doc_id").first()
    assert (row.subroot, row.root, row.proof, row.folded_root) == (sha("x"), sha("x"), "", sha("y"))


def test_row_digest(spark):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(1, None, "ñb")], "a int, b string, c string")
    assert row.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sha("1:1-3:ñb")
