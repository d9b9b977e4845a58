"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through a hierarchical index.  Its upper nodes are
masked bit patterns: 64 bits are cut into fields, and two fingerprints that
differ in at most ``max_bits`` bits agree in all fields but so many, so they
meet under a node of these equal fields.  The more fingerprints there are, the
more fields are taken, so that nodes stay small.  Below a node,
fingerprints are sorted by Gray rank and cut into leaves of neighbours that
share most bits; a pair of leaves is left out as soon as the bits that each
has in common differ in too many places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sellerlens.llm.skew import attach
from sellerlens.llm.components import connected_components

LEAF = 8
#: Fingerprints of one node that one task compares; larger nodes are cut into tiles.
TILE = 4096
#: More fields are taken if nodes of evenly spread fingerprints were larger than this.
NODE = 256


def fingerprint(text: str | None, words: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(sizes)
    n = max(1, len(tokens) - words + 1)
    starts, ends = (ends - sizes)[:n].tolist(), (ends[min(words, len(tokens)) - 1 :] - 1).tolist()
    one = xxhash.xxh64_intdigest
    hashes = np.array([one(joined[i:j], 42) for i, j in zip(starts, ends)], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(rows: DataFrame, words: int) -> DataFrame:
    """``rows`` with ``fingerprint`` in place of their last column, ``text``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), words) for t in batch.column(batch.num_columns - 1)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(values, pa.int64())], names=[*batch.schema.names[:-1], "fingerprint"])

    return rows.mapInArrow(scan, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the Gray sequence, in which neighbours differ in one bit."""
    x = x.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; labels hold each member's smallest known fellow."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_within_nodes(node: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the first row of its group: codes of a node joined by steps of at most max_bits bits.

    Rows are ordered by node and Gray rank.
    """
    n = len(codes)
    labels = np.arange(n)
    first = np.flatnonzero(np.diff(node, prepend=node[:1] - 1))
    rank = labels - np.repeat(first, np.diff(first, append=n))
    start = np.flatnonzero(rank % LEAF == 0)
    size = np.diff(start, append=n)
    common_ones, any_ones = np.bitwise_and.reduceat(codes, start), np.bitwise_or.reduceat(codes, start)
    fixed, owner = ~(common_ones ^ any_ones), node[start]
    i, j = (x.ravel() for x in np.indices((LEAF, LEAF)))
    for apart in range(len(start)):
        left = np.flatnonzero(owner[: len(start) - apart] == owner[apart:])
        if not len(left):
            break
        right = left + apart
        differ = np.bitwise_count((common_ones[left] ^ common_ones[right]) & fixed[left] & fixed[right])
        near = (differ <= max_bits) & ((apart > 0) | (size[left] > 1))
        for k in range(0, len(left), 1 << 14):
            x, y = left[k : k + (1 << 14)][near[k : k + (1 << 14)]], right[k : k + (1 << 14)][near[k : k + (1 << 14)]]
            real = (i < size[x][:, None]) & (j < size[y][:, None])
            a, b = (start[x][:, None] + i)[real], (start[y][:, None] + j)[real]
            open_ = labels[a] != labels[b]
            a, b = a[open_], b[open_]
            close = np.bitwise_count(codes[a] ^ codes[b]) <= max_bits
            unite(labels, a[close], b[close])
    return labels


def node_masks(n: int, max_bits: int) -> list[int]:
    """The masks of the upper nodes for ``n`` fingerprints, as signed integers."""
    count = max_bits + 2
    while count < 64 and n >> 64 * (count - max_bits) // count > NODE:
        count += 1
    edges = np.linspace(0, 64, count + 1).round().astype(int).tolist()
    fields = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.array(sum(chosen), np.uint64).view(np.int64)) for chosen in combinations(fields, count - max_bits)]


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all distinct ``codes(fingerprint)`` within max_bits of each other; no pair lists."""
    masks = node_masks(codes.count(), max_bits)
    nodes = codes.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("mask", "pattern"))
    sizes = nodes.groupBy("mask", "pattern").agg(F.count("*").alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    members = (
        nodes.join(sizes, ["mask", "pattern"])
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(F.xxhash64("mask", "pattern", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            tile, code = (table[c].to_numpy() for c in ("tile", "fingerprint"))
            order = np.lexsort((gray_rank(code.view(np.uint64)), tile))
            tile, code = tile[order], code[order]
            root = link_within_nodes(tile, code.view(np.uint64), max_bits)
            linked = root != np.arange(len(root))
            yield pa.record_batch([pa.array(code[linked]), pa.array(code[root[linked]])], names=["a", "b"])

    return members.repartition("tile").sortWithinPartitions("tile").mapInArrow(search, "a long, b long")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        tile = table["tile"].to_numpy()
        cut = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
        rest = table.slice(cut)
        if cut:
            yield table.slice(0, cut)
    if rest is not None and len(rest):
        yield rest


def near_groups(codes: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, group, component_id`` of all ``codes(doc_id, fingerprint)``; a group is named by its smallest fingerprint."""
    distinct = codes.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    ids = grouped.groupBy("group").agg(F.min("least").alias("component_id"), F.count("*").alias("n")).checkpoint()
    return attach(grouped, ids, ["group"]).select("fingerprint", "group", "component_id")


def near_duplicates(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint long, component_id`` for every row of ``documents(doc_id, text, ...)``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that links reach, the
    document itself included.  A-Z count as lower case, shingles of ``words``
    words count as often as they occur, a shorter text is one shingle, and a
    text without words (or null) has fingerprint 0 and links like any other.
    Rows with a null doc_id get their group's component_id, null if nobody in
    it has an id.  Other columns are ignored.
    """
    codes = fingerprints(documents.select(F.col("doc_id").cast("long"), "text"), words).checkpoint()
    return codes.join(near_groups(codes, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``documents`` for each group: one with the smallest doc_id, or any if nobody in it has an id."""
    codes = fingerprints(documents.select(F.col("doc_id").cast("long"), "text"), words).checkpoint()
    groups = near_groups(codes, max_bits).checkpoint()
    # An id of one row names that row; other rows are told apart by their fingerprints.
    shared = codes.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select("doc_id").checkpoint()
    leaders = groups.select(F.col("component_id").alias("doc_id")).distinct()
    if shared.isEmpty():
        return documents.join(leaders, "doc_id", "left_semi")
    kept = documents.join(leaders.join(shared, "doc_id", "left_anti"), "doc_id", "left_semi")
    rest = documents.where("doc_id is null").unionByName(documents.join(shared, "doc_id", "left_semi"))
    rest = fingerprints(rest.select(F.struct(*documents.columns).alias("whole"), F.col("doc_id").cast("long"), "text"), words)
    first = rest.join(groups, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group").agg(F.any_value("whole").alias("whole"))
    return kept.unionByName(first.select("whole.*"))
