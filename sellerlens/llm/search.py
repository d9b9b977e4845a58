"""Exact search for the vectors of largest inner product, over a bit-sliced index.

Vectors are rounded to integers and cut into blocks.  A block's index holds,
for every dimension and binary digit, a bitmap with one bit a vector.  A
query's scores are sums of shifted digits, so they are added up for 64 vectors
at a time with AND, OR and XOR; the best rows are then picked from the score's
most significant bitmap downward.  Blocks stay where they are, and the much
smaller queries are sent to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

#: Vectors of a block, and the most blocks that a task holds at a time.
BLOCK, HELD = 1 << 15, 16
#: Integer components must be within this size, so that scores fit 64 bits.
LARGEST = 1 << 27


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Integer lists as rows; shorter ones are filled up with zeros."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), max(1, int(sizes.max(initial=0)))), dtype=np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps by dimension and digit of the values above the smallest one, and that smallest one."""
    low = int(values.min())
    digits = max(1, int(values.max() - low).bit_length())
    rows = -(-len(values) // 64) * 64
    bits = np.zeros((values.shape[1], digits, rows), dtype=np.uint8)
    for k in range(digits):
        bits[:, k, : len(values)] = ((values - low) >> k & 1).T
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64), low


def add_up(slices: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The weighted sum over dimensions as bitmaps from the lowest digit up, and what it exceeds the true sum by.

    A negative weight times x is its size times the complement of x, less a constant.
    """
    _, digits, width = slices.shape
    size = np.abs(query)
    slices = slices ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
    columns: list[list[np.ndarray]] = [[] for _ in range(digits + int(size.max(initial=0)).bit_length() + len(query).bit_length() + 1)]
    for place in range(int(size.max(initial=0)).bit_length()):
        chosen = slices[size >> place & 1 == 1]
        for digit in range(digits):
            columns[place + digit].append(chosen[:, digit])
    total = []
    for k, parts in enumerate(columns):
        column = np.concatenate([np.zeros((1, width), np.uint64), *parts])
        while len(column) > 1:
            n = len(column) // 3
            if n:
                a, b, c = column[:n], column[n : 2 * n], column[2 * n : 3 * n]
                odd = a ^ b
                carry = (a & b) | (odd & c)
                column = np.concatenate([odd ^ c, column[3 * n :]])
            else:
                carry = column[:1] & column[1:]
                column = column[:1] ^ column[1:]
            if k + 1 < len(columns):
                columns[k + 1].append(carry)
        total.append(column[0])
    return total, int(size[query < 0].sum()) * ((1 << digits) - 1)


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The k allowed rows of the largest sums; among equal sums the first rows."""
    chosen, missing = np.zeros_like(allowed), k
    for bitmap in reversed(total):
        high = allowed & bitmap
        n = int(np.bitwise_count(high).sum())
        if n > missing:
            allowed = high
        else:
            chosen |= high
            missing -= n
            allowed = allowed & ~bitmap
        if not missing:
            return rows_of(chosen)
    return np.concatenate([rows_of(chosen), rows_of(allowed)[:missing]])


def integers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, x`` with x = floor(scale * component); each distinct row once, without unusable ones."""
    too_large = F.raise_error(F.concat(F.lit("component too large for exact scores: "), F.col("vec_id").cast("string"))).cast("long")
    component = lambda x: F.when(F.abs(x.cast("double") * scale) <= LARGEST, F.floor(x.cast("double") * scale)).otherwise(too_large).cast("int")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", component).alias("x")).distinct()


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the k other vectors of the largest inner product.

    Both tables have ``vec_id`` and ``embedding``.  Components count as
    floor(scale * component); one beyond 2**27 raises an error, since its
    scores might not fit 64 bits.  Equal scores rank by the
    smaller vec_id; a query's own vec_id is no match.  Vectors that are null
    or have a null or non-finite component take no part, nor do rows without
    vec_id; a repeated row counts once, and missing components are zeros.
    """
    spark = vectors.sparkSession
    vectors, queries = integers(vectors, scale).checkpoint(), integers(queries, scale).checkpoint()
    n, tasks = vectors.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-n // BLOCK), min(n // 1024, tasks))
    shards = min(blocks, max(tasks, -(-blocks // HELD)))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        slices, low = bit_slices(to_matrix(table["x"]))
        row = {"block": [key[0].as_py()], "ids": [table["vec_id"].to_numpy().tobytes()], "slices": [slices.tobytes()], "dims": [slices.shape[0]], "digits": [slices.shape[1]], "low": [low]}
        return pa.table(row).cast(pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("slices", pa.binary()), ("dims", pa.int32()), ("digits", pa.int32()), ("low", pa.int64())]))

    def matches(block: dict, asked: pa.Table) -> Iterator[tuple[int, int, int]]:
        ids = np.frombuffer(block["ids"], np.int64)
        slices = np.frombuffer(block["slices"], np.uint64).reshape(block["dims"], block["digits"], -1)
        everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
        wanted = np.zeros((len(asked), block["dims"]), dtype=np.int64)
        given = to_matrix(asked["x"])[:, : block["dims"]]
        wanted[:, : given.shape[1]] = given
        for query_id, query in zip(asked["vec_id"].to_pylist(), wanted):
            total, excess = add_up(slices, query)
            allowed = everyone.copy()
            for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                allowed[own // 64] &= ~np.uint64(1 << own % 64)
            best = best_rows(total, allowed, k)
            scores = sum(((bits[best // 64] >> (best % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << w for w, bits in enumerate(total)), np.zeros(len(best), np.int64))
            scores += block["low"] * int(query.sum()) - excess
            yield from zip([query_id] * len(best), ids[best].tolist(), scores.tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold a shard's blocks, which come first, while its queries pass by."""
        shard, held = None, []
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for here in rows["shard"].unique().to_pylist():
                if here != shard:
                    shard, held = here, []
                own = rows.filter(pc.equal(rows["shard"], here))
                held += own.filter(pc.is_valid(own["ids"])).drop_columns(["vec_id", "x"]).to_pylist()
                asked = own.filter(pc.is_null(own["ids"]))
                found = [m for block in held if len(asked) for m in matches(block, asked)]
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    index = (
        vectors.groupBy(F.pmod(F.xxhash64("vec_id", "x"), F.lit(blocks)).alias("block"))
        .applyInArrow(build, "block long, ids binary, slices binary, dims int, digits int, low long")
        .withColumn("shard", F.pmod("block", F.lit(shards)))
    )
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    together = index.unionByName(asked, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", F.col("ids").isNull())
    found = together.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
