"""Removal of passages that occur earlier in the corpus.

A passage repeats when a window of ``window`` consecutive words occurs with
the same word sequence in a document of a smaller id, or earlier in the same
document.  All words under such windows go.

The search works on anchors.  Every document is cut into blocks of half a
window that don't overlap; these are the index.  Every position of every
document probes it with the block that starts there.  A repeated window holds
one whole block of its earlier occurrence, so each repeat has a hit.  Hits are
extended by the windows around them, of which the earliest occurrence stays,
and overlapping windows merge into maximal repeats.

Documents travel in chunks and hashes in packed arrays: a chunk sends each
distinct hash once, so a passage that a third of all documents share costs one
entry a chunk.  Text is shuffled once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sellerlens.llm.text import grams, mix, span_hashes, text_slices, word_spans

#: Bytes of text in a chunk, which one task holds at a time.
CHUNK_BYTES = 16 << 20
PACKED = "chunk long, bucket long, hits binary, keys binary, ids binary"


def number_of_chunks(documents: DataFrame, text: str, chunk_bytes: int) -> int:
    """Enough chunks for two a shuffle partition, but none under 1 MB for that; more if they would exceed chunk_bytes."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    wanted = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(size // chunk_bytes, min(wanted, size >> 20)) + 1


class Chunk:
    """The words of a chunk's documents, which are ordered by id and text."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.block, self.buckets = window // 2, np.uint64(buckets)
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, last, data, offsets in text_slices(self.table["text"]):
            starts, ends, doc = word_spans(data, offsets)
            hashes.append(span_hashes(data, starts, ends))
            counts.append(np.bincount(doc, minlength=last - first))
        self.words = np.concatenate(hashes)
        self.counts = np.concatenate(counts)
        self.ends = np.repeat(np.cumsum(self.counts), self.counts)
        self.place = np.arange(len(self.words))

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, short hash code and whether it is an index block, of all blocks that lie in one document."""
        codes = grams(self.words, self.block)
        at = self.place[: len(codes)]
        inside = at + self.block <= self.ends[: len(codes)]
        first = (self.ends - np.repeat(self.counts, self.counts))[: len(codes)]
        codes = (codes % self.buckets << np.uint64(30)) | codes >> np.uint64(34)
        return at[inside], codes[inside], (at - first)[inside] % self.block == 0

    def windows(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and hash of the windows that hold a hit."""
        at, codes, _ = self.blocks()
        found = np.zeros(len(self.words) + 1, dtype=np.int64)
        found[at[np.isin(codes, hits)] + 1] = 1
        found = np.cumsum(found)
        at = self.place[: max(0, len(self.words) - 2 * self.block + 1)]
        at = at[(at + 2 * self.block <= self.ends[: len(at)]) & (found[at + self.block + 1] > found[at])]
        halves = grams(self.words, self.block)
        return at, mix(halves[at] * np.uint64(0xD6E8FEB86659FD93) + halves[at + self.block]) if len(at) else np.zeros(0, np.uint64)

    def first_windows(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All windows with a hit, and of each distinct one its first occurrence, ordered by bucket and position."""
        at, hashes = self.windows(hits)
        distinct, first = np.unique(hashes, return_index=True)
        order = np.lexsort((first, mix(distinct) % self.buckets))
        return at, hashes, distinct[order], first[order]


def by_bucket(bucket: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, start, end) of the runs of a sorted array."""
    edges = np.flatnonzero(np.diff(bucket)) + 1
    starts = [0, *edges.tolist()] if len(bucket) else []
    return list(zip(bucket[starts].tolist(), starts, [*edges.tolist(), len(bucket)]))


def packed(rows: list[tuple]) -> pa.Table:
    names, kinds = ["chunk", "bucket", "hits", "keys", "ids"], [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) if rows else [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype=kind)


def received_hits(notes: pa.Table) -> np.ndarray:
    rows = [(b, np.frombuffer(x, np.uint32)) for b, x in zip(notes["bucket"].to_pylist(), notes["hits"].to_pylist()) if x]
    return np.concatenate([np.zeros(0, np.uint64), *(np.uint64(b << 30) | x.astype(np.uint64) for b, x in rows)])


def doc_numbers(column: pa.ChunkedArray) -> np.ndarray:
    """Ids as integers; a missing id counts as the last one."""
    return column.cast(pa.int64()).combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def remove_repeats(documents: DataFrame, window: int = 20, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``documents(doc_id, text, ...)``.

    ``kept_text`` holds the words that stay, joined by one space.  Windows are
    judged on the input, not on what is left.  A null or empty text has no
    words and an empty ``kept_text``.  Rows that share a doc_id count as
    documents one after the other, in the order of their texts; a null doc_id
    counts as the largest.  Other columns are ignored.  ``window`` is even.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    n = number_of_chunks(documents, "text", chunk_bytes)
    chunks = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("chunk"), "doc_id", "text")

    def send_blocks(key, table):
        _, codes, index = Chunk(table, window, n).blocks()
        codes = np.sort(codes << np.uint64(1) | index)
        if not len(codes):
            return packed([])
        value = codes >> np.uint64(1)
        start = np.flatnonzero(np.diff(value, prepend=~value[:1]))
        end = np.append(start[1:], len(value)).astype(np.int64)
        flags = (codes[end - 1] & np.uint64(1)) | (end - start > 1).astype(np.uint64) << np.uint64(1)
        entries = ((value[start] & np.uint64(2**30 - 1)) << np.uint64(2) | flags).astype(np.uint32)
        return packed([(key[0].as_py(), b, None, entries[i:j].tobytes(), None) for b, i, j in by_bucket(value[start] >> np.uint64(30))])

    def shared_blocks(table):
        """Send each chunk those of its blocks that occur twice or more, once of these in the index."""
        entries = np.sort(joined(table["keys"], np.uint32))
        value = entries >> np.uint32(2)
        start = np.flatnonzero(np.diff(value, prepend=~value[:1]))
        flags = np.bitwise_or.reduceat(entries, start) & np.uint32(3)
        often = np.diff(start, append=len(value)) > 1
        shared = value[start][(flags & 1 > 0) & (often | (flags & 2 > 0))]
        rows = []
        for chunk, bucket, keys in zip(*(table[c].to_pylist() for c in ("chunk", "bucket", "keys"))):
            own = np.frombuffer(keys, np.uint32) >> np.uint32(2)
            if len(own := own[np.isin(own, shared)]):
                rows.append((chunk, bucket, own.tobytes(), None, None))
        return packed(rows)

    def send_windows(key, table, notes):
        chunk = Chunk(table, window, n)
        at, _, distinct, first = chunk.first_windows(received_hits(notes))
        ids = np.repeat(doc_numbers(chunk.table["doc_id"]), chunk.counts)[at[first]]
        return packed([(key[0].as_py(), b, None, distinct[i:j].tobytes(), ids[i:j].tobytes()) for b, i, j in by_bucket(mix(distinct) % np.uint64(n))])

    def earlier_windows(table):
        """Tell each chunk, one bit a window, which windows a document of another chunk has earlier."""
        keys, ids = joined(table["keys"], np.uint64), joined(table["ids"], np.int64)
        order = np.lexsort((ids, keys))
        start = np.diff(keys[order], prepend=~keys[order][:1]) != 0
        late = np.empty(len(keys), dtype=bool)
        late[order] = ~start
        ends = np.cumsum([len(x) // 8 for x in table["keys"].to_pylist()])
        bits = [np.packbits(x).tobytes() for x in np.split(late, ends[:-1])]
        return packed([(c, b, None, x, None) for c, b, x in zip(table["chunk"].to_pylist(), table["bucket"].to_pylist(), bits)])

    def remove(key, table, notes):
        chunk = Chunk(table, window, n)
        at, hashes, distinct, first = chunk.first_windows(received_hits(notes))
        late = {b: np.frombuffer(x, np.uint8) for b, x in zip(notes["bucket"].to_pylist(), notes["keys"].to_pylist()) if x}
        repeated = np.ones(len(at), dtype=bool)
        for b, i, j in by_bucket(mix(distinct) % np.uint64(n)):
            repeated[first[i:j]] = np.unpackbits(late[b], count=j - i)
        cover = np.zeros(len(chunk.words) + 1, dtype=np.int64)
        np.add.at(cover, at[repeated], 1)
        np.add.at(cover, at[repeated] + window, -1)
        gone = np.cumsum(cover)[:-1] > 0
        kept, position = [], 0
        for text, count in zip(chunk.table["text"], chunk.counts.tolist()):
            drop = gone[position : position + count]
            words = (text.as_py() or "").encode().split()
            kept.append(b" ".join([w for w, d in zip(words, drop.tolist()) if not d] if drop.any() else words).decode())
            position += count
        owner = np.repeat(np.arange(len(chunk.counts)), chunk.counts)
        return pa.table({
            "doc_id": chunk.table["doc_id"].cast(pa.int64()),
            "n_words": pa.array(chunk.counts, pa.int64()),
            "n_removed": pa.array(np.bincount(owner[gone], minlength=len(chunk.counts)), pa.int64()),
            "kept_text": pa.array(kept, pa.string()),
        })

    by_chunk = chunks.groupBy("chunk")
    hits = by_chunk.applyInArrow(send_blocks, PACKED).groupBy("bucket").applyInArrow(shared_blocks, PACKED)
    windows = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(send_windows, PACKED)
    notes = hits.unionByName(windows.groupBy("bucket").applyInArrow(earlier_windows, PACKED))
    return by_chunk.cogroup(notes.groupBy("chunk")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")
