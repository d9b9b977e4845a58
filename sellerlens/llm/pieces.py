"""SentencePiece encoding and decoding of a corpus.

Only distinct words are encoded.  Each is exploded into its substrings, which
are equi-joined to the model's pieces; the pieces found are the edges of the
word's lattice, and a fold over them gives its best path.  For a unigram model
the fold is Viterbi's.  For a byte-pair model, whose scores are merge ranks
and not probabilities, the fold applies the edges as merges in the order of
their scores, which is what such a model defines.

Documents travel as compressed packs that keep their texts.  A pack sends its
distinct words out in a few slots, each slot looks its words up in the encoded
ones, and the pack gets their piece ids back.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from sellerlens.llm.text import span_hashes

SPACE = "▁"
#: A text is cut before its spaces; no piece goes on after them.
RUN = re.compile(" +[^ ]*")
#: Longer words, such as encoded files, are encoded where they stand by the model's own code: a word's edges meet in one row.
LONGEST = 10_000
PACK_BYTES = 8 << 20


class Vocabulary:
    """A model file's pieces, and the pattern of the words that no piece crosses."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            self.proto = file.read()
        model = self.model()
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.rows = [(model.id_to_piece(i), i, float(model.get_score(i))) for i in ids]
        self.longest = max(len(piece) for piece, _, _ in self.rows)
        self.first_byte = next((i for i in range(len(model)) if model.is_byte(i)), None)
        self.unknown, self.size = model.unk_id(), len(model)
        self.merges = all(score == round(score) for _, _, score in self.rows)
        mixed = "".join({c for piece, _, _ in self.rows if re.search(r"\w[^\w▁]|[^\w▁]\w", piece) for c in piece if re.match(r"\w", c)})
        word = f"[^\\W{re.escape(mixed)}]"
        self.plain = not any(c.isalpha() for c in mixed)
        self.word = re.compile(f"{SPACE}*{word}+|{SPACE}*(?:(?!{word})[^{SPACE}])+|{SPACE}+")
        if crossing := [piece for piece, _, _ in self.rows if not self.word.fullmatch(piece)]:
            raise ValueError(f"pieces of this model span words: {crossing[:5]}")

    def model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    def words(self, run: str) -> list[str]:
        return self.word.findall(run.replace(" ", SPACE))


class Parts(NamedTuple):
    """Texts as runs, distinct runs as words, and the distinct words in order of their slots."""

    text_runs: np.ndarray  # where each text's runs start
    runs: np.ndarray  # each run's number
    run_words: np.ndarray  # where each distinct run's words start
    words: np.ndarray  # each word's number
    distinct: pa.Array
    slots: np.ndarray  # slot of each distinct word; those too long for the lattice come last, in none (-1)


def take_apart(texts: pa.ChunkedArray, vocabulary: Vocabulary, slots: int) -> Parts:
    texts = pc.fill_null(pa.concat_arrays(texts.chunks).cast(pa.large_string()), "")
    unusual = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.equal(texts, "")))
    split = pc.split_pattern(pc.if_else(unusual, "", texts), " ")
    if pc.any(unusual).as_py():
        found = pa.array([[run[1:] for run in RUN.findall(" " + text)] if text else [] for text in texts.filter(unusual).to_pylist()], split.type)
        rank = np.cumsum(unusual.to_numpy(zero_copy_only=False)) - 1 + len(split)
        split = pa.concat_arrays([split, found]).take(pa.array(np.where(unusual.to_numpy(zero_copy_only=False), rank, np.arange(len(split)))))
    runs = split.flatten().dictionary_encode()

    plain = pc.utf8_is_alpha(runs.dictionary).to_numpy(zero_copy_only=False) & vocabulary.plain
    order = np.argsort(~plain, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    others = [vocabulary.words(" " + run) for run in runs.dictionary.filter(pa.array(~plain)).to_pylist()]
    simple = pc.binary_join_element_wise(pa.scalar(SPACE, pa.large_string()), runs.dictionary.filter(pa.array(plain)), pa.scalar("", pa.large_string()))
    words = pa.concat_arrays([simple, pa.array([w for run in others for w in run], pa.large_string())]).dictionary_encode()

    distinct = words.dictionary
    ends = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1] if len(distinct) else np.zeros(1, np.int64)
    slot = (span_hashes(np.frombuffer(distinct.buffers()[2] or b"", np.uint8), ends[:-1], ends[1:]) % np.uint64(slots)).astype(np.int64)
    slot[pc.greater(pc.utf8_length(distinct), LONGEST).to_numpy(zero_copy_only=False)] = slots
    by_slot = np.argsort(slot, kind="stable")
    place = np.empty(len(slot), np.int64)
    place[by_slot] = np.arange(len(slot))
    slot = slot[by_slot]
    return Parts(
        split.offsets.to_numpy(), rank[runs.indices.to_numpy()], np.cumsum([0, *[1] * int(plain.sum()), *map(len, others)]), place[words.indices.to_numpy()],
        distinct.take(pa.array(by_slot)), np.where(slot == slots, -1, slot),
    )


def stamp(parts: Parts) -> int:
    """Tells whether a pack still has the same words in the same order when their ids come back."""
    return zlib.crc32(pc.binary_join(pa.ListArray.from_arrays([0, len(parts.distinct)], parts.distinct.cast(pa.string())), " ")[0].as_buffer())


def joined(values: pa.Array, groups: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For list array ``values``: the lists of each group's parts put together, as offsets and items."""
    taken = values.take(pa.array(parts))
    return taken.offsets.to_numpy()[groups], taken.flatten()


def pack(documents: DataFrame) -> DataFrame:
    """``pack, rows``: the documents as compressed Arrow tables of about PACK_BYTES."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = max(1, batch.num_rows * PACK_BYTES // max(1, batch.nbytes))
            for first in range(0, batch.num_rows, size):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.slice(first, size))
                yield pa.record_batch([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["pack", "rows"])
                number += 1

    return documents.mapInArrow(compress, "pack long, rows binary")


def unpacked(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def lattice(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``words`` with ``edges``: the pieces in each word, and its characters that are none.

    An edge has its cost, start, size and id; ``ends`` and ``inner`` are bit
    masks of the borders at its ends and within it, for words of up to 62
    characters.
    """
    pieces = words.sparkSession.createDataFrame(vocabulary.rows, "piece string, id int, score double")
    edge = "struct(-coalesce(score, -1e9D) as cost, start, size, id, shiftleft(1L, start) | shiftleft(1L, start + size) as ends, try_subtract(shiftleft(1L, start + size), shiftleft(1L, start + 1)) as inner)"
    return (
        words.withColumn("start", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(vocabulary.longest), F.char_length("word") - F.col("start")))))
        .withColumn("piece", F.expr("substring(word, start + 1, size)"))
        .join(F.broadcast(pieces), "piece", "left")
        .where("id is not null or size = 1")
        .groupBy(*words.columns)
        .agg(F.sort_array(F.collect_list(F.expr(edge))).alias("edges"))
    )


def merged_path(edges: Column) -> Column:
    """The word's pieces after all merges.

    An edge is a merge if both its ends and just one border within it stand.
    Borders that stand are the bits of a long, and in longer words the ones of
    a binary string.
    """
    return F.when(F.char_length("word") < 63, merged_short(edges)).otherwise(merged_long(edges))


def merged_long(edges: Column) -> Column:
    within = lambda borders, e: F.substring(borders, e["start"] + 1, e["size"] + 1).cast("string")
    whole = lambda e: F.concat(F.lit("1"), F.repeat(F.lit("0"), e["size"] - 1), F.lit("1"))

    def merge(borders: Column, e: Column) -> Column:
        here = within(borders, e)
        is_merge = here.startswith("1") & here.endswith("1") & (F.replace(here, F.lit("0"), F.lit("")) == "111")
        return F.when(is_merge, F.overlay(borders, whole(e).cast("binary"), e["start"] + 1)).otherwise(borders)

    borders = F.aggregate(edges, F.repeat(F.lit("1"), F.char_length("word") + 1).cast("binary"), merge)
    path = lambda borders: F.filter(edges, lambda e: within(borders, e) == whole(e))
    return F.element_at(F.transform(F.array(borders), path), 1)


def merged_short(edges: Column) -> Column:
    stands = lambda borders, e: borders.bitwiseAND(e["ends"]) == e["ends"]
    merge = lambda borders, e: F.when((F.bit_count(borders.bitwiseAND(e["inner"])) == 1) & stands(borders, e), borders.bitwiseAND(F.bitwise_not(e["inner"]))).otherwise(borders)
    borders = F.aggregate(edges, F.expr("shiftleft(1L, char_length(word) + 1) - 1"), merge)
    path = lambda borders: F.filter(edges, lambda e: (borders.bitwiseAND(e["inner"]) == 0) & stands(borders, e))
    return F.element_at(F.transform(F.array(borders), path), 1)


def viterbi_path(edges: Column) -> Column:
    """The word's pieces on the path of least cost; of equal paths the one found first."""
    kind = "array<struct<cost: double, path: array<struct<cost: double, start: int, size: int, id: int, ends: long, inner: long>>>>"
    start = F.transform(F.sequence(F.lit(0), F.char_length("word")), lambda i: F.struct(F.when(i == 0, 0.0).otherwise(float("inf")).alias("cost"), F.array().alias("path"))).cast(kind)

    def step(best: Column, e: Column) -> Column:
        cost = F.get(best, e["start"])["cost"] + e["cost"]
        longer = F.struct(cost.alias("cost"), F.array_append(F.get(best, e["start"])["path"], e).alias("path"))
        return F.transform(best, lambda old, i: F.when((i == e["start"] + e["size"]) & (cost < old["cost"]), longer).otherwise(old))

    by_start = F.transform(F.sort_array(F.transform(edges, lambda e: F.struct(e["start"], e["size"], e.alias("edge")))), lambda x: x["edge"])
    return F.aggregate(by_start, start, step, lambda best: F.element_at(best, -1)["path"])


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``words``, distinct rows with a ``word``, and its ``ids``; characters without a piece become their bytes' pieces."""
    path = (merged_path if vocabulary.merges else viterbi_path)(F.col("edges"))
    ordered = F.sort_array(F.transform(path, lambda e: F.struct(e["start"], e["id"])))

    def ids(e: Column) -> Column:
        if vocabulary.first_byte is None:
            return F.array(F.coalesce(e["id"], F.lit(vocabulary.unknown)))
        code = F.hex(F.substring(F.col("word"), e["start"] + 1, F.lit(1)))
        octets = F.transform(F.sequence(F.lit(1), F.shiftright(F.length(code), 1)), lambda i: (F.conv(F.substring(code, 2 * i - 1, F.lit(2)), 16, 10) + vocabulary.first_byte).cast("int"))
        return F.when(e["id"].isNotNull(), F.array(e["id"])).otherwise(octets)

    return lattice(words, vocabulary).select(*words.columns, F.flatten(F.transform(ordered, ids)).alias("ids"))


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``documents`` with ``pieces``, the ids that the model gives each whole text.

    The model must add a space in front, keep all others and change no
    character.  A null or empty text has no pieces.  A column named ``pieces``
    is replaced.
    """
    documents = documents.drop("pieces")
    vocabulary = Vocabulary(model_file)
    packs = pack(documents).repartition("pack")
    slots = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = np.uint16 if vocabulary.size <= 1 << 16 else np.uint32

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A pack's distinct words, one row a slot."""
        for batch in batches:
            for number, rows in zip(batch.column("pack"), batch.column("rows")):
                parts = take_apart(unpacked(rows)["text"], vocabulary, slots)
                asked, start = np.unique(parts.slots[parts.slots >= 0], return_index=True)
                ends = [*start, int((parts.slots >= 0).sum())]
                words = pc.binary_join(pa.ListArray.from_arrays(ends, parts.distinct.cast(pa.string())), " ")
                n, stamped = len(asked), stamp(parts)
                del parts
                pa.default_memory_pool().release_unused()
                yield pa.record_batch(
                    [pa.array(asked, pa.int32()), pa.array([number.as_py()] * n, pa.int64()), pa.array([stamped] * n, pa.int64()), words], names=["slot", "pack", "stamp", "words"]
                )

    def look_up(asked: pa.Table, encoded: pa.Table) -> pa.Table:
        """The ids of all words of a slot that packs ask for, with the number of each word's ids."""
        words = pc.split_pattern(asked["words"].combine_chunks(), " ")
        at = pc.index_in(words.flatten(), value_set=encoded["word"].combine_chunks())
        found = encoded["ids"].combine_chunks().take(at)
        sizes, ids = found.value_lengths().to_numpy().astype(np.uint16), found.flatten().to_numpy().astype(id_type)
        word_ends = words.offsets.to_numpy()
        id_ends = found.offsets.to_numpy()[word_ends]
        cut = lambda values, ends: pa.array([values[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())
        return pa.table({"pack": asked["pack"], "slot": asked["slot"], "stamp": asked["stamp"], "sizes": cut(sizes, word_ends), "ids": cut(ids, id_ends)})

    def answer(packs: pa.Table, answers: pa.Table) -> pa.Table:
        """The documents of a pack with their ids put together."""
        answers = answers.sort_by("slot")
        done = []
        for rows in packs["rows"]:
            rows = unpacked(rows)
            parts = take_apart(rows["text"], vocabulary, slots)
            if any(s != stamp(parts) for s in answers["stamp"].unique().to_pylist()):
                raise RuntimeError("the documents changed their order while they were encoded; save them first")
            model = vocabulary.model()
            before = len(model.encode("\n"))
            long_words = [model.encode("\n" + w)[before:] for w in parts.distinct.filter(pa.array(parts.slots < 0)).to_pylist()]
            sizes = np.frombuffer(b"".join(answers["sizes"].to_pylist()), np.uint16).astype(np.int64)
            ids = np.concatenate([np.frombuffer(b"".join(answers["ids"].to_pylist()), id_type), *long_words]).astype(np.int32)
            ends = np.cumsum([0, *sizes, *map(len, long_words)])
            word_ids = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids))
            run_ids = pa.LargeListArray.from_arrays(*joined(word_ids, parts.run_words, parts.words))
            ends, ids = joined(run_ids, parts.text_runs, parts.runs)
            done.append(rows.append_column("pieces", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)))
            del parts, sizes, word_ids, run_ids, ends, ids
            pa.default_memory_pool().release_unused()
        return pa.concat_tables(done)

    asked = packs.mapInArrow(ask, "slot int, pack long, stamp long, words string")
    asked = asked.repartition(slots, "slot")  # a slot's words become some fifty times as many substrings
    words = asked.select("slot", "pack", "stamp", F.explode(F.split("words", " ")).alias("word")).groupBy("slot", "word")
    words = words.agg(F.min("pack").alias("pack"), F.min("stamp").alias("stamp"))  # all columns, so that both uses share one shuffle
    words = words.where("pack is not null and stamp is not null").select("slot", "word")
    encoded = encode_words(words, vocabulary).withColumnRenamed("slot", "word_slot")
    found = asked.groupBy("slot").cogroup(encoded.groupBy("word_slot")).applyInArrow(look_up, "pack long, slot int, stamp long, sizes binary, ids binary")
    schema = StructType([*documents.schema.fields, StructField("pieces", ArrayType(IntegerType()))])
    return packs.groupBy("pack").cogroup(found.groupBy("pack")).applyInArrow(answer, schema)


def decode(documents: DataFrame, model_file: str, column: str = "decoded") -> DataFrame:
    """``documents`` with the text of ``pieces``, in a column of the given name (replaced if there).

    Pieces are put together as hexadecimal bytes, since a character can be spread over several of them.
    """
    vocabulary = Vocabulary(model_file)
    codes = {i: piece.replace(SPACE, " ").encode().hex() for piece, i, _ in vocabulary.rows}
    codes |= {vocabulary.first_byte + b: f"{b:02x}" for b in range(256)} if vocabulary.first_byte is not None else {}
    table = F.split(F.lit(",".join(codes.get(i, "") for i in range(max(codes) + 1))), ",")
    joined = F.array_join(F.transform(F.coalesce("pieces", F.array().cast("array<int>")), lambda i: F.get(table, i)), "")
    return documents.withColumn(column, F.decode(F.unhex(F.substring(joined, F.lit(3), F.length(joined))), "UTF-8"))
