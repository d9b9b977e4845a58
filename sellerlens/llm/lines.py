"""Removal of lines that many documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from sellerlens.llm.skew import attach

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def drop_shared_lines(documents: DataFrame, min_chars: int = 10, max_documents: int = 1) -> DataFrame:
    """``documents`` with shared lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z.  A line of at least ``min_chars`` characters that more
    than ``max_documents`` documents hold stays only in the one with the
    smallest doc_id, there in all its places.  A null or empty text is one
    empty line; its text comes back empty.  Rows that share doc_id and text
    count as one document and lose the same lines; a row without doc_id keeps
    all of its lines.  Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    documents = documents.withColumn("text", F.coalesce("text", F.lit("")))
    version = F.xxhash64("text")
    lines = (
        documents.where("doc_id is not null")
        .select("doc_id", version.alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE)))
        .where(F.char_length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .select("doc_id", "version", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )
    holders = F.count_distinct("doc_id") if max_documents > 1 else F.when(F.min("doc_id") < F.max("doc_id"), 2).otherwise(1)
    shared = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), holders.alias("holders"), F.count("*").alias("n")).where(F.col("holders") > max_documents)
    dropped = (
        attach(lines, shared.drop("holders").checkpoint(), ["h1", "h2"])
        .where("doc_id > keeper")
        .groupBy(F.col("doc_id").alias("own_id"), F.col("version").alias("own_version"))
        .agg(F.collect_set("place").alias("own_places"))
    )
    places = F.array_except(F.sequence(F.lit(0), F.size("own_lines") - 1), F.coalesce("own_places", F.array().cast("array<int>")))
    return (
        documents.join(dropped, (F.col("doc_id") == F.col("own_id")) & (version == F.col("own_version")), "left")
        .withColumn("own_lines", F.split("text", "\n", -1))
        .withColumn("text", F.when(F.col("own_places").isNull(), F.col("text")).otherwise(F.array_join(F.transform(places, lambda i: F.get("own_lines", i)), "\n")))
        .withColumn("n_lines", F.size("own_lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("own_places"), F.lit(0)).cast("long"))
        .drop("own_id", "own_version", "own_places", "own_lines")
    )
