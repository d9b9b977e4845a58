"""Search terms that are one typing error away from a tracked keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain(text: Column) -> Column:
    """Lower case, no outer spaces, one space between words."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))


def variants(rows: DataFrame, text: str) -> DataFrame:
    """``variant, <text>_hash``: hashes of each text itself and of the text without one of its characters.

    Texts within one edit of each other share at least one of them.  Of equal
    neighbours only the first is left out, since the others give the same.
    """
    value, i = F.col(text), F.col("_i")
    places = rows.select("seller_id", text, F.explode(F.sequence(F.lit(0), F.char_length(value))).alias("_i"))
    places = places.where((i < 2) | (F.substring(value, i, 1) != F.substring(value, i - 1, 1)))
    variant = F.concat(F.substring(value, 1, i - 1), F.substring(value, i + 1, F.char_length(value)))
    return places.select(F.xxhash64("seller_id", variant).alias("variant"), F.xxhash64("seller_id", text).alias(f"{text}_hash"))


def misspelt_terms(terms: DataFrame, keywords: DataFrame) -> DataFrame:
    """``seller_id, term, keyword, ...``: terms that one inserted, deleted or replaced character turns into a keyword.

    ``terms`` has ``seller_id``, ``term`` and further columns that are kept;
    ``keywords`` has ``seller_id`` and ``keyword``; both are plain texts, each
    once per seller.  Terms that are keywords themselves are left out.  Texts
    meet through the variants they share, so only likely pairs are compared.
    A text has about as many variants as characters: only hashes are shuffled
    for them, and neither side is broadcast, whatever size Spark expects.
    """
    known = keywords.withColumnRenamed("keyword", "term")
    unknown = terms.join(known, ["seller_id", "term"], "left_anti")
    likely = variants(unknown, "term").join(variants(keywords, "keyword").hint("merge"), "variant").select("term_hash", "keyword_hash").distinct()
    texts = keywords.select("seller_id", "keyword", F.xxhash64("seller_id", "keyword").alias("keyword_hash"))
    pairs = likely.join(texts, "keyword_hash").withColumnRenamed("seller_id", "keyword_seller")
    near = unknown.withColumn("term_hash", F.xxhash64("seller_id", "term")).join(pairs, "term_hash")
    near = near.where((F.col("seller_id") == F.col("keyword_seller")) & (F.levenshtein("term", "keyword", 1) == 1))
    return near.select("seller_id", "term", "keyword", *[c for c in terms.columns if c not in ("seller_id", "term")])
