"""Reports of the text operators over the stored tables."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession, functions as F

from sellerlens.llm import classifier, clusters, hosts, lines, mixing, passages, pieces, pseudonyms, rules, search, secrets, simhash


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier passages, and a digest of the others."""
    kept = passages.remove_repeats(table(spark, sf_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its fingerprint and the smallest document of its group."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"), words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many lines other documents hold already, and a digest of the rest."""
    kept = lines.drop_shared_lines(table(spark, sf_dir, "documents"), min_chars=10, max_documents=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents, repeated so that a source's share follows the square root of its length."""
    return mixing.mix_sources(table(spark, sf_dir, "documents"), smoothing=0.5)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its text statistics and whether the rules learned from the labels keep it."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    learned = rules.rules_from_labels(documents, table(spark, sf_dir, "labels"))
    return rules.judge(documents, learned).drop("text")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the classifier's score; a fifth of the documents is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = classifier.train(documents, table(spark, sf_dir, "labels").where(~held_out))
    scored = classifier.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def top_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector its five best matches among all others."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


#: Hosts and paths with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page, its host, path and whether rules or the host's links let it in."""
    return hosts.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def pseudonymised(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal data.

    The key is the session's ``spark.sellerlens.pseudonymKey``.  Without one a
    key is drawn for this run alone, and nobody can take the pseudonyms back.
    """
    key = spark.conf.get("spark.sellerlens.pseudonymKey", None) or token_hex(32)
    return pseudonyms.replace_personal_data(table(spark, sf_dir, "documents"), key)


def encoded_documents(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document, its piece ids and whether they decode to the same text.

    ``model_file`` is by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(table(spark, sf_dir, "documents").select("doc_id", "text"), model_file)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode(encoded, model_file).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", same.alias("restored"))


def found_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many credentials its text holds and where."""
    found = secrets.find_secrets(table(spark, sf_dir, "documents"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != secrets.LEARNED)
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector, its cluster of eight, its squared distance, and the clusters' inertia and centroid."""
    found = clusters.cluster(table(spark, sf_dir, "embeddings"), k=8, rounds=10, dims=64, scale=1024)
    centroid = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)
