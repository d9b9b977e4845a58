"""The pipeline's stages over the stored tables."""

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns + ["pieces"] * (name == "piece encoding")
        sizes.append(docs.count())
    rules, lines, near, mixed, encoded = sizes[1:]
    assert 0.6 * sizes[0] < rules < sizes[0] and lines == rules and 0.7 * lines < near < lines
    assert 0.8 * near < mixed < 1.2 * near and encoded == mixed
