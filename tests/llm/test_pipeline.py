import os

import corpus_pipeline


def test_stages_keep_the_columns_and_good_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = start = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == start.columns
    good = labels.filter("quality = 1").join(start, "doc_id")
    assert docs.join(good, "doc_id", "left_semi").count() > 0.8 * good.count()
    bad = labels.filter("quality = 0")
    assert docs.join(bad, "doc_id").count() < 0.05 * bad.count()


def test_whole_run(spark, data_dir):
    tokens = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert tokens.filter("n_tokens > 0").count() > 0 and tokens.filter("not exact").count() == 0
