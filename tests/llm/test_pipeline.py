import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_shrink(spark):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact_dedup", "near_dedup", "mix", "encode"]
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, data_dir("odd")).checkpoint()
        assert after.columns == docs.columns
        counts.append(after.count())
        docs = after
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]


def test_run(spark):
    got = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert got.count() > 100 and {"doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"} <= set(got.columns)
    assert got.filter("size(ids) <> n_tokens").isEmpty()
