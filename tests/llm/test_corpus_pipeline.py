import corpus_pipeline
from backbeat.sources.tables import table_path


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = first = spark.read.parquet(table_path(spark, root, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, root).checkpoint()
        assert left.columns == first.columns, name
        assert 0 < left.count() <= docs.count(), name
        docs = left
    assert docs.count() < first.count()
    ids = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == ids
