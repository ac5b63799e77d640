from pyspark.sql import functions as F

from backbeat.llm import quality_model

GOOD = "rivers carry water from the hills to the sea"
BAD = "buy buy cheap cheap pills now now"


def test_held_out_labels_are_predicted_better_than_by_the_commonest(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("quality is not null")
    found = quality_model.run_quality(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id")
    right, good = found.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg("quality")
    ).first()
    assert right > max(good, 1 - good) + 0.02


def test_every_row_gets_a_score_and_good_ones_stay(spark):
    rows = [(i, GOOD if i % 2 else BAD, "x") for i in range(40)]
    rows += [(50, None, "x"), (51, "", None), (None, GOOD, "x"), (52, BAD + " " + "cheap pills " * 40_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(None, 1), (31, None)], "doc_id long, label int")
    model = quality_model.train(docs, labels)
    scored = quality_model.score_quality(docs, model).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.score <= 1 for r in scored)
    kept = quality_model.keep_good(docs, model)
    assert kept.columns == docs.columns
    kept = {r.doc_id for r in kept.collect()}
    assert kept - {50, 51} == {i for i in range(40) if i % 2} | {None}
    assert quality_model.score_quality(docs.limit(0), model).count() == 0


def test_without_labels_texts_are_as_likely_good_as_bad(spark):
    docs = spark.createDataFrame([(1, GOOD), (2, None)], "doc_id long, text string")
    model = quality_model.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [round(r.score, 6) for r in quality_model.score_quality(docs, model).collect()] == [0.5, 0.5]
