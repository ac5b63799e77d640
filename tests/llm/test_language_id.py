import numpy as np
from pyspark.sql import functions as F

from backbeat.llm import language_id


def test_most_held_out_texts_get_their_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    truth = docs.where("lang is not null and length(text) > 40").select("doc_id", "lang")
    found = language_id.run_language_id(spark, f"{data_dir}/sf0.01").where("held_out")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9


def test_texts_without_letters_are_undetermined(spark):
    known = spark.createDataFrame(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("no language", None)],
        "text string, lang string",
    )
    prototypes = language_id.learn_prototypes(known)
    assert list(prototypes) == ["de", "en"]
    rows = [(1, "the dog and the cat", "x"), (2, None, "x"), (3, "", None), (4, "12 + 3!", "x"), (None, "und der Hund", "x")]
    rows += [(5, "und die Katze " * 30_000, "x"), (1, "the dog and the cat", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = [(r.doc_id, r.lang_pred) for r in language_id.predict_language(docs, prototypes).collect()]
    expected = [(1, "en"), (2, "und"), (3, "und"), (4, "und"), (None, "de"), (5, "de"), (1, "en")]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert language_id.predict_language(docs.limit(0), prototypes).count() == 0


def test_nothing_learned_leaves_every_text_undetermined(spark):
    prototypes = language_id.learn_prototypes(spark.createDataFrame([], "text string, lang string"))
    langs, scores = language_id.identify(["some text", None], prototypes)
    assert langs == ["und", "und"]
    assert np.array_equal(scores, [0, 0])


def test_portions_of_trigrams_change_nothing(monkeypatch):
    """Texts in scripts of many letters have too many trigrams for one table."""
    random = np.random.default_rng(3)
    texts = ["".join(map(chr, random.integers(0x4E00, 0x9FA5, 130))) for _ in range(200)]
    trigrams, owner = language_id._trigrams(texts)
    weight = 1 / np.bincount(owner)[owner]
    whole = [language_id.bundle(trigrams, owner, 200), language_id.bundle(trigrams, owner % 3, 3, weight)]
    monkeypatch.setattr(language_id, "CELLS", 1 << 17)
    parts = [language_id.bundle(trigrams, owner, 200), language_id.bundle(trigrams, owner % 3, 3, weight)]
    for one, other in zip(whole, parts):
        assert np.abs(one).max() > 0 and np.allclose(one, other, atol=1e-3)
