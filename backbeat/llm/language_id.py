"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is the product of
its letters' vectors, each rotated by its place; a text is the sum of its
trigrams. A language's prototype is the mean over its training texts, and a text
gets the language whose prototype has the largest cosine with it.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.llm.arrays import chunks
from backbeat.sources.tables import table_path

DIMENSIONS = 1024
#: Letters are numbered 1-26 for a-z; all others share the remaining numbers.
LETTERS = 128
UNKNOWN = "und"
#: Numbers in a table of texts, or of dimensions, by trigrams held at a time.
CELLS = 1 << 25


@cache
def _letter_numbers() -> np.ndarray:
    """Number of every code point's letter; 0 for what is no letter."""
    codes = np.arange(0x110000)
    numbers = 27 + codes % (LETTERS - 27)
    numbers[97:123] = np.arange(1, 27)
    letters = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)
    return np.where(letters, numbers, 0).astype(np.int32)


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bind the rotated vectors of the three letters of each trigram."""
    letters = _letter_vectors()
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (
        first[trigrams // LETTERS**2] * second[trigrams // LETTERS % LETTERS] * letters[trigrams % LETTERS]
    )


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of all texts and the text each belongs to. Whatever stands
    between letters, and each end of a text, counts as one blank."""
    lowered = [(text or "").lower() for text in texts]
    joined = " " + "  ".join(lowered) + " "
    numbers = _letter_numbers()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 2
    owner = np.repeat(np.arange(len(texts)), lengths)
    keep = np.ones(len(numbers), bool)
    keep[1:] = (numbers[1:] > 0) | (numbers[:-1] > 0) | (owner[1:] != owner[:-1])
    numbers, owner = numbers[keep], owner[keep]
    trigrams = (numbers[:-2] * LETTERS + numbers[1:-1]) * LETTERS + numbers[2:]
    whole = (owner[:-2] == owner[2:]) & (numbers[1:-1] > 0)
    return trigrams[whole], owner[:-2][whole]


def bundle(trigrams: np.ndarray, row: np.ndarray, rows: int, weight: np.ndarray | None = None) -> np.ndarray:
    """Sum of the trigrams' vectors for every row. Texts of many letters have very many
    trigrams, so they are taken in portions."""
    known, place = np.unique(trigrams, return_inverse=True)
    width = max(1, CELLS // max(rows, DIMENSIONS))
    order = np.argsort(place, kind="stable") if len(known) > width else slice(None)
    place, row, weight = place[order], row[order], None if weight is None else weight[order]
    total = np.zeros((rows, DIMENSIONS), np.float32 if weight is None else float)
    for start in range(0, len(known), width):
        some = known[start : start + width]
        part = slice(None) if len(known) <= width else slice(*np.searchsorted(place, [start, start + width]))
        cells = row[part] * len(some) + place[part] - start
        counts = np.bincount(cells, None if weight is None else weight[part], rows * len(some)).reshape(rows, -1)
        total += counts.astype(total.dtype, copy=False) @ trigram_vectors(some)
    return total


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the texts' mean trigram vectors for each language of a partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in chunks(batches, "text"):
        trigrams, owner = _trigrams(batch.column("text").to_pylist())
        if not len(trigrams):
            continue
        weight = 1 / np.bincount(owner, minlength=batch.num_rows)[owner]
        langs, lang = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
        for name, vector in zip(langs, bundle(trigrams, lang[owner], len(langs), weight), strict=True):
            sums[name] = sums.get(name, 0) + vector
    for name, vector in sums.items():
        yield pa.RecordBatch.from_pydict(
            {"lang": [name] * DIMENSIONS, "dimension": np.arange(DIMENSIONS), "value": vector}
        )


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit vector of every language from rows of ``text`` and non-null ``lang``.

    Partitions send one vector per language, which Spark adds up by dimension,
    so what reaches the driver depends only on the number of languages.
    """
    rows = (
        labelled.where("lang is not null and text is not null")
        .select("text", "lang")
        .mapInArrow(_bundles, "lang string, dimension long, value double")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    found: dict[str, np.ndarray] = {}
    for row in rows:
        found.setdefault(row.lang, np.zeros(DIMENSIONS))[row.dimension] = row.value
    return {name: found[name] / (np.linalg.norm(found[name]) or 1) for name in sorted(found)}


def identify(texts: list[str | None], prototypes: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """Language and score of every text; see :func:`predict_language`."""
    names = list(prototypes)
    trigrams, owner = _trigrams(texts)
    if not names or not len(trigrams):
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    documents = bundle(trigrams, owner, len(texts))
    length = np.linalg.norm(documents, axis=1, keepdims=True)
    documents /= np.where(length > 0, length, 1)
    # what all languages share says nothing about which one it is
    profiles = np.array([prototypes[name] for name in names])
    shared = profiles.mean(axis=0) if len(names) > 1 else 0
    profiles, documents = profiles - shared, documents - shared
    cosines = documents @ profiles.T
    cosines /= np.linalg.norm(documents, axis=1, keepdims=True) * np.linalg.norm(profiles, axis=1) + 1e-12
    best = cosines.argmax(axis=1)
    lettered = np.bincount(owner, minlength=len(texts)) > 0
    scores = np.where(lettered, np.clip((1 + cosines.max(axis=1)) / 2, 0, 1), 0.0)
    return [names[b] if some else UNKNOWN for b, some in zip(best, lettered, strict=True)], scores


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) from whole texts.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when no language was learned. Only ``text`` decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            langs, scores = identify(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "lang_pred": langs, "score": scores}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document; a null id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the whole ``documents`` table; a fifth is held out."""
    docs = spark.read.parquet(table_path(spark, root, "documents"))
    prototypes = learn_prototypes(docs.where(fold(F.col("doc_id"), 5) != 0))
    return predict_language(docs, prototypes).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score"
    )
