"""Tracks that a listener has not played yet but may like, learned from all plays.

Listeners and tracks get short vectors by matrix factorisation of who played what, and a
track's score for a listener is the product of theirs. The best tracks are found without
scoring every pair: tracks are searched in blocks of falling vector length, and a listener
is done as soon as no vector of the next block is long enough to reach the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.operators.keys import assign_sequential_ids
from backbeat.sources.fs import new_scratch_dir

RECOMMENDED = 10

#: Length of the vectors, and how strongly they are drawn to zero. Weak tastes need much
#: of it, or chance plays are taken for taste.
RANK = 16
REGULARISATION = 0.5

#: Tracks searched at a time, and listeners that a task compares with them at a time.
BLOCK_TRACKS = 1 << 16
LISTENERS_AT_ONCE = 64

STATE = "listener_id string, factors array<float>, scores array<double>, tracks array<string>"


def heard_tracks(plays: DataFrame) -> DataFrame:
    """``listener_id``, ``track_id`` and ``n``, the number of plays, from distinct plays."""
    known = plays.where(F.col("listener_id").isNotNull() & F.col("track_id").isNotNull())
    return known.groupBy("listener_id", "track_id").agg(F.count(F.lit(1)).alias("n"))


def _numbered(heard: DataFrame, column: str) -> DataFrame:
    first_letters = F.substring(column, 1, 2)
    return assign_sequential_ids(heard.select(column).distinct(), [column], first_letters, 0, f"{column}_no", "int")


def taste_vectors(heard: DataFrame, rank: int = RANK, regularisation: float = REGULARISATION) -> tuple[DataFrame, DataFrame]:
    """``factors`` of every listener and of every track."""
    spark = heard.sparkSession
    folder = new_scratch_dir(spark, "tastes")
    names = {}
    for column in ("listener_id", "track_id"):
        _numbered(heard, column).write.parquet(f"{folder}/{column}")
        names[column] = spark.read.parquet(f"{folder}/{column}")
    ratings = heard.join(names["listener_id"], "listener_id").join(names["track_id"], "track_id")
    model = ALS(
        rank=rank,
        regParam=regularisation,
        implicitPrefs=True,
        userCol="listener_id_no",
        itemCol="track_id_no",
        ratingCol="strength",
        seed=1,
    ).fit(ratings.withColumn("strength", F.log1p("n").cast("float")))
    vectors = []
    for column, factors in (("listener_id", model.userFactors), ("track_id", model.itemFactors)):
        named = factors.join(names[column], factors["id"] == names[column][f"{column}_no"])
        named.select(column, F.col("features").alias("factors")).write.parquet(f"{folder}/{column}_vectors")
        vectors.append(spark.read.parquet(f"{folder}/{column}_vectors"))
    return vectors[0], vectors[1]


def _search(block, k: int):
    """Compare listeners with a block of tracks; keep each one's best ``k`` so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, factors = block.value
        for batch in batches:
            for start in range(0, batch.num_rows, LISTENERS_AT_ONCE):
                part = batch.slice(start, LISTENERS_AT_ONCE).to_pydict()
                products = np.array(part["factors"], float) @ factors.T
                scores, tracks = [], []
                for row, heard in enumerate(part.pop("heard")):
                    products[row, heard or []] = -np.inf
                    best = np.argsort(-products[row], kind="stable")[:k]
                    found = [(-products[row, i], names[i]) for i in best if products[row, i] > -np.inf]
                    found += [(-s, t) for s, t in zip(part["scores"][row], part["tracks"][row])]
                    found = sorted(found)[:k]
                    scores.append([-s for s, _ in found])
                    tracks.append([t for _, t in found])
                yield pa.RecordBatch.from_pydict(
                    {
                        "listener_id": pa.array(part["listener_id"], pa.string()),
                        "factors": pa.array(part["factors"], pa.list_(pa.float32())),
                        "scores": pa.array(scores, pa.list_(pa.float64())),
                        "tracks": pa.array(tracks, pa.list_(pa.string())),
                    }
                )

    return run


def best_unheard(listeners: DataFrame, tracks: DataFrame, heard: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """``listener_id``, ``rank``, ``track_id`` and ``score`` of the ``k`` tracks with the
    highest scores among those that the listener has not heard, ties by track id."""
    spark = listeners.sparkSession
    folder = new_scratch_dir(spark, "recommendations")
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    blocks = max(1, -(-tracks.count() // BLOCK_TRACKS))
    ordered = tracks.withColumn("length", length).repartitionByRange(blocks, F.desc("length"), "track_id")
    ordered.withColumn("block", F.spark_partition_id()).write.parquet(f"{folder}/tracks")
    ordered = spark.read.parquet(f"{folder}/tracks")
    longest = ordered.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").collect()

    none = F.array()
    waiting = listeners.select(
        "listener_id", "factors", none.cast("array<double>").alias("scores"), none.cast("array<string>").alias("tracks")
    )
    finished = spark.createDataFrame([], STATE)
    for step, (block, _) in enumerate(longest):
        rows = ordered.where(F.col("block") == block).orderBy("track_id").collect()
        names = [row.track_id for row in rows]
        shared = spark.sparkContext.broadcast((names, np.array([row.factors for row in rows], float)))
        places = F.broadcast(spark.createDataFrame(list(zip(names, range(len(names)))), "track_id string, place int"))
        known = heard.join(places, "track_id").groupBy("listener_id").agg(F.collect_list("place").alias("heard"))
        searched = waiting.join(known, "listener_id", "left").mapInArrow(_search(shared, k), STATE)
        searched.write.parquet(f"{folder}/{step}")
        searched = spark.read.parquet(f"{folder}/{step}")
        if step + 1 == len(longest):
            finished = finished.unionByName(searched)
            break
        reach = length * longest[step + 1].length
        done = (F.size("scores") == k) & (F.element_at("scores", -1) > reach)
        finished = finished.unionByName(searched.where(done))
        waiting = searched.where(~F.coalesce(done, F.lit(False)))
        if waiting.isEmpty():
            break
    best = finished.select("listener_id", F.posexplode(F.arrays_zip("scores", "tracks")).alias("at", "found"))
    return best.select(
        "listener_id",
        (F.col("at") + 1).alias("rank"),
        F.col("found.tracks").alias("track_id"),
        F.col("found.scores").alias("score"),
    )


def recommend_tracks(plays: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` best unheard tracks of every listener with a known track among distinct
    ``plays`` (listener_id, played_at, track_id)."""
    heard = heard_tracks(plays)
    return best_unheard(*taste_vectors(heard), heard, k)


def held_out_hits(plays: DataFrame, k: int = RECOMMENDED) -> dict[str, float]:
    """How well unheard tracks are found again, for judging a model before using it.

    A fifth of every listener's tracks is hidden. Returned is the share of listeners'
    ``k`` recommendations that are hidden tracks, for the model and for simply the most
    played tracks that the listener has not heard.
    """
    heard = heard_tracks(plays)
    hidden = F.pmod(F.xxhash64("listener_id", "track_id"), F.lit(5)) == 0
    known, sought = heard.where(~hidden), heard.where(hidden).select("listener_id", "track_id")
    model = best_unheard(*taste_vectors(known), known, k)

    # the most played tracks are those with the highest product when everybody's vector is 1
    counts = known.groupBy("track_id").agg(F.array(F.sum("n").cast("float")).alias("factors"))
    everybody = known.select("listener_id").distinct().withColumn("factors", F.array(F.lit(1.0).cast("float")))
    popular = best_unheard(everybody, counts, known, k)
    rates = {}
    for name, offer in (("model", model), ("most played", popular)):
        hits = offer.join(sought.withColumn("hit", F.lit(1)), ["listener_id", "track_id"], "left")
        rates[name] = hits.agg(F.sum(F.coalesce("hit", F.lit(0))) / F.count(F.lit(1))).first()[0]
    return rates
