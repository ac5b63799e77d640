"""One id per artist: names that the migration used as ids give way to the ids that
later polls brought for the same artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.functions.text import strip_unicode
from backbeat.sources.warehouse import Warehouse

RESULT_COLUMNS = "old_artist_id string, artist_id string, tracks bigint, genres bigint"


def replaced_ids(dim_artists: DataFrame) -> DataFrame:
    """``old_artist_id`` and ``artist_id`` of every artist stored under its name that has
    exactly one counterpart with an id of its own and, but for white space around it, the
    same name."""
    named = F.col("artist_id") == F.col("artist_name")
    old = dim_artists.where(named).select(F.col("artist_id").alias("old_artist_id"))
    others = (
        dim_artists.where(~named)
        .groupBy(strip_unicode(F.col("artist_name")).alias("old_artist_id"))
        .agg(F.min("artist_id").alias("artist_id"), F.max("artist_id").alias("last"))
    )
    return old.join(others.where(F.col("artist_id") == F.col("last")).drop("last"), "old_artist_id")


def relinked(links: DataFrame, replaced: DataFrame) -> DataFrame:
    """The links with replaced artist ids; links that become equal are kept once."""
    new = replaced.select(F.col("old_artist_id").alias("artist_id"), F.col("artist_id").alias("_new"))
    joined = links.join(new, "artist_id", "left")
    return joined.withColumn("artist_id", F.coalesce("_new", "artist_id")).select(*links.columns).distinct()


def merge_artist_ids(wh: Warehouse) -> DataFrame:
    """Move the credits and genres of artists stored under their names to their real ids.

    Returns one row per replaced id with the numbers of tracks and genres that are linked
    to the new id afterwards. The links are rewritten before the old artists go. Until
    then a rerun finds the same ids to replace, so it finishes what a broken-off run
    began, and no link ever leads to a missing artist. After that, it changes nothing.
    """
    load_id = wh.new_load_id()
    replaced = wh.stage("replaced_artists", replaced_ids(wh.read("dim_artists")), load_id)
    if replaced.isEmpty():
        return wh.spark.createDataFrame([], RESULT_COLUMNS)
    old = replaced.select(F.col("old_artist_id").alias("artist_id"))
    result = replaced
    for table, count in (("bridge_track_artists", "tracks"), ("bridge_artist_genres", "genres")):
        if not wh.read(table).join(old, "artist_id", "left_semi").isEmpty():
            wh.replace(table, relinked(wh.read(table), replaced))
        linked = wh.read(table).join(replaced.select("artist_id").distinct(), "artist_id", "left_semi")
        linked = linked.groupBy("artist_id").agg(F.count(F.lit(1)).alias(count))
        result = result.join(linked, "artist_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("tracks", "genres")]
    result = wh.stage("merged_artists", result.select("old_artist_id", "artist_id", *counts), load_id)
    wh.replace("dim_artists", wh.read("dim_artists").join(old, "artist_id", "left_anti"))
    return result
