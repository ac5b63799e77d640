"""Keeping stored genres in line with the tag service, whose tags change over time.

Enrichment looks up only artists without genres, so those it once labelled keep their
genres for good. This job goes over all stored artists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.functions.tags import STATUS_OK
from backbeat.operators.enrichment import enrichment_status, found_genres
from backbeat.plans.enrich import new_genre_rows
from backbeat.sources.warehouse import Warehouse


def genre_changes(status: DataFrame, links: DataFrame, genres: DataFrame) -> DataFrame:
    """``artist_id``, ``genre_name`` and ``change`` ('added' or 'removed') that bring the
    links of artists with an ok response to exactly the genres of that response."""
    answered = status.where(F.col("status") == STATUS_OK).select("artist_id").distinct()
    stored = links.join(answered, "artist_id", "left_semi").join(genres, "genre_id")
    stored = stored.select("artist_id", "genre_name", F.lit(1).alias("stored")).distinct()
    found = found_genres(status).withColumn("found", F.lit(1))
    both = stored.join(found, ["artist_id", "genre_name"], "full").where("stored is null or found is null")
    return both.select(
        "artist_id", "genre_name", F.when(F.col("found").isNull(), "removed").otherwise("added").alias("change")
    )


def refresh_artist_genres(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Link every stored artist to exactly the genres of its latest tag response; returns
    the changes of :func:`genre_changes`.

    Only ok responses change anything, so a failed lookup costs no artist its genres.
    Links to artists or genres that are not stored stay. New genre names are written
    first and all links in one step, so a rerun after a crash finds the same changes, and
    a rerun after success none.
    """
    load_id = wh.new_load_id()
    wh.create_missing(["dim_artists", "dim_genres", "bridge_artist_genres"])
    status = wh.stage("genre_status", enrichment_status(wh.read("dim_artists"), responses), load_id)
    links = wh.read("bridge_artist_genres")
    changes = wh.stage("genre_changes", genre_changes(status, links, wh.read("dim_genres")), load_id)
    kinds = {row.change for row in changes.select("change").distinct().collect()}
    if "added" in kinds:
        new = new_genre_rows(changes.where("change = 'added'"), wh.read("dim_genres"), wh.largest_id("dim_genres"))
        new = wh.stage("new_genres", new, load_id)
        if not new.isEmpty():
            wh.append("dim_genres", new, load_id)
    genres = wh.read("dim_genres")
    # a name stored under several ids is linked by the smallest, and unlinked from all
    ids = genres.groupBy("genre_name").agg(F.min("genre_id").alias("genre_id"))
    added = changes.where("change = 'added'").join(ids, "genre_name").select("artist_id", "genre_id")
    if "removed" in kinds:
        removed = changes.where("change = 'removed'").join(genres, "genre_name").select("artist_id", "genre_id")
        kept = links.join(removed, ["artist_id", "genre_id"], "left_anti")
        wh.replace("bridge_artist_genres", kept.unionByName(added))
    elif kinds:
        wh.append("bridge_artist_genres", added, load_id)
    return changes
