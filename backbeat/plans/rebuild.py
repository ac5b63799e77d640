"""Building the whole star anew from its sources: polls, the old flat table and the tag
responses. Old plays end up with the artists that the polls know by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backbeat.functions.text import strip_unicode
from backbeat.operators.keys import insert_if_absent
from backbeat.operators.legacy import legacy_links, legacy_tracks
from backbeat.operators.normalize import credits
from backbeat.operators.quality import INT_MAX, INT_MIN, MAX_ID_LENGTH
from backbeat.plans.enrich import enrich_genres
from backbeat.plans.load import append_plays, load_star_quarantine
from backbeat.sources.warehouse import Warehouse


def flat_row_reasons() -> Column:
    """Why a row of the flat table cannot be loaded; empty for good rows."""
    length_ms = F.col("duration_s").cast("long") * 1000
    checks = {
        "null_played_at": F.col("played_at").isNull(),
        "null_track_name": F.col("track_name").isNull(),
        "null_track_id": F.col("track_id").isNull(),
        "long_track_id": F.char_length("track_id") > MAX_ID_LENGTH,
        "duration_overflow": ~length_ms.between(INT_MIN, INT_MAX),
    }
    return F.array_compact(F.array(*(F.when(broken, reason) for reason, broken in checks.items())))


def ids_by_name(artists: DataFrame) -> DataFrame:
    """``name``, without white space around it, and ``known_id`` where exactly one artist
    has that name."""
    named = artists.groupBy(strip_unicode(F.col("artist_name")).alias("name"))
    named = named.agg(F.min("artist_id").alias("known_id"), F.max("artist_id").alias("last"))
    return named.where("known_id = last").drop("last")


def artist_summary(wh: Warehouse) -> DataFrame:
    """Every stored artist with the plays of its tracks and its genre names in order."""
    counts = wh.read("fact_recently_played").groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    plays = counts.join(wh.read("bridge_track_artists"), "track_id").groupBy("artist_id").agg(F.sum("n").alias("plays"))
    genres = wh.read("bridge_artist_genres").join(wh.read("dim_genres"), "genre_id")
    genres = genres.groupBy("artist_id").agg(F.sort_array(F.collect_set("genre_name")).alias("genres"))
    return (
        wh.read("dim_artists").join(plays, "artist_id", "left").join(genres, "artist_id", "left")
        .select(
            "artist_id",
            "artist_name",
            F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
            F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        )
    )


def add_flat_plays(wh: Warehouse, flat: DataFrame, polled: DataFrame) -> None:
    """Add the flat table's tracks, credits and plays to a star loaded from ``polled``
    items.

    Polled tracks keep their credits. Other tracks get the names in their credit strings:
    one that exactly one polled artist has means that artist, any other is its own id. A
    time at which some play is stored gets no second one, so a rerun adds nothing.
    """
    load_id = wh.new_load_id()
    rows = wh.stage("flat_rows", flat.withColumn("reasons", flat_row_reasons()), load_id)
    bad = rows.select("id", F.explode("reasons").alias("reason"))
    wh.append("flat_quarantine", insert_if_absent(bad, wh.read("flat_quarantine"), ["id", "reason"]), load_id)
    good = rows.where(F.size("reasons") == 0).drop("reasons")

    others = good.join(polled.select("track_id").distinct(), "track_id", "left_anti")
    polled_ids = credits(polled).select("artist_id").distinct()
    known = ids_by_name(wh.read("dim_artists").join(polled_ids, "artist_id", "left_semi"))
    links = legacy_links(others).withColumnRenamed("artist_id", "name").where("name != ''").join(known, "name", "left")
    links = links.where(F.col("known_id").isNotNull() | (F.char_length("name") <= MAX_ID_LENGTH))
    links = wh.stage("flat_links", links, load_id)

    artists = links.where("known_id is null").select(F.col("name").alias("artist_id"), F.col("name").alias("artist_name"))
    wh.append("dim_artists", insert_if_absent(artists.distinct(), wh.read("dim_artists"), ["artist_id"]), load_id)
    wh.append("dim_tracks", insert_if_absent(legacy_tracks(others), wh.read("dim_tracks"), ["track_id"]), load_id)
    pairs = links.select("track_id", F.coalesce("known_id", "name").alias("artist_id")).distinct()
    stored = wh.read("bridge_track_artists")
    wh.append("bridge_track_artists", insert_if_absent(pairs, stored, ["track_id", "artist_id"]), load_id)

    first = good.groupBy("played_at").agg(F.min(F.struct("id", "track_id")).alias("first"))
    plays = first.select("played_at", "first.track_id", F.lit(None).cast("string").alias("listener_id"))
    plays = insert_if_absent(plays, wh.read_for("fact_recently_played", plays), ["played_at"])
    append_plays(wh, plays, load_id, ["played_at"])


def rebuild_star(wh: Warehouse, polls: DataFrame, flat: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill an empty warehouse from all sources; returns :func:`artist_summary`.

    Polls come first, then the flat table, then genres. Bad polled items and flat rows
    are set aside with their reasons. Every step adds only what is missing, so a rerun
    finishes what a broken-off run began and otherwise changes nothing.
    """
    wh.create_missing()
    wh.create_missing(["flat_quarantine"])
    add_flat_plays(wh, flat, load_star_quarantine(wh, polls).items)
    enrich_genres(wh, responses)
    return artist_summary(wh)
