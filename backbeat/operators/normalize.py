"""Flattening landed play polls into the normalised batch.

A poll holds a listener's latest plays, newest first. Polls overlap, and some
land twice, so the same play arrives several times; the frames here keep
every occurrence, and keyed loads deduplicate later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.functions.time import parse_instant


# Columns of a flattened item and where a poll's items hold them.
ITEM_FIELDS = {
    "played_at_text": "played_at",
    "track_id": "track.id",
    "track_name": "track.name",
    "album_name": "track.album.name",
    "duration_ms": "track.duration_ms",
    "artists": "track.artists",
}


def item_fields(polls: DataFrame, *columns: str) -> DataFrame:
    """One row per item of every poll with its poll's ids, position and only the given
    columns of ITEM_FIELDS, so that the scan reads no other nested fields."""
    fields = [F.col(f"items.{ITEM_FIELDS[name]}").alias(name) for name in columns]
    poll = ("poll_id", "listener_id", "polled_at")
    items = polls.select(*poll, F.posexplode(F.arrays_zip(*fields)).alias("pos", "item"))
    return items.select(*poll, F.col("pos").cast("int").alias("pos"), *(F.col(f"item.{name}") for name in columns))


def flatten_items(polls: DataFrame) -> DataFrame:
    """One row per item of every poll, with its 0-based position in the poll."""
    items = item_fields(polls, *ITEM_FIELDS)
    count = F.coalesce(F.size("artists"), F.lit(0)).cast("int").alias("artist_count")
    return items.select(*items.columns[:-1], count, "artists")


def flat_items(polls: DataFrame) -> DataFrame:
    """flatten_items without the nested artists column."""
    return flatten_items(polls).drop("artists")


def with_played_at(items: DataFrame) -> DataFrame:
    """Add played_at, the item's text parsed to an instant (null if unparseable)."""
    if "played_at" in items.columns:
        return items
    return items.withColumn("played_at", parse_instant(F.col("played_at_text")))


def credits(items: DataFrame) -> DataFrame:
    """One row per credited artist of every item (items without artists give none)."""
    keep = [c for c in ("poll_id", "pos", "listener_id", "played_at_text", "played_at", "track_id") if c in items.columns]
    return items.select(*keep, F.posexplode("artists").alias("credit_pos", "artist")).select(
        *keep,
        "credit_pos",
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
    )


def project_tracks(items: DataFrame) -> DataFrame:
    """Distinct (track_id, track_name, album_name, duration_ms) sets."""
    return items.select("track_id", "track_name", "album_name", "duration_ms").distinct()


def explode_artists(items: DataFrame) -> DataFrame:
    """Distinct (artist_id, artist_name) pairs over all credits."""
    return credits(items).select("artist_id", "artist_name").distinct()


def track_artist_links(items: DataFrame) -> DataFrame:
    """Distinct (track_id, artist_id) pairs over all credits."""
    return credits(items).select("track_id", "artist_id").distinct()


def project_plays(items: DataFrame) -> DataFrame:
    """One play per item: listener, parsed played_at and track id; not deduplicated."""
    return with_played_at(items).select("listener_id", "played_at", "track_id")


@dataclass
class NormalizedBatch:
    """The four frames of an ingest batch."""

    plays: DataFrame
    tracks: DataFrame
    artists: DataFrame
    links: DataFrame


def normalize_plays(polls: DataFrame) -> NormalizedBatch:
    return NormalizedBatch(
        plays=project_plays(item_fields(polls, "played_at_text", "track_id")),
        tracks=project_tracks(item_fields(polls, "track_id", "track_name", "album_name", "duration_ms")),
        artists=explode_artists(item_fields(polls, "artists")),
        links=track_artist_links(item_fields(polls, "track_id", "artists")),
    )


def polled_plays(polls: DataFrame) -> DataFrame:
    """Distinct plays of the polls, one per (listener_id, played_at) instant.

    Items with an unparseable played_at are skipped. Per key: the earliest
    polled_at holding it and the smallest non-null track id. The aggregation
    is partial (map-side) on the key, so a hot listener or track only adds
    rows to many small groups, never one large one.
    """
    items = with_played_at(item_fields(polls, "played_at_text", "track_id")).where(F.col("played_at").isNotNull())
    return items.groupBy("listener_id", "played_at").agg(
        F.min("polled_at").alias("first_polled_at"),
        F.min("track_id").alias("track_id"),
    )


def flat_plays(polls: DataFrame) -> DataFrame:
    """Every item with a parseable played_at in the shape of the flat table.

    ``place`` orders the items by (polled_at, poll_id, position). Artists are joined by
    ', ' in credit order, skipping null names; durations become whole seconds, rounded
    down, and may be too large for the table.
    """
    items = with_played_at(flatten_items(polls)).where(F.col("played_at").isNotNull())
    names = F.filter(F.col("artists.name"), lambda n: n.isNotNull())
    return items.select(
        "listener_id",
        "played_at",
        F.struct("polled_at", "poll_id", "pos").alias("place"),
        "track_id",
        "track_name",
        F.coalesce(F.array_join(names, ", "), F.lit("")).alias("artist"),
        F.col("album_name").alias("album"),
        F.floor(F.col("duration_ms") / 1000).alias("duration_s"),
    )


FLAT_VALUES = ("track_id", "track_name", "artist", "album", "duration_s")


def flatten_to_legacy(polls: DataFrame) -> DataFrame:
    """Legacy-shaped flat rows from polled plays, one per (listener_id, played_at), with
    the values of the item that comes first."""
    rows = flat_plays(polls).withColumn("duration_s", F.col("duration_s").cast("int"))
    first = rows.groupBy("listener_id", "played_at").agg(F.min(F.struct("place", *FLAT_VALUES)).alias("v"))
    return first.select("listener_id", "played_at", *(f"v.{value}" for value in FLAT_VALUES))
