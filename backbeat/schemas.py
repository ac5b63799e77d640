"""Declared schemas of every table the warehouse reads or writes.

Nothing is inferred: landed payloads and stored tables are always read with
these schemas, so a malformed file fails loudly instead of drifting.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARTIST_CREDIT = StructType(
    [StructField("id", StringType()), StructField("name", StringType())]
)

TRACK = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("album", StructType([StructField("name", StringType())])),
        StructField("duration_ms", LongType()),
        StructField("artists", ArrayType(ARTIST_CREDIT)),
    ]
)

PLAY_ITEM = StructType(
    [StructField("played_at", StringType()), StructField("track", TRACK)]
)

# One landed recently-played response (a poll of a listener's latest plays).
PLAY_POLLS = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("listener_id", StringType()),
        StructField("polled_at", TimestampType()),
        StructField("items", ArrayType(PLAY_ITEM)),
    ]
)

# One landed artist-info response; the body stays raw text.
TAG_RESPONSES = StructType(
    [
        StructField("artist_name", StringType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# The legacy flat table: one row per play, credited artists joined by ', '.
RECENTLY_PLAYED_TRACKS = StructType(
    [
        StructField("id", LongType()),
        StructField("track_id", StringType()),
        StructField("track_name", StringType()),
        StructField("artist", StringType()),
        StructField("album", StringType()),
        StructField("duration_s", IntegerType()),
        StructField("played_at", TimestampType()),
    ]
)

DIM_ARTISTS = StructType(
    [StructField("artist_id", StringType()), StructField("artist_name", StringType())]
)

DIM_TRACKS = StructType(
    [
        StructField("track_id", StringType()),
        StructField("track_name", StringType()),
        StructField("album_name", StringType()),
        StructField("duration_ms", LongType()),
    ]
)

BRIDGE_TRACK_ARTISTS = StructType(
    [StructField("track_id", StringType()), StructField("artist_id", StringType())]
)

DIM_GENRES = StructType(
    [StructField("genre_id", IntegerType()), StructField("genre_name", StringType())]
)

BRIDGE_ARTIST_GENRES = StructType(
    [StructField("artist_id", StringType()), StructField("genre_id", IntegerType())]
)

FACT_RECENTLY_PLAYED = StructType(
    [
        StructField("play_id", LongType()),
        StructField("played_at", TimestampType()),
        StructField("track_id", StringType()),
        StructField("listener_id", StringType()),
    ]
)

# Items set aside by a quarantine load, one row per (poll, position, reason).
QUARANTINE = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("reason", StringType()),
    ]
)

# How far a landing was read: one row per incremental load.
LANDING_MARKS = StructType([StructField("source", StringType()), StructField("read_to", TimestampType())])

# Versions of each track's attributes; the newest has no end.
TRACK_HISTORY = StructType(
    [
        StructField("track_id", StringType()),
        StructField("track_name", StringType()),
        StructField("album_name", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
    ]
)

# Rows of the flat table that a rebuild of the star sets aside, one per reason.
FLAT_QUARANTINE = StructType([StructField("id", LongType()), StructField("reason", StringType())])

# The dashboard's figures. Of each month, the rows of the latest version count.
LISTENING_SUMMARY = StructType(
    [
        StructField("month", DateType()),
        StructField("panel", StringType()),
        StructField("item", StringType()),
        StructField("plays", LongType()),
        StructField("listened_ms", LongType()),
        StructField("version", LongType()),
    ]
)

# Loads of other tables that the summary already covers.
SUMMARY_MARKS = StructType([StructField("table_name", StringType()), StructField("covered", StringType())])

TABLES = {
    "play_polls": PLAY_POLLS,
    "tag_responses": TAG_RESPONSES,
    "recently_played_tracks": RECENTLY_PLAYED_TRACKS,
    "dim_artists": DIM_ARTISTS,
    "dim_tracks": DIM_TRACKS,
    "bridge_track_artists": BRIDGE_TRACK_ARTISTS,
    "dim_genres": DIM_GENRES,
    "bridge_artist_genres": BRIDGE_ARTIST_GENRES,
    "fact_recently_played": FACT_RECENTLY_PLAYED,
    "quarantine": QUARANTINE,
    "landing_marks": LANDING_MARKS,
    "track_history": TRACK_HISTORY,
    "flat_quarantine": FLAT_QUARANTINE,
    "listening_summary": LISTENING_SUMMARY,
    "summary_marks": SUMMARY_MARKS,
}

STAR_TABLES = (
    "dim_artists",
    "dim_tracks",
    "bridge_track_artists",
    "dim_genres",
    "bridge_artist_genres",
    "fact_recently_played",
)

