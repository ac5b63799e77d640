"""Read-only views of landed polls: the normalised batch frames, their quality
checks, flat rows for the legacy reports, and attribute conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.operators.normalize import flat_items, flatten_to_legacy, item_fields, normalize_plays
from backbeat.operators.quality import check_domains, check_not_null, check_unique, reject_invalid_batch
from backbeat.sources.tables import scan_play_payloads, scan_table, table_path


def polls_at(spark: SparkSession, root: str) -> DataFrame:
    return scan_play_payloads(spark, table_path(spark, root, "play_polls"))


def track_attribute_conflicts(polls: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Track ids whose polled attribute sets disagree with each other or the stored row."""
    sets = (
        item_fields(polls, "track_id", "track_name", "album_name", "duration_ms")
        .where(F.col("track_id").isNotNull())
        .select("track_id", "track_name", "album_name", "duration_ms")
        .distinct()
    )
    stored = dim_tracks.select(
        "track_id",
        F.col("track_name").alias("s_name"),
        F.col("album_name").alias("s_album"),
        F.col("duration_ms").cast("long").alias("s_ms"),
        F.lit(True).alias("stored"),
    )
    joined = sets.join(stored, "track_id", "left")
    differs = F.col("stored") & ~(
        F.col("track_name").eqNullSafe(F.col("s_name"))
        & F.col("album_name").eqNullSafe(F.col("s_album"))
        & F.col("duration_ms").eqNullSafe(F.col("s_ms"))
    )
    per_id = joined.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.coalesce(F.max("stored"), F.lit(False)).alias("stored"),
        F.coalesce(F.max(differs), F.lit(False)).alias("differs"),
    )
    return per_id.where((F.col("variants") > 1) | F.col("differs"))


def run_flatten_items(spark: SparkSession, root: str) -> DataFrame:
    return flat_items(polls_at(spark, root))


def run_project_tracks(spark: SparkSession, root: str) -> DataFrame:
    return normalize_plays(polls_at(spark, root)).tracks


def run_explode_artists(spark: SparkSession, root: str) -> DataFrame:
    return normalize_plays(polls_at(spark, root)).artists


def run_track_artist_links(spark: SparkSession, root: str) -> DataFrame:
    return normalize_plays(polls_at(spark, root)).links


def run_normalize_plays(spark: SparkSession, root: str) -> DataFrame:
    return normalize_plays(polls_at(spark, root)).plays


def run_flatten_to_legacy(spark: SparkSession, root: str) -> DataFrame:
    return flatten_to_legacy(polls_at(spark, root))


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return check_not_null(polls_at(spark, root))


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    return check_unique(polls_at(spark, root))


def run_check_domains(spark: SparkSession, root: str) -> DataFrame:
    return check_domains(polls_at(spark, root))


def run_reject_invalid_batch(spark: SparkSession, root: str) -> DataFrame:
    return reject_invalid_batch(polls_at(spark, root))


def run_track_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return track_attribute_conflicts(polls_at(spark, root), scan_table(spark, root, "dim_tracks"))


# --- Reference SQL (DuckDB dialect) for tests ------------------------------------

_ITEMS_CTE = """
WITH items AS (
  SELECT poll_id, listener_id, polled_at, CAST(i - 1 AS INTEGER) AS pos, items[i] AS it
  FROM (SELECT *, generate_subscripts(items, 1) AS i FROM play_polls)
)
"""

FLATTEN_ITEMS_SQL = _ITEMS_CTE + """
SELECT poll_id, listener_id, polled_at, pos, it.played_at AS played_at_text,
       it.track.id AS track_id, it.track.name AS track_name, it.track.album.name AS album_name,
       it.track.duration_ms AS duration_ms,
       CAST(coalesce(len(it.track.artists), 0) AS INTEGER) AS artist_count
FROM items
"""

PROJECT_TRACKS_SQL = _ITEMS_CTE + """
SELECT DISTINCT it.track.id AS track_id, it.track.name AS track_name,
       it.track.album.name AS album_name, it.track.duration_ms AS duration_ms
FROM items
"""

EXPLODE_ARTISTS_SQL = _ITEMS_CTE + """
SELECT DISTINCT a.id AS artist_id, a.name AS artist_name
FROM (SELECT UNNEST(it.track.artists) AS a FROM items)
"""

TRACK_ARTIST_LINKS_SQL = _ITEMS_CTE + """
SELECT DISTINCT track_id, a.id AS artist_id
FROM (SELECT it.track.id AS track_id, UNNEST(it.track.artists) AS a FROM items)
"""

NORMALIZE_PLAYS_SQL = _ITEMS_CTE + r"""
SELECT listener_id,
       CASE WHEN regexp_matches(it.played_at,
              '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
            THEN TRY_CAST(it.played_at AS TIMESTAMPTZ) END AS played_at,
       it.track.id AS track_id
FROM items
"""

SCAN_PLAY_PAYLOADS_SQL = """
SELECT poll_id, listener_id, polled_at, CAST(coalesce(len(items), 0) AS INTEGER) AS item_count
FROM play_polls
"""

_PARSED = r"""CASE WHEN regexp_matches(it.played_at,
       '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
     THEN TRY_CAST(it.played_at AS TIMESTAMPTZ) END"""

_BATCH_FRAMES = _ITEMS_CTE + """
, tracks AS (
  SELECT DISTINCT it.track.id AS track_id, it.track.name AS track_name,
         it.track.album.name AS album_name, it.track.duration_ms AS duration_ms
  FROM items
), credits AS (
  SELECT it.track.id AS track_id, UNNEST(it.track.artists) AS a FROM items
), artists AS (
  SELECT DISTINCT a.id AS artist_id, a.name AS artist_name FROM credits
), links AS (
  SELECT DISTINCT track_id, a.id AS artist_id FROM credits
), plays AS (
  SELECT it.played_at AS played_at, """ + _PARSED + """ AS parsed FROM items
)
"""

CHECK_NOT_NULL_SQL = _BATCH_FRAMES + """
SELECT * FROM (
  SELECT 'tracks' AS frame, 'track_id' AS column_name, COUNT(*) FILTER (WHERE track_id IS NULL) AS violations FROM tracks
  UNION ALL SELECT 'tracks', 'track_name', COUNT(*) FILTER (WHERE track_name IS NULL) FROM tracks
  UNION ALL SELECT 'artists', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM artists
  UNION ALL SELECT 'artists', 'artist_name', COUNT(*) FILTER (WHERE artist_name IS NULL) FROM artists
  UNION ALL SELECT 'links', 'track_id', COUNT(*) FILTER (WHERE track_id IS NULL) FROM links
  UNION ALL SELECT 'links', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM links
  UNION ALL SELECT 'plays', 'played_at', COUNT(*) FILTER (WHERE played_at IS NULL) FROM plays
) WHERE violations > 0
"""

CHECK_UNIQUE_SQL = _BATCH_FRAMES + """
SELECT 'tracks' AS frame, track_id AS key_value, COUNT(*) AS copies
FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'artists', artist_id, COUNT(*)
FROM artists WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING COUNT(*) > 1
"""

CHECK_DOMAINS_SQL = _BATCH_FRAMES + """
SELECT * FROM (
  SELECT 'tracks' AS frame, 'track_id' AS column_name, 'long_id' AS rule,
         COUNT(*) FILTER (WHERE length(track_id) > 50) AS violations FROM tracks
  UNION ALL SELECT 'tracks', 'duration_ms', 'int_overflow',
         COUNT(*) FILTER (WHERE duration_ms < -2147483648 OR duration_ms > 2147483647) FROM tracks
  UNION ALL SELECT 'artists', 'artist_id', 'long_id', COUNT(*) FILTER (WHERE length(artist_id) > 50) FROM artists
  UNION ALL SELECT 'links', 'track_id', 'long_id', COUNT(*) FILTER (WHERE length(track_id) > 50) FROM links
  UNION ALL SELECT 'links', 'artist_id', 'long_id', COUNT(*) FILTER (WHERE length(artist_id) > 50) FROM links
  UNION ALL SELECT 'plays', 'played_at', 'bad_timestamp',
         COUNT(*) FILTER (WHERE played_at IS NOT NULL AND parsed IS NULL) FROM plays
) WHERE violations > 0
"""

REJECT_INVALID_BATCH_SQL = _ITEMS_CTE + """
, judged AS (
  SELECT poll_id, pos, it, """ + _PARSED + """ AS parsed,
         coalesce(it.track.artists, []) AS artists
  FROM items
)
SELECT DISTINCT poll_id, pos, reason FROM (
  SELECT poll_id, pos, 'bad_played_at' AS reason FROM judged WHERE parsed IS NULL
  UNION ALL SELECT poll_id, pos, 'null_track_id' FROM judged WHERE it.track.id IS NULL
  UNION ALL SELECT poll_id, pos, 'long_track_id' FROM judged WHERE length(it.track.id) > 50
  UNION ALL SELECT poll_id, pos, 'null_track_name' FROM judged WHERE it.track.name IS NULL
  UNION ALL SELECT poll_id, pos, 'duration_overflow' FROM judged
    WHERE it.track.duration_ms < -2147483648 OR it.track.duration_ms > 2147483647
  UNION ALL SELECT poll_id, pos, 'null_artist_id' FROM judged
    WHERE len(list_filter(artists, lambda a: a IS NULL OR a.id IS NULL)) > 0
  UNION ALL SELECT poll_id, pos, 'null_artist_name' FROM judged
    WHERE len(list_filter(artists, lambda a: a IS NULL OR a.name IS NULL)) > 0
  UNION ALL SELECT poll_id, pos, 'long_artist_id' FROM judged
    WHERE len(list_filter(artists, lambda a: length(a.id) > 50)) > 0
)
"""

TRACK_ATTRIBUTE_CONFLICTS_SQL = _ITEMS_CTE + """
, sets AS (
  SELECT DISTINCT it.track.id AS track_id, it.track.name AS track_name,
         it.track.album.name AS album_name, it.track.duration_ms AS duration_ms
  FROM items WHERE it.track.id IS NOT NULL
), judged AS (
  SELECT s.track_id, d.track_id IS NOT NULL AS stored,
         d.track_id IS NOT NULL AND (s.track_name IS DISTINCT FROM d.track_name
           OR s.album_name IS DISTINCT FROM d.album_name
           OR s.duration_ms IS DISTINCT FROM CAST(d.duration_ms AS BIGINT)) AS differs
  FROM sets s LEFT JOIN dim_tracks d ON d.track_id = s.track_id
)
SELECT track_id, COUNT(*) AS variants, bool_or(stored) AS stored, bool_or(differs) AS differs
FROM judged GROUP BY track_id
HAVING COUNT(*) > 1 OR bool_or(differs)
"""

FLATTEN_TO_LEGACY_SQL = _ITEMS_CTE + """
, parsed AS (
  SELECT listener_id, """ + _PARSED + """ AS played_at, polled_at, poll_id, pos, it FROM items
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id, played_at ORDER BY polled_at, poll_id, pos) AS rn
  FROM parsed WHERE played_at IS NOT NULL
)
SELECT listener_id, played_at, it.track.id AS track_id, it.track.name AS track_name,
       array_to_string(list_filter(list_transform(coalesce(it.track.artists, []), lambda a: a.name),
                                   lambda n: n IS NOT NULL), ', ') AS artist,
       it.track.album.name AS album,
       CAST(floor(it.track.duration_ms / 1000) AS INTEGER) AS duration_s
FROM ranked WHERE rn = 1
"""
