"""Read-only views of the legacy flat table used by the migration."""

from pyspark.sql import DataFrame, SparkSession

from backbeat.operators.legacy import (
    legacy_artists,
    legacy_links,
    legacy_plays,
    legacy_tracks,
    split_artists_migration,
    split_artists_report,
)
from backbeat.functions.text import UNICODE_WHITESPACE
from backbeat.plans.migrate import MigrationBatch, migration_violations
from backbeat.sources.tables import scan_legacy_table


def run_legacy_tracks(spark: SparkSession, root: str) -> DataFrame:
    return legacy_tracks(scan_legacy_table(spark, root))


def run_legacy_artists(spark: SparkSession, root: str) -> DataFrame:
    return legacy_artists(scan_legacy_table(spark, root))


def run_legacy_links(spark: SparkSession, root: str) -> DataFrame:
    return legacy_links(scan_legacy_table(spark, root))


def run_legacy_plays(spark: SparkSession, root: str) -> DataFrame:
    return legacy_plays(scan_legacy_table(spark, root))


def run_split_artists_migration(spark: SparkSession, root: str) -> DataFrame:
    return split_artists_migration(scan_legacy_table(spark, root)).select("id", "pos", "artist_name")


def run_split_artists_report(spark: SparkSession, root: str) -> DataFrame:
    return split_artists_report(scan_legacy_table(spark, root))


def run_migration_violations(spark: SparkSession, root: str) -> DataFrame:
    return migration_violations(MigrationBatch.of(scan_legacy_table(spark, root)))


# --- Reference SQL (DuckDB dialect) for tests ------------------------------------

LEGACY_TRACKS_SQL = """
SELECT track_id, track_name, album AS album_name, CAST(duration_s AS BIGINT) * 1000 AS duration_ms
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY id) AS rn
      FROM recently_played_tracks)
WHERE rn = 1
"""

LEGACY_PLAYS_SQL = """
SELECT played_at, track_id FROM recently_played_tracks
"""

SPLIT_ARTISTS_REPORT_SQL = """
SELECT id, CAST(i - 1 AS INTEGER) AS pos, trim(pieces[i], ' ') AS artist_name
FROM (SELECT id, pieces, generate_subscripts(pieces, 1) AS i
      FROM (SELECT id, string_split(artist, ',') AS pieces
            FROM recently_played_tracks
            WHERE artist IS NOT NULL AND artist <> ''))
"""

# The white-space set of strip_unicode as a SQL string literal.
_WHITESPACE_SQL = "'" + UNICODE_WHITESPACE + "'"

_MIGRATION_PIECES = """
WITH pieces AS (
  SELECT id, track_id, CAST(i - 1 AS INTEGER) AS pos, trim(parts[i], """ + _WHITESPACE_SQL + """) AS artist_name
  FROM (SELECT id, track_id, parts, generate_subscripts(parts, 1) AS i
        FROM (SELECT id, track_id,
                     CASE WHEN artist IS NULL THEN [NULL::VARCHAR] ELSE string_split(artist, ',') END AS parts
              FROM recently_played_tracks))
)
"""

SPLIT_ARTISTS_MIGRATION_SQL = _MIGRATION_PIECES + """
SELECT id, pos, artist_name FROM pieces
"""

LEGACY_ARTISTS_SQL = _MIGRATION_PIECES + """
SELECT DISTINCT artist_name AS artist_id, artist_name FROM pieces
"""

LEGACY_LINKS_SQL = _MIGRATION_PIECES + """
SELECT DISTINCT track_id, artist_name AS artist_id FROM pieces
"""
