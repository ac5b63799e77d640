"""Enrichment job: give pending artists genres from landed tag responses.

Pending artists are those without any genre link; an artist enriched once is
never looked up again, while no_tags, not_found and error artists stay
pending and are retried on the next run. Only ok responses write rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.operators.enrichment import (
    artists_missing_genres,
    enrichment_status,
    found_genres,
    lookup_artist_tags,
    parse_tags,
    pending_artist_count,
    tag_status,
)
from backbeat.functions.text import UNICODE_WHITESPACE
from backbeat.operators.keys import assign_sequential_ids, insert_if_absent
from backbeat.sources.tables import scan_table, scan_tag_responses
from backbeat.sources.warehouse import Warehouse

STATUS_COLUMNS = "artist_id string, artist_name string, status string, genres array<string>"


@dataclass
class EnrichmentResult:
    status: DataFrame
    new_genres: DataFrame
    links: DataFrame


def new_genre_rows(genre_names: DataFrame, dim_genres: DataFrame, start: int) -> DataFrame:
    """Genre names not stored yet, with ids start+1, ... in name order."""
    names = insert_if_absent(genre_names.select("genre_name").distinct(), dim_genres, ["genre_name"])
    return assign_sequential_ids(
        names, ["genre_name"], F.substring("genre_name", 1, 1), start, "genre_id", "int"
    ).select("genre_id", "genre_name")


def enrich_genres(
    wh: Warehouse, responses: DataFrame, before_load: Callable[[DataFrame], None] | None = None
) -> EnrichmentResult:
    """Enrich every pending artist; store new genres and ok artists' links.

    The status frame is staged before any write, because the writes change
    the very tables that define which artists are pending. ``before_load`` gets
    it before the warehouse changes, to keep a log that no crash can outrun.
    """
    spark = wh.spark
    load_id = wh.new_load_id()
    pending = artists_missing_genres(wh.read("dim_artists"), wh.read("bridge_artist_genres"))
    empty_links = spark.createDataFrame([], "artist_id string, genre_name string")
    if pending.isEmpty():
        empty = spark.createDataFrame([], STATUS_COLUMNS)
        return EnrichmentResult(empty, wh.read("dim_genres"), empty_links)
    status = wh.stage("enrich_status", enrichment_status(pending, responses), load_id)
    if before_load is not None:
        before_load(status)
    found = wh.stage("enrich_found", found_genres(status), load_id)

    dim_genres = wh.read("dim_genres")
    wh.append("dim_genres", new_genre_rows(found, dim_genres, wh.largest_id("dim_genres")), load_id)
    ids = wh.read("dim_genres")
    links = found.join(ids, "genre_name").select("artist_id", "genre_id")
    wh.append(
        "bridge_artist_genres",
        insert_if_absent(links, wh.read("bridge_artist_genres"), ["artist_id", "genre_id"]),
        load_id,
    )
    return EnrichmentResult(status, wh.read("dim_genres"), found)


# --- Runners over a folder of tables ------------------------------------------


def run_artists_missing_genres(spark: SparkSession, root: str) -> DataFrame:
    return artists_missing_genres(
        scan_table(spark, root, "dim_artists"), scan_table(spark, root, "bridge_artist_genres")
    )


def run_pending_artist_count(spark: SparkSession, root: str) -> DataFrame:
    return pending_artist_count(
        scan_table(spark, root, "dim_artists"), scan_table(spark, root, "bridge_artist_genres")
    )


def run_lookup_artist_tags(spark: SparkSession, root: str) -> DataFrame:
    return lookup_artist_tags(run_artists_missing_genres(spark, root), scan_tag_responses(spark, root))


def run_parse_tags(spark: SparkSession, root: str) -> DataFrame:
    return parse_tags(scan_tag_responses(spark, root))


def run_tag_status(spark: SparkSession, root: str) -> DataFrame:
    return tag_status(scan_tag_responses(spark, root))


# --- Reference SQL (DuckDB dialect) for tests ------------------------------------

ARTISTS_MISSING_GENRES_SQL = """
SELECT a.artist_id, a.artist_name
FROM dim_artists a
WHERE NOT EXISTS (SELECT 1 FROM bridge_artist_genres g WHERE g.artist_id = a.artist_id)
"""

PENDING_ARTIST_COUNT_SQL = """
SELECT COUNT(*) AS pending
FROM dim_artists a
WHERE NOT EXISTS (SELECT 1 FROM bridge_artist_genres g WHERE g.artist_id = a.artist_id)
"""

LOOKUP_ARTIST_TAGS_SQL = """
WITH pending AS (
  SELECT a.artist_id, a.artist_name, trim(a.artist_name, """ + "'" + UNICODE_WHITESPACE + "'" + """) AS lookup_name
  FROM dim_artists a
  WHERE NOT EXISTS (SELECT 1 FROM bridge_artist_genres g WHERE g.artist_id = a.artist_id)
), latest AS (
  SELECT artist_name, body, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_name
                                 ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM tag_responses)
  WHERE rn = 1
)
SELECT p.artist_id, p.artist_name, p.lookup_name, l.body, l.fetched_at
FROM pending p LEFT JOIN latest l ON l.artist_name = p.lookup_name
"""
