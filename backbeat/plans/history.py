"""Versions of track attributes over time, of which the star keeps only the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backbeat.functions.time import utc_date
from backbeat.operators.normalize import item_fields
from backbeat.operators.quality import INT_MAX, INT_MIN, MAX_ID_LENGTH
from backbeat.sources.fs import new_scratch_dir
from backbeat.sources.warehouse import Warehouse
from backbeat.plans.polls import polls_at

ATTRIBUTES = ("track_name", "album_name", "duration_ms")


def track_showings(polls: DataFrame) -> DataFrame:
    """The attributes ``shown`` of every track at each time of a poll. Of several sets at
    one time the smallest counts, nulls first. Tracks that the track table cannot hold
    are left out."""
    items = item_fields(polls, "track_id", *ATTRIBUTES)
    fits = (F.char_length("track_id") <= MAX_ID_LENGTH) & F.col("track_name").isNotNull()
    fits &= F.coalesce(F.col("duration_ms").between(INT_MIN, INT_MAX), F.lit(True))
    return items.where(fits).groupBy("track_id", "polled_at").agg(F.min(F.struct(*ATTRIBUTES)).alias("shown"))


def track_versions(polls: DataFrame) -> DataFrame:
    """One row per version of a track: its attributes, ``valid_from`` and ``valid_to``.

    A version starts wherever an attribute differs from the showing before. Showings are
    first compared within a day, which leaves each day's first and those that differ.
    Only these are then compared over all time, so a track that is in every poll does not
    put all of its showings into one task.
    """
    by_day = Window.partitionBy("track_id", "day").orderBy("polled_at")
    in_all = Window.partitionBy("track_id").orderBy("polled_at")
    changed = ~F.col("shown").eqNullSafe(F.col("before"))
    showings = track_showings(polls).withColumn("day", utc_date(F.col("polled_at")))
    for window in (by_day, in_all):
        showings = showings.withColumn("before", F.lag("shown").over(window)).where(changed)
    return showings.select(
        "track_id",
        "shown.track_name",
        "shown.album_name",
        F.col("shown.duration_ms").cast("int").alias("duration_ms"),
        F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(in_all).alias("valid_to"),
    )


def store_track_history(wh: Warehouse, polls: DataFrame) -> DataFrame:
    """Write the history of all landed polls; returns the stored table.

    It is worked out anew, since a poll that lands late can split a version. Polls that
    land twice or out of order give the same history.
    """
    wh.replace("track_history", track_versions(polls))
    return wh.read("track_history")


def run_track_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of the polls under ``root``, stored in a new folder."""
    return store_track_history(Warehouse(spark, new_scratch_dir(spark, "history")), polls_at(spark, root))


# Reference SQL (DuckDB dialect) for tests.
TRACK_HISTORY_SQL = """
WITH items AS (
  SELECT polled_at, unnest(items) AS item FROM play_polls
), fitting AS (
  SELECT item.track.id AS track_id, polled_at, item.track.name AS track_name,
         item.track.album.name AS album_name, item.track.duration_ms AS duration_ms
  FROM items
  WHERE length(item.track.id) <= 50 AND item.track.name IS NOT NULL
    AND (item.track.duration_ms IS NULL OR item.track.duration_ms BETWEEN -2147483648 AND 2147483647)
), showings AS (
  SELECT * FROM fitting
  QUALIFY row_number() OVER (PARTITION BY track_id, polled_at
    ORDER BY track_name, album_name NULLS FIRST, duration_ms NULLS FIRST) = 1
), versions AS (
  SELECT * FROM showings
  WINDOW shown AS (PARTITION BY track_id ORDER BY polled_at)
  QUALIFY row_number() OVER shown = 1
    OR track_name IS DISTINCT FROM lag(track_name) OVER shown
    OR album_name IS DISTINCT FROM lag(album_name) OVER shown
    OR duration_ms IS DISTINCT FROM lag(duration_ms) OVER shown
)
SELECT track_id, track_name, album_name, CAST(duration_ms AS INTEGER) AS duration_ms, polled_at AS valid_from,
       lead(polled_at) OVER (PARTITION BY track_id ORDER BY polled_at) AS valid_to
FROM versions
"""
