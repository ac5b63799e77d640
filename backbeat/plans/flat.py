"""Keeping the flat play table current with newly polled plays, so that the reports on
it need no star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.operators.keys import insert_if_absent
from backbeat.operators.normalize import FLAT_VALUES, flat_plays
from backbeat.operators.quality import INT_MAX, INT_MIN, MAX_ID_LENGTH
from backbeat.plans.load import append_numbered
from backbeat.schemas import RECENTLY_PLAYED_TRACKS
from backbeat.sources.warehouse import Warehouse

FLAT_TABLE = "recently_played_tracks"


def flat_candidates(polls: DataFrame) -> DataFrame:
    """One flat row per time of play: the table knows no listeners, so of several plays at
    one time it holds the one polled first. Rows that its column types cannot hold are
    left out before that choice."""
    fits = F.coalesce(F.char_length("track_id") <= MAX_ID_LENGTH, F.lit(True)) & F.coalesce(
        F.col("duration_s").between(INT_MIN, INT_MAX), F.lit(True)
    )
    first = flat_plays(polls).where(fits).groupBy("played_at").agg(F.min(F.struct("place", *FLAT_VALUES)).alias("v"))
    values = first.select("played_at", *(f"v.{value}" for value in FLAT_VALUES))
    return values.withColumn("duration_s", F.col("duration_s").cast("int"))


def load_flat_table(wh: Warehouse, polls: DataFrame) -> DataFrame:
    """Add the polled plays whose time is not stored yet; returns the added rows.

    The table is created when missing. Stored rows never change, and a rerun adds
    nothing. Ids go on from the largest stored one in the order of played_at.
    """
    load_id = wh.new_load_id()
    wh.create_missing([FLAT_TABLE])
    candidates = wh.stage("flat_candidates", flat_candidates(polls), load_id)
    new = insert_if_absent(candidates, wh.read_for(FLAT_TABLE, candidates), ["played_at"])
    return append_numbered(wh, FLAT_TABLE, new, load_id, ["played_at"]).select(*RECENTLY_PLAYED_TRACKS.fieldNames())
