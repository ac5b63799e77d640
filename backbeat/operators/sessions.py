"""Listening sessions: a listener's plays separated by at most thirty minutes.

Ordering a listener's whole history in one window would put a heavy
listener's plays in a single task. Instead plays are ordered within
(listener, UTC day) windows, and the only cross-day information, each day's
last play and last session start, is carried forward over a per-day table
whose size is listeners x active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backbeat.functions.time import utc_date

# Longest silence (in seconds) that still continues a session.
SESSION_GAP_SECONDS = 30 * 60


def listening_sessions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions from distinct plays (listener_id, played_at).

    A play starts a session when the listener's previous play is more than
    ``gap_seconds`` earlier (or there is none). Returns listener_id,
    session_start, session_end and plays.
    """
    p = plays.select("listener_id", "played_at").withColumn("day", utc_date(F.col("played_at")))
    in_day = Window.partitionBy("listener_id", "day").orderBy("played_at")
    p = p.withColumn("prev_in_day", F.lag("played_at").over(in_day))

    days = p.groupBy("listener_id", "day").agg(F.max("played_at").alias("last_play"))
    by_day = Window.partitionBy("listener_id").orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("last_play").over(by_day))

    p = p.join(days.select("listener_id", "day", "prev_day_last"), ["listener_id", "day"])
    prev = F.coalesce(F.col("prev_in_day"), F.col("prev_day_last"))
    gap = F.unix_micros(F.col("played_at")) - F.unix_micros(prev)
    p = p.withColumn("is_start", prev.isNull() | (gap > gap_seconds * 1_000_000))

    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("start_in_day", F.max(F.when(F.col("is_start"), F.col("played_at"))).over(so_far))

    starts = p.groupBy("listener_id", "day").agg(F.max("start_in_day").alias("day_last_start"))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn(
        "carried_start", F.last("day_last_start", ignorenulls=True).over(before)
    )
    p = p.join(starts.select("listener_id", "day", "carried_start"), ["listener_id", "day"])
    p = p.withColumn("session_start", F.coalesce(F.col("start_in_day"), F.col("carried_start")))

    return p.groupBy("listener_id", "session_start").agg(
        F.max("played_at").alias("session_end"), F.count(F.lit(1)).alias("plays")
    )
