"""Stretches of time that no poll covers.

A poll returns a listener's latest plays without a break, up to a limit. Where a listener
played more than that before the next poll, plays between the two may be lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backbeat.functions.time import parse_instant, utc_date


def poll_spans(polls: DataFrame) -> DataFrame:
    """``first`` and ``last`` time of play in every poll that has one, repeats once."""
    times = F.transform(F.col("items.played_at"), parse_instant)
    spans = polls.select("listener_id", F.array_min(times).alias("first"), F.array_max(times).alias("last"))
    return spans.where(F.col("first").isNotNull()).distinct()


def find_lost_plays(polls: DataFrame) -> DataFrame:
    """``listener_id``, ``gap_start`` and ``gap_end`` of every two neighbouring plays that
    no single poll holds.

    Polls that share a play join into one covered stretch, so the gaps lie where a poll
    starts after the end of all that started before it. Polls are compared within a
    listener's day, and only each day's latest end is carried on, so a heavy listener's
    polls are never sorted in one task.
    """
    spans = poll_spans(polls).withColumn("day", utc_date(F.col("first")))
    earlier = Window.partitionBy("listener_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = spans.groupBy("listener_id", "day").agg(F.max("last").alias("end"))
    days = days.select("listener_id", "day", F.max("end").over(earlier).alias("carried"))
    in_day = Window.partitionBy("listener_id", "day").orderBy("first", "last")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.max("last").over(before))
    # null-safe: polls without a listener belong together
    same = spans["listener_id"].eqNullSafe(days["listener_id"]) & (spans["day"] == days["day"])
    joined = spans.join(days, same).select(
        spans["listener_id"], F.greatest("covered", "carried").alias("gap_start"), F.col("first").alias("gap_end")
    )
    return joined.where(F.col("gap_end") > F.col("gap_start"))
