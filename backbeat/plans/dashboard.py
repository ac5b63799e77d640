"""The dashboard's summary: plays and listening time by artist, day and hour, per month.

The summary is a stored table of versions. A refresh looks only at months that loads
since the last one can have changed, and adds a new version of those whose figures did
change; all others stay as they were written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.functions.time import utc_date, utc_hour, utc_month
from backbeat.sources.warehouse import LOAD_COLUMN, Warehouse

SUMMARY = "listening_summary"
MARKS = "summary_marks"
#: Tables that the figures come from.
SOURCES = ("fact_recently_played", "dim_tracks", "bridge_track_artists")
FIGURES = ("month", "panel", "item", "plays", "listened_ms")


def played_hours(fact: DataFrame) -> DataFrame:
    """Plays per track and UTC hour. Rows that repeat a listener's time of play are one
    play, of the smallest track id."""
    plays = fact.where(F.col("played_at").isNotNull()).groupBy("listener_id", "played_at")
    plays = plays.agg(F.min("track_id").alias("track_id"))
    hour = [utc_date(F.col("played_at")).alias("day"), utc_hour(F.col("played_at")).alias("hour")]
    return plays.groupBy("track_id", *hour).agg(F.count(F.lit(1)).alias("plays"))


def summarise(hours: DataFrame, tracks: DataFrame, links: DataFrame) -> DataFrame:
    """Figures of ``played_hours`` per month, panel (artist, day or hour) and item."""
    lengths = tracks.groupBy("track_id").agg(F.min("duration_ms").alias("length"))
    rows = hours.join(lengths, "track_id", "left").select(
        F.trunc("day", "month").alias("month"),
        "track_id",
        F.col("day").cast("string").alias("day"),
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour"),
        "plays",
        (F.col("plays") * F.coalesce("length", F.lit(0))).alias("listened_ms"),
    )
    sums = [F.sum(name).cast("long").alias(name) for name in ("plays", "listened_ms")]
    credited = rows.groupBy("month", "track_id").agg(*sums).join(links.distinct(), "track_id")
    panels = [
        frame.groupBy("month", F.lit(panel).alias("panel"), F.col(item).alias("item")).agg(*sums)
        for panel, frame, item in (("artist", credited, "artist_id"), ("day", rows, "day"), ("hour", rows, "hour"))
    ]
    return reduce(DataFrame.unionByName, panels)


def _latest(stored: DataFrame) -> DataFrame:
    versions = stored.groupBy("month").agg(F.max("version").alias("version"))
    return stored.join(versions, ["month", "version"]).where("plays > 0").select(*FIGURES)


def listening_summary(wh: Warehouse) -> DataFrame:
    """The summary as of the last refresh."""
    return _latest(wh.read(SUMMARY))


def _touched_months(wh: Warehouse, new: dict[str, list[str | None]]) -> DataFrame:
    """Months with plays in new loads, and those with plays of tracks that new loads of
    the other tables concern."""

    def added(name: str) -> DataFrame:
        known = [load for load in new[name] if load is not None]
        return wh.read_stored(name).where(F.col(LOAD_COLUMN).isNull() | F.col(LOAD_COLUMN).isin(known))

    month = utc_month(F.col("played_at")).alias("month")
    months = added("fact_recently_played").select(month)
    tracks = added("dim_tracks").select("track_id").union(added("bridge_track_artists").select("track_id"))
    known = wh.read("fact_recently_played").join(tracks.distinct(), "track_id", "left_semi")
    return months.union(known.select(month)).where("month is not null").distinct()


def refresh_dashboard(wh: Warehouse) -> DataFrame:
    """Bring the summary up to date with the stored star; returns all of it.

    The loads that it covers are noted last. A refresh that broke off before that looks
    at the same months again, finds their figures stored and writes none twice.
    """
    load_id = wh.new_load_id()
    wh.create_missing([SUMMARY, MARKS, *SOURCES])
    covered: dict[str, set[str]] = {name: set() for name in SOURCES}
    for row in wh.read(MARKS).collect():  # one for each load
        covered[row.table_name].add(row.covered)
    loads = {name: wh.loads(name) for name in SOURCES}
    new = {name: [load for load in loads[name] if load not in covered[name]] for name in SOURCES}
    replaced = any(covered[name] - set(loads[name]) for name in SOURCES)
    if not replaced and not any(new.values()):
        return listening_summary(wh)

    fact = wh.read("fact_recently_played")
    stored = wh.read(SUMMARY)
    if not replaced:
        months = wh.stage("touched_months", _touched_months(wh, new), load_id)
        fact, stored = wh.read_parts("fact_recently_played", months), wh.read_parts(SUMMARY, months)
    hours = wh.stage("played_hours", played_hours(fact), load_id)
    fresh = wh.stage("figures", summarise(hours, wh.read("dim_tracks"), wh.read("bridge_track_artists")), load_id)
    both = fresh.withColumn("times", F.lit(1)).unionByName(_latest(stored).withColumn("times", F.lit(-1)))
    changed = both.groupBy(*FIGURES).agg(F.sum("times").alias("times")).where("times != 0").select("month").distinct()
    changed = wh.stage("changed_months", changed, load_id)
    if not changed.isEmpty():
        # a month that lost all of its plays gets a version without any
        none = [F.lit(None).cast("string").alias(c) for c in ("panel", "item")]
        none += [F.lit(0).cast("long").alias(c) for c in ("plays", "listened_ms")]
        empty = changed.join(fresh, "month", "left_anti").select("month", *none)
        rows = fresh.join(changed, "month", "left_semi").unionByName(empty).repartition("month")
        wh.append(SUMMARY, rows.withColumn("version", F.lit(wh.largest_id(SUMMARY) + 1).cast("long")), load_id)
    marks = [(name, load) for name in SOURCES for load in new[name] if load is not None]
    if replaced:
        marks = [(name, load) for name in SOURCES for load in loads[name] if load is not None]
        wh.replace(MARKS, wh.spark.createDataFrame(marks, "table_name string, covered string"))
    elif marks:
        wh.append(MARKS, wh.spark.createDataFrame(marks, "table_name string, covered string"), load_id)
    return listening_summary(wh)
