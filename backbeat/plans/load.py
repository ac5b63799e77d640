"""Loading polled plays into the star tables.

Every load is insert-if-absent: dimension rows, links and plays are written
only when their key is not stored, stored rows never change, and a rerun (or
a restart after a crash between table writes) adds nothing twice. Tables are
written parents first: artists, tracks, links, then plays.

A load reads the landing once: the judged items are staged on the shared file
system, and every table reads from there only the columns it needs.

Play ids are the largest stored id plus the rank of (played_at, listener_id)
among the added plays. The ranks are computed per UTC minute and offset by the
counts of earlier minutes, so no step sorts the whole batch in one task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.functions.time import utc_minute_bucket
from backbeat.operators.keys import (
    assign_sequential_ids,
    insert_if_absent,
    keep_first_by_key,
    nulls_last_key,
)
from backbeat.operators.normalize import credits, flatten_items, with_played_at
from backbeat.operators.quality import item_reasons
from backbeat.sources.warehouse import ID_COLUMNS, Warehouse

PLAY_COLUMNS = "play_id bigint, listener_id string, played_at timestamp, track_id string"


# Items as a load stages them, with the reasons that make an item bad.
STAGED_COLUMNS = (
    "poll_id",
    "pos",
    "listener_id",
    "played_at",
    "track_id",
    "track_name",
    "album_name",
    "duration_ms",
    "artists",
    "reasons",
)


def append_numbered(wh: Warehouse, name: str, rows: DataFrame, load_id: str, order: Sequence[str]) -> DataFrame:
    """Append rows to a table of plays with ids that go on from the largest stored one,
    in ``order``, which starts with played_at.

    Numbering needs the rows twice, so they are staged first.
    """
    staged = wh.stage(f"new_{name}", rows, load_id)
    minute = utc_minute_bucket(F.col("played_at"))
    return wh.append(name, assign_sequential_ids(staged, order, minute, wh.largest_id(name), ID_COLUMNS[name]), load_id)


def append_plays(
    wh: Warehouse, plays: DataFrame, load_id: str, order: Sequence[str] = ("played_at", "listener_id")
) -> DataFrame:
    return append_numbered(wh, "fact_recently_played", plays, load_id, order)


# --- Candidate frames ------------------------------------------------------------


def candidate_tracks(items: DataFrame) -> DataFrame:
    """One attribute set per non-null track id: from the earliest parsed played_at
    (unparseable last), then the remaining columns ascending, nulls last."""
    rows = with_played_at(items).where(F.col("track_id").isNotNull())
    order = nulls_last_key(
        F.col("played_at"), F.col("track_name"), F.col("album_name"), F.col("duration_ms")
    )
    return keep_first_by_key(
        rows, ["track_id"], order, ["track_name", "album_name", "duration_ms"]
    )


def candidate_artists(items: DataFrame) -> DataFrame:
    """One name per non-null artist id, chosen as for tracks."""
    rows = with_played_at(credits(items)).where(F.col("artist_id").isNotNull())
    order = nulls_last_key(F.col("played_at"), F.col("artist_name"))
    return keep_first_by_key(rows, ["artist_id"], order, ["artist_name"])


def candidate_links(items: DataFrame) -> DataFrame:
    """Distinct (track_id, artist_id) credit pairs with both ids present."""
    return (
        credits(items)
        .where(F.col("track_id").isNotNull() & F.col("artist_id").isNotNull())
        .select("track_id", "artist_id")
        .distinct()
    )


def candidate_plays(items: DataFrame) -> DataFrame:
    """One play per (listener_id, played_at) instant; the smallest non-null track id."""
    rows = with_played_at(items).where(F.col("played_at").isNotNull())
    return rows.groupBy("listener_id", "played_at").agg(F.min("track_id").alias("track_id"))


# --- Insert-if-absent steps -------------------------------------------------------


def add_artists(wh: Warehouse, items: DataFrame, load_id: str) -> DataFrame:
    new = insert_if_absent(candidate_artists(items), wh.read("dim_artists"), ["artist_id"])
    return wh.append("dim_artists", new, load_id)


def add_tracks(wh: Warehouse, items: DataFrame, load_id: str) -> DataFrame:
    new = insert_if_absent(candidate_tracks(items), wh.read("dim_tracks"), ["track_id"])
    return wh.append("dim_tracks", new, load_id)


def add_links(wh: Warehouse, items: DataFrame, load_id: str) -> DataFrame:
    new = insert_if_absent(
        candidate_links(items), wh.read("bridge_track_artists"), ["track_id", "artist_id"]
    )
    return wh.append("bridge_track_artists", new, load_id)


def add_plays(wh: Warehouse, items: DataFrame, load_id: str) -> DataFrame:
    candidates = wh.stage("candidate_plays", candidate_plays(items), load_id)
    stored = wh.read_for("fact_recently_played", candidates)
    new = insert_if_absent(candidates, stored, ["listener_id", "played_at"])
    return append_plays(wh, new, load_id).select("play_id", "listener_id", "played_at", "track_id")


def load_items(wh: Warehouse, items: DataFrame, load_id: str) -> DataFrame:
    """Load good items (from flatten_items) parents first; returns the added plays."""
    add_artists(wh, items, load_id)
    add_tracks(wh, items, load_id)
    add_links(wh, items, load_id)
    return add_plays(wh, items, load_id)


# --- Jobs ------------------------------------------------------------------------


@dataclass
class LoadResult:
    """Added plays, rows that broke a rule and, where known, the staged good items."""

    plays: DataFrame
    violations: DataFrame
    items: DataFrame | None = None


def stage_items(wh: Warehouse, polls: DataFrame, load_id: str) -> DataFrame:
    """All items of the polls with the reasons that make each bad, written once."""
    items = with_played_at(flatten_items(polls))
    return wh.stage("items", items.withColumn("reasons", item_reasons(items)).select(*STAGED_COLUMNS), load_id)


def load_star(wh: Warehouse, polls: DataFrame) -> LoadResult:
    """Validate the whole batch first; load it only when no item breaks a rule.

    An invalid batch writes nothing and returns no plays, plus the violations.
    """
    load_id = wh.new_load_id()
    wh.create_missing()
    items = stage_items(wh, polls, load_id)
    violations = wh.stage("violations", bad_items(items), load_id)
    if not violations.isEmpty():
        empty = wh.spark.createDataFrame([], PLAY_COLUMNS)
        return LoadResult(empty, violations)
    return LoadResult(load_items(wh, items, load_id), violations)


def bad_items(items: DataFrame) -> DataFrame:
    """Every (poll_id, pos, reason) of staged items, once."""
    return items.select("poll_id", "pos", F.explode("reasons").alias("reason")).distinct()


def load_star_quarantine(wh: Warehouse, polls: DataFrame) -> LoadResult:
    """Set bad items aside with their reasons and load all the good ones."""
    load_id = wh.new_load_id()
    wh.create_missing(["quarantine", "dim_artists", "dim_tracks", "bridge_track_artists", "fact_recently_played"])
    items = stage_items(wh, polls, load_id)
    key = ["poll_id", "pos", "reason"]
    wh.append("quarantine", insert_if_absent(bad_items(items), wh.read("quarantine"), key), load_id)
    good = items.where(F.size("reasons") == 0)
    return LoadResult(load_items(wh, good, load_id), wh.read("quarantine"), good)


LANDING = "play_polls"


def _micros(time: datetime.datetime) -> int:
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return (time - epoch) // datetime.timedelta(microseconds=1)


def polls_between(polls: DataFrame, after: int | None, until: int) -> DataFrame:
    """Polls taken after one time and up to another, in microseconds since 1970. The
    limits are plain values, so the scan skips files and row groups outside them."""
    wanted = F.col("polled_at") <= F.timestamp_micros(F.lit(until))
    if after is not None:
        wanted &= F.col("polled_at") > F.timestamp_micros(F.lit(after))
    return polls.where(wanted)


def load_star_incremental(
    wh: Warehouse, polls: DataFrame, until: datetime.datetime | None = None
) -> LoadResult:
    """Load the polls taken since the last run, up to and with ``until`` (a time with a
    zone; by default that of the latest poll), as a quarantine load does.

    The time up to which the landing was read is stored after the load. If a run breaks
    off before that, the next one reads the same polls again, and those already stored
    add nothing. A run without new polls writes nothing. All polls taken up to ``until``
    must have landed: one that lands later is not read.
    """
    wh.create_missing(["landing_marks"])
    marks = wh.read("landing_marks").where(F.col("source") == LANDING)
    after = marks.agg(F.max(F.unix_micros("read_to"))).first()[0]
    if until is None:
        last = polls.agg(F.max(F.unix_micros("polled_at"))).first()[0]
    else:
        last = _micros(until)
    if last is None or (after is not None and last <= after):
        return LoadResult(wh.spark.createDataFrame([], PLAY_COLUMNS), wh.read("quarantine"))
    result = load_star_quarantine(wh, polls_between(polls, after, last))
    mark = wh.spark.range(1).select(F.lit(LANDING).alias("source"), F.timestamp_micros(F.lit(last)).alias("read_to"))
    wh.append("landing_marks", mark, wh.new_load_id())
    return result


def load_plays_no_dedup(wh: Warehouse, polls: DataFrame) -> DataFrame:
    """Append one fact row per good item, without play deduplication."""
    items = flatten_items(polls)
    good = with_played_at(items.where(F.size(item_reasons(items)) == 0))
    order = ("played_at", "listener_id", "poll_id", "pos")
    added = append_plays(wh, good.select(*order, "track_id"), wh.new_load_id(), order)
    return added.select("listener_id", "played_at", "track_id")


def load_new_tracks(wh: Warehouse, polls: DataFrame) -> DataFrame:
    return add_tracks(wh, flatten_items(polls), wh.new_load_id())


def load_new_artists(wh: Warehouse, polls: DataFrame) -> DataFrame:
    return add_artists(wh, flatten_items(polls), wh.new_load_id())


def load_track_artists(wh: Warehouse, polls: DataFrame) -> DataFrame:
    return add_links(wh, flatten_items(polls), wh.new_load_id())


def load_plays(wh: Warehouse, polls: DataFrame) -> DataFrame:
    return add_plays(wh, flatten_items(polls), wh.new_load_id())
