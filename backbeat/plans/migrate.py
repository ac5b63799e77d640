"""Migrating the legacy flat play table into the star tables.

The flat table is split into tracks (one per id, from the lowest-id row),
artists (stripped names used as ids), links and plays. The whole migration
batch is validated first; if any derived row breaks a table rule nothing is
written and the violations are returned. A valid batch is loaded
insert-if-absent, parents first, so a rerun adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.operators.keys import insert_if_absent
from backbeat.operators.legacy import legacy_artists, legacy_links, legacy_plays, legacy_tracks
from backbeat.operators.quality import INT_MAX, INT_MIN, MAX_ID_LENGTH
from backbeat.plans.load import append_plays
from backbeat.sources.warehouse import Warehouse

VIOLATION_COLUMNS = "rule string, table_name string, violations bigint"


def _long_id(c):
    return F.coalesce(F.char_length(c) > MAX_ID_LENGTH, F.lit(False))


@dataclass
class MigrationBatch:
    """The rows that the flat table gives for each star table."""

    tracks: DataFrame
    artists: DataFrame
    links: DataFrame
    plays: DataFrame

    @classmethod
    def of(cls, flat: DataFrame) -> MigrationBatch:
        return cls(legacy_tracks(flat), legacy_artists(flat), legacy_links(flat), legacy_plays(flat))

    def staged(self, wh: Warehouse, load_id: str) -> MigrationBatch:
        """The same rows, computed once and read back."""
        return MigrationBatch(
            **{f.name: wh.stage(f"migrated_{f.name}", getattr(self, f.name), load_id) for f in fields(self)}
        )


def migration_violations(batch: MigrationBatch) -> DataFrame:
    """(rule, table_name, violations) for every broken rule of the derived rows."""
    tracks, artists, plays = batch.tracks, batch.artists, batch.plays
    checks = [
        (
            tracks,
            "tracks",
            [
                ("null_track_id", F.col("track_id").isNull()),
                ("null_track_name", F.col("track_name").isNull()),
                ("long_id", _long_id(F.col("track_id"))),
                (
                    "duration_overflow",
                    F.coalesce(
                        (F.col("duration_ms") < INT_MIN) | (F.col("duration_ms") > INT_MAX), F.lit(False)
                    ),
                ),
            ],
        ),
        (
            artists,
            "artists",
            [("null_artist", F.col("artist_name").isNull()), ("long_id", _long_id(F.col("artist_id")))],
        ),
        (plays, "plays", [("null_played_at", F.col("played_at").isNull())]),
    ]
    parts = []
    for frame, table, rules in checks:
        counts = frame.agg(*[F.count_if(cond).alias(rule) for rule, cond in rules])
        rows = F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col(rule).alias("violations"))
                for rule, _ in rules
            ]
        )
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


def migrate_legacy(wh: Warehouse, flat: DataFrame) -> DataFrame:
    """Validate, then load the migration batch; returns the violations (empty when loaded)."""
    load_id = wh.new_load_id()
    wh.create_missing()
    batch = MigrationBatch.of(flat).staged(wh, load_id)
    violations = wh.stage("migration_violations", migration_violations(batch), load_id)
    if not violations.isEmpty():
        return violations
    artists = insert_if_absent(batch.artists, wh.read("dim_artists"), ["artist_id"])
    wh.append("dim_artists", artists, load_id)
    tracks = insert_if_absent(batch.tracks, wh.read("dim_tracks"), ["track_id"])
    wh.append("dim_tracks", tracks, load_id)
    links = insert_if_absent(batch.links, wh.read("bridge_track_artists"), ["track_id", "artist_id"])
    wh.append("bridge_track_artists", links, load_id)
    candidates = batch.plays.groupBy("played_at").agg(F.min("track_id").alias("track_id"))
    stored_legacy = (
        wh.read_for("fact_recently_played", candidates)
        .where(F.col("listener_id").isNull())
        .select("played_at")
    )
    plays = insert_if_absent(candidates, stored_legacy, ["played_at"]).withColumn(
        "listener_id", F.lit(None).cast("string")
    )
    append_plays(wh, plays, load_id, ["played_at"])
    return violations


def append_table(wh: Warehouse, flat: DataFrame) -> DataFrame:
    """Bulk-append legacy plays to the fact table with no conflict handling."""
    rows = (
        flat.where(F.col("played_at").isNotNull())
        .select("played_at", "track_id", "id")
        .withColumn("listener_id", F.lit(None).cast("string"))
    )
    added = append_plays(wh, rows, wh.new_load_id(), ["played_at", "id"])
    return added.select("played_at", "track_id", "listener_id")
