"""Keyed loads of polled plays into a warehouse built by each test."""

import os

import pytest
from pyspark.sql import functions as F

from backbeat.operators.normalize import normalize_plays
from backbeat.plans import load
from backbeat.sources.warehouse import Warehouse
from tests.fixtures import ANA, POLL_1, POLL_2, POLL_3, item, poll_rows, polls


def _wh(spark, scratch, on_write=None):
    wh = Warehouse(spark, scratch, on_write)
    wh.create_missing()
    wh.create_missing(["quarantine"])
    return wh


def test_normalize_counts(spark):
    batch = normalize_plays(polls(spark, POLL_1, POLL_2))
    assert batch.plays.count() == 6
    assert batch.tracks.count() == 4
    assert batch.artists.count() == 3
    assert batch.links.count() == 4


def test_load_star_dedups_and_keeps_first_attributes(spark, scratch):
    wh = _wh(spark, scratch)
    added = load.load_star(wh, polls(spark, POLL_1, POLL_2)).plays
    assert added.count() == 5
    tracks = {r.track_id: r for r in wh.read("dim_tracks").collect()}
    assert len(tracks) == 3 and tracks["t2"].track_name == "Beta"
    ids = [r.play_id for r in added.orderBy("played_at").collect()]
    assert ids == [1, 2, 3, 4, 5]
    assert wh.read("bridge_track_artists").count() == 4
    rerun = load.load_star(wh, polls(spark, POLL_1, POLL_2)).plays
    assert rerun.count() == 0
    assert wh.read("fact_recently_played").count() == 5
    assert wh.read("dim_artists").count() == 3


def test_invalid_batch_writes_nothing(spark, scratch):
    wh = _wh(spark, scratch)
    bad = POLL_1 + [item("junk", "t9", "Bad", "A", 1000, [ANA])]
    result = load.load_star(wh, polls(spark, bad))
    assert result.plays.count() == 0
    assert [r.reason for r in result.violations.collect()] == ["bad_played_at"]
    for name in ("dim_artists", "dim_tracks", "bridge_track_artists", "fact_recently_played"):
        assert wh.read(name).count() == 0


def test_quarantine_loads_good_items(spark, scratch):
    wh = _wh(spark, scratch)
    bad = [
        item("junk", "t9", "Bad", "A", 1000, [ANA]),
        item("2024-01-05T00:00:00Z", None, "No id", "A", 1000, [ANA]),
        item("2024-01-05T00:01:00Z", "t8", None, "A", 1000, [("a9", None)]),
        item("2024-01-05T00:02:00Z", "x" * 51, "Long", "A", 3_000_000_000, [("y" * 51, "Y")]),
    ]
    result = load.load_star_quarantine(wh, polls(spark, POLL_1 + bad))
    assert result.plays.count() == 3
    reasons = sorted((r.pos, r.reason) for r in wh.read("quarantine").collect())
    assert reasons == [
        (3, "bad_played_at"),
        (4, "null_track_id"),
        (5, "null_artist_name"),
        (5, "null_track_name"),
        (6, "duration_overflow"),
        (6, "long_artist_id"),
        (6, "long_track_id"),
    ]
    assert {r.artist_id for r in wh.read("dim_artists").collect()} == {"a1", "a2"}
    again = load.load_star_quarantine(wh, polls(spark, POLL_1 + bad))
    assert again.plays.count() == 0 and wh.read("quarantine").count() == 7


def test_no_dedup_appends_every_good_item(spark, scratch):
    wh = _wh(spark, scratch)
    rows = load.load_plays_no_dedup(wh, polls(spark, POLL_1, POLL_2))
    assert rows.count() == 6
    ids = [r.play_id for r in wh.read("fact_recently_played").collect()]
    assert sorted(ids) == list(range(1, 7))


def test_late_play_and_two_spellings_of_one_instant(spark, scratch):
    wh = _wh(spark, scratch)
    load.load_plays(wh, polls(spark, POLL_1))
    same_instant = [item("2024-01-02T01:10:00+01:00", "t1", "Alpha", "A1", 200500, [ANA])]
    assert load.load_plays(wh, polls(spark, same_instant)).count() == 0
    late = load.load_plays(wh, polls(spark, POLL_3))
    assert late.count() == 1 and late.first().play_id == 4


def test_two_listeners_same_time_are_two_plays(spark, scratch):
    wh = _wh(spark, scratch)
    rows = poll_rows(
        spark,
        [(1, "L1", "2024-01-03T00:00:00Z", POLL_3), (2, "L2", "2024-01-03T00:00:00Z", POLL_3)],
    )
    assert load.load_plays(wh, rows).count() == 2


@pytest.mark.parametrize("stop_after", [1, 2, 3, 4])
def test_restart_after_any_write_equals_one_run(spark, tmp_path_factory, stop_after):
    from backbeat.sources.fs import new_scratch_dir

    batch = polls(spark, POLL_1, POLL_2 + [item("junk", "t9", "Bad", "A", 1, [ANA])])
    clean = _wh(spark, new_scratch_dir(spark, "clean"))
    expected = sorted(tuple(r) for r in load.load_star_quarantine(clean, batch).plays.collect())

    class Stop(Exception):
        pass

    writes = []

    def hook(name):
        writes.append(name)
        if len(writes) == stop_after:
            raise Stop()

    root = new_scratch_dir(spark, "crash")
    crashing = _wh(spark, root, hook)
    with pytest.raises(Stop):
        load.load_star_quarantine(crashing, batch)
    resumed = Warehouse(spark, root)
    load.load_star_quarantine(resumed, batch)
    got = sorted(
        tuple(r)
        for r in resumed.read("fact_recently_played")
        .select("play_id", "listener_id", "played_at", "track_id")
        .collect()
    )
    assert got == expected
    for name in ("dim_artists", "dim_tracks", "bridge_track_artists", "quarantine"):
        a = sorted(tuple(r) for r in resumed.read(name).collect())
        b = sorted(tuple(r) for r in clean.read(name).collect())
        assert a == b, name


def test_new_ids_follow_stored_ones(spark, scratch):
    wh = _wh(spark, scratch)
    stored = spark.createDataFrame(
        [(41, None, "t0", "L0")], "play_id long, played_at timestamp, track_id string, listener_id string"
    ).withColumn("played_at", F.current_timestamp())
    wh.replace("fact_recently_played", stored)
    added = load.load_plays(wh, polls(spark, POLL_1))
    assert sorted(r.play_id for r in added.collect()) == [42, 43, 44]


def test_largest_id_reads_markers_and_scans_unmarked_folders(spark, scratch):
    from backbeat.sources.fs import list_dirs

    wh = _wh(spark, scratch)
    load.load_plays(wh, polls(spark, POLL_1))
    load.load_plays(wh, polls(spark, POLL_2))
    actual = wh.read("fact_recently_played").agg(F.max("play_id")).first()[0]
    assert wh.largest_id("fact_recently_played") == actual == 5
    folders = list_dirs(spark, wh.path("fact_recently_played"))
    for folder in folders:
        os.remove(f"{wh.path('fact_recently_played')}/{folder}/_max_play_id")
    assert wh.largest_id("fact_recently_played") == 5
