"""Stored tables stay whole through appends to foreign files and broken swaps."""

import pytest

from backbeat.plans import load
from backbeat.sources import warehouse
from backbeat.sources.warehouse import Warehouse
from tests.fixtures import POLL_1, POLL_2, item, polls, ts


def _loose_facts(spark, scratch):
    rows = [(7, ts("2024-01-01T05:00:00Z"), "t1", "old"), (9, ts("2023-05-01T05:00:00Z"), "t1", "old")]
    plays = spark.createDataFrame(rows, "play_id long, played_at timestamp, track_id string, listener_id string")
    plays.write.parquet(f"{scratch}/fact_recently_played")
    artists = spark.createDataFrame([("x", "Old")], "artist_id string, artist_name string")
    artists.write.parquet(f"{scratch}/dim_artists")


def test_appends_keep_files_written_by_other_tools(spark, scratch):
    _loose_facts(spark, scratch)
    wh = Warehouse(spark, scratch)
    assert load.load_plays(wh, polls(spark, [])).count() == 0
    assert wh.read("fact_recently_played").count() == 2
    added = load.load_star(wh, polls(spark, POLL_1, POLL_2)).plays
    assert sorted(r.play_id for r in added.collect()) == [10, 11, 12, 13, 14]
    assert wh.read("fact_recently_played").count() == 7
    assert {r.artist_id for r in wh.read("dim_artists").collect()} > {"x", "a1"}
    assert load.load_star(wh, polls(spark, POLL_1, POLL_2)).plays.count() == 0


@pytest.mark.parametrize("failing", [1, 2])
def test_failed_swap_keeps_the_table(spark, scratch, monkeypatch, failing):
    wh = Warehouse(spark, scratch)
    old = spark.createDataFrame([("x", "Old")], "artist_id string, artist_name string")
    wh.append("dim_artists", old, "first")
    move, calls = warehouse.rename_path, []

    def broken(session, source, target):
        if "_staging" not in source:
            calls.append(source)
            if len(calls) == failing:
                return False
        return move(session, source, target)

    monkeypatch.setattr(warehouse, "rename_path", broken)
    with pytest.raises(RuntimeError):
        wh.replace("dim_artists", old.limit(0))
    assert wh.read("dim_artists").count() == 1


def test_readers_leave_a_running_swap_alone(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    old = spark.createDataFrame([("x", "Old")], "artist_id string, artist_name string")
    wh.append("dim_artists", old, "first")
    move, seen = warehouse.rename_path, []

    def watched(session, source, target):
        done = move(session, source, target)
        if "_staging" not in source:
            seen.append(Warehouse(spark, scratch).read("dim_artists").count())
        return done

    monkeypatch.setattr(warehouse, "rename_path", watched)
    wh.replace("dim_artists", old.union(old))
    assert seen == [1, 2, 2]


def test_crash_within_a_swap_is_undone_by_the_next_job(spark, scratch):
    wh = Warehouse(spark, scratch)
    old = spark.createDataFrame([("x", "Old")], "artist_id string, artist_name string")
    wh.append("dim_artists", old, "first")
    assert warehouse.rename_path(spark, wh.path("dim_artists"), f"{scratch}/_replacing/dim_artists")
    assert Warehouse(spark, scratch).read("dim_artists").count() == 1
    assert not wh.exists("dim_artists")
    wh.new_load_id()
    assert wh.exists("dim_artists") and wh.read("dim_artists").count() == 1
    wh.replace("dim_artists", old.union(old))
    assert Warehouse(spark, scratch).read("dim_artists").count() == 2


def test_long_duration_is_stored(spark, scratch):
    wh = Warehouse(spark, scratch)
    long = [item("2024-01-01T00:00:00Z", "t", "Long", None, 3_000_000_000, [])]
    assert [r.duration_ms for r in load.load_new_tracks(wh, polls(spark, long)).collect()] == [3_000_000_000]
