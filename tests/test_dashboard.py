"""The dashboard's stored summary. Plays and tracks are made up."""

import collections
import datetime

import pytest

from backbeat import schemas
from backbeat.plans.dashboard import SUMMARY, listening_summary, refresh_dashboard
from backbeat.sources.warehouse import Warehouse
from tests.fixtures import ts

FACT = [
    (1, "2024-01-31T23:30:00Z", "t1", "L1"),
    (2, "2024-01-31T23:30:00Z", "t0", "L1"),  # the same play; the smaller id counts
    (3, "2024-01-31T23:30:00Z", "t1", None),
    (4, "2024-02-01T00:00:00Z", "t1", "L1"),
    (5, "2024-02-01T07:00:00Z", None, "L2"),
    (6, "2024-03-01T07:00:00Z", "t2", "L2"),
]
TRACKS = [("t0", "Zero", None, 1000), ("t1", "One", None, 2000)]
LINKS = [("t0", "a"), ("t1", "a"), ("t1", "b")]


def _store(wh, load, fact=(), tracks=(), links=()):
    rows = {
        "dim_tracks": tracks,
        "bridge_track_artists": links,
        "fact_recently_played": [(n, ts(at), track, listener) for n, at, track, listener in fact],
    }
    for name, values in rows.items():
        if values:
            wh.append(name, wh.spark.createDataFrame(list(values), schemas.TABLES[name]), load)


def _expected(fact, tracks, links):
    lengths = {t[0]: t[3] for t in tracks}
    plays = {}
    for _, at, track, listener in fact:
        key = (listener, ts(at))
        plays[key] = min((t for t in (plays.get(key), track) if t), default=None)
    sums = collections.defaultdict(lambda: [0, 0])
    for (_, at), track in plays.items():
        items = [("day", str(at.date())), ("hour", f"{at.hour:02}")]
        items += [("artist", artist) for t, artist in set(links) if t == track]
        for panel, item in items:
            total = sums[datetime.date(at.year, at.month, 1), panel, item]
            total[0] += 1
            total[1] += lengths.get(track, 0)
    return sorted((*key, *total) for key, total in sums.items())


def _versions(wh):
    rows = wh.read(SUMMARY).groupBy("month").agg({"version": "max"}).collect()
    return {row[0].month: row[1] for row in rows}


def test_refresh_rewrites_only_changed_months(spark, scratch):
    wh = Warehouse(spark, scratch)
    refresh = lambda: sorted(map(tuple, refresh_dashboard(wh).collect()))
    assert refresh() == []
    _store(wh, "one", FACT, TRACKS, LINKS)
    assert refresh() == _expected(FACT, TRACKS, LINKS)
    assert _versions(wh) == {1: 1, 2: 1, 3: 1}
    loads = wh.loads(SUMMARY)
    assert refresh() == _expected(FACT, TRACKS, LINKS)
    assert wh.loads(SUMMARY) == loads

    more = [(7, "2024-03-02T07:00:00Z", "t1", "L2"), (8, "2024-02-01T00:00:00Z", "t1", "L1")]  # the second is known
    _store(wh, "two", more)
    assert refresh() == _expected(FACT + more, TRACKS, LINKS)
    assert _versions(wh) == {1: 1, 2: 1, 3: 2}

    # a known track gains an artist, another its length
    _store(wh, "three", tracks=[("t2", "Two", None, 500)], links=[("t0", "c")])
    assert refresh() == _expected(FACT + more, [*TRACKS, ("t2", "Two", None, 500)], [*LINKS, ("t0", "c")])
    assert _versions(wh) == {1: 3, 2: 1, 3: 3}


def test_replaced_plays_and_broken_off_refresh(spark, scratch):
    wh = Warehouse(spark, scratch)
    _store(wh, "one", FACT, TRACKS, LINKS)

    def stop(name):
        if name == SUMMARY:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        refresh_dashboard(Warehouse(spark, scratch, stop))
    refresh_dashboard(wh)
    assert _versions(wh) == {1: 1, 2: 1, 3: 1}

    wh.replace("fact_recently_played", wh.read("fact_recently_played").where("play_id not in (4, 5)"))
    left = [row for row in FACT if row[0] not in (4, 5)]
    assert sorted(map(tuple, refresh_dashboard(wh).collect())) == _expected(left, TRACKS, LINKS)
    assert _versions(wh) == {1: 1, 2: 2, 3: 1}
    assert sorted(map(tuple, listening_summary(wh).collect())) == _expected(left, TRACKS, LINKS)
