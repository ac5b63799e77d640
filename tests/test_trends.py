"""Charts, new listeners and year recaps on rows written by hand."""

import datetime

from backbeat import schemas
from backbeat.plans import trends
from tests.fixtures import ts


def _table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def _fact(spark, plays):
    """plays: (listener, time, track)."""
    return _table(spark, "fact_recently_played", [(n, ts(at), track, who) for n, (who, at, track) in enumerate(plays)])


LINKS = [("t1", "a1"), ("t1", "a2"), ("t2", "a2"), ("t3", "a3"), ("t4", "a4"), ("t4", "a4")]


def test_chart_ranks_and_places_before(spark):
    plays = [("L", f"2024-01-01T00:0{n}:00Z", "t1") for n in range(2)]  # a1 2, a2 2
    plays += [("L", f"2024-01-02T00:0{n}:00Z", "t3") for n in range(3)]  # a3 3
    plays += [(None, "2024-01-31T23:59:59Z", "t4"), (None, "2024-01-31T23:59:59Z", "t4"), ("L", "2024-01-09T00:00:00Z", None)]
    plays += [("M", "2024-02-01T00:00:00Z", "t2"), ("M", "2024-02-02T00:00:00Z", "t4")]
    # a key stored with two tracks counts for the smaller; March has no plays
    plays += [("M", "2024-04-01T00:00:00Z", "t2"), ("M", "2024-04-01T00:00:00Z", "t3")]
    artists = _table(spark, "dim_artists", [("a2", "Bo"), ("a3", "Bo"), ("a4", None)])
    chart = trends.monthly_artist_chart(_fact(spark, plays), _table(spark, "bridge_track_artists", LINKS), artists, 3)
    january, february, april = (datetime.date(2024, m, 1) for m in (1, 2, 4))
    assert sorted(map(tuple, chart.collect())) == [
        (january, 1, "a3", "Bo", 3, None),
        (january, 2, "a1", None, 2, None),
        (january, 3, "a2", "Bo", 2, None),
        (february, 1, "a2", "Bo", 1, 3),
        (february, 2, "a4", None, 1, 4),  # fourth of all artists, though not in that chart
        (april, 1, "a2", "Bo", 1, None),
    ]


def test_listeners_are_new_once(spark):
    plays = [
        ("L", "2024-02-01T00:00:00Z", "t1"),
        ("L", "2024-01-31T23:59:59Z", "t2"),
        ("M", "2024-02-03T00:00:00Z", "t1"),
        ("M", "2024-02-03T00:00:00Z", "t1"),
        (None, "2024-01-01T00:00:00Z", "t3"),
        ("M", "2024-05-01T00:00:00Z", None),
    ]
    growth = trends.artist_listener_growth(_fact(spark, plays), _table(spark, "bridge_track_artists", LINKS))
    january, february = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    assert sorted(map(tuple, growth.collect())) == [("a1", february, 2), ("a2", january, 1), ("a2", february, 1)]


def test_recap_covers_ties_year_ends_and_unknown_tracks(spark):
    plays = [
        ("L", "2023-12-30T10:00:00Z", "t2"),
        ("L", "2023-12-31T23:59:59Z", "t1"),
        ("L", "2024-01-01T00:00:00Z", "t1"),  # the run ends with the year
        ("L", "2024-01-02T00:00:00Z", None),
        ("L", "2024-01-03T00:00:00Z", "t3"),
        ("L", "2024-01-03T00:00:00Z", "t3"),
        ("L", "2024-01-09T00:00:00Z", "t9"),
        ("M", "2024-06-01T00:00:00Z", None),
        (None, "2024-06-01T00:00:00Z", "t1"),
    ]
    tracks = [("t1", "One", None, 59_999), ("t2", "Two", None, 60_001), ("t3", "Three", None, None)]
    genres = [("a1", 1), ("a2", 1), ("a2", 2), ("a3", 2)]
    recap = trends.listener_year_recap(
        _fact(spark, plays),
        _table(spark, "dim_tracks", tracks),
        _table(spark, "bridge_track_artists", LINKS),
        _table(spark, "bridge_artist_genres", genres),
        _table(spark, "dim_genres", [(1, "rock"), (2, "jazz")]),
    )
    assert sorted(map(tuple, recap.collect())) == [
        ("L", 2023, 2, 2, "t1", "a2", "jazz", 2),
        ("L", 2024, 4, 0, "t1", "a1", "jazz", 3),
        ("M", 2024, 1, 0, None, None, None, 1),
    ]
