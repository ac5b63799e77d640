"""Star reports on a small star with results worked out by hand."""

import datetime
from collections import Counter

import pytest

from backbeat import schemas
from backbeat.plans import reports
from tests.fixtures import legacy, ts
from tests.helpers import assert_same_rows, spark_rows

PLAYS = [  # id, time, track, listener
    (1, "2024-01-31T23:30:00Z", "t1", "L"),
    (2, "2024-01-31T23:30:00Z", "t1", "L"),  # stored twice
    (3, "2024-02-01T00:10:00Z", "t2", "L"),
    (4, "2024-02-01T09:00:00Z", "t1", "M"),
    (5, "2024-02-01T10:00:00Z", None, "M"),
    (6, "2022-05-05T05:05:05Z", "t3", None),
    (7, "2024-02-02T00:00:00Z", "t9", "M"),  # a track that is not stored
]
TABLES = {
    "fact_recently_played": [(n, ts(at), track, who) for n, at, track, who in PLAYS],
    "dim_tracks": [("t1", "One", "A", 90_999), ("t2", "Two", None, 60_000), ("t3", "Three", "B", None)],
    "bridge_track_artists": [("t1", "a1"), ("t1", "a2"), ("t2", "a1"), ("t3", "a4"), ("t9", "a2")],
    # two artists of one name, and one without genres
    "dim_artists": [("a1", "Bo"), ("a2", "Ana"), ("a4", "Bo")],
    "bridge_artist_genres": [("a1", 1), ("a2", 1), ("a2", 2)],
    "dim_genres": [(1, "rock"), (2, "jazz")],
}
JANUARY, FEBRUARY, MAY = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1), datetime.date(2022, 5, 1)
EXPECTED = {
    # t1 three times, t2 once, t9 once
    reports.top_genres: [("rock", 5), ("jazz", 4)],
    reports.top_artists_star: [("Bo", 5), ("Ana", 4)],
    reports.monthly_genre_plays: [
        (JANUARY, "rock", 2),
        (JANUARY, "jazz", 2),
        (FEBRUARY, "rock", 3),
        (FEBRUARY, "jazz", 2),
    ],
    reports.star_to_flat: [
        (1, "t1", "One", "Ana, Bo", "A", 90, ts(PLAYS[0][1]), "L"),
        (2, "t1", "One", "Ana, Bo", "A", 90, ts(PLAYS[1][1]), "L"),
        (3, "t2", "Two", "Bo", None, 60, ts(PLAYS[2][1]), "L"),
        (4, "t1", "One", "Ana, Bo", "A", 90, ts(PLAYS[3][1]), "M"),
        (5, None, None, None, None, None, ts(PLAYS[4][1]), "M"),
        (6, "t3", "Three", "Bo", "B", None, ts(PLAYS[5][1]), None),
        (7, "t9", None, "Ana", None, None, ts(PLAYS[6][1]), "M"),
    ],
    reports.star_join: [
        (n, ts(PLAYS[n - 1][1]), PLAYS[n - 1][3], PLAYS[n - 1][2], *rest)
        for n, *rest in [
            *((n, "a1", "Bo", 1, "rock") for n in (1, 2, 3, 4)),
            *((n, "a2", "Ana", *genre) for n in (1, 2, 4, 7) for genre in ((1, "rock"), (2, "jazz"))),
        ]
    ],
    reports.listener_daily_minutes: [
        ("L", datetime.date(2024, 1, 31), 1, 1.52),
        ("L", datetime.date(2024, 2, 1), 1, 1.0),
        ("M", datetime.date(2024, 2, 1), 2, 1.52),
        ("M", datetime.date(2024, 2, 2), 1, None),
    ],
    reports.most_recent_plays: [
        ("L", 1, ts(PLAYS[2][1]), "t2"),
        ("L", 2, ts(PLAYS[0][1]), "t1"),
        ("M", 1, ts(PLAYS[6][1]), "t9"),
        ("M", 2, ts(PLAYS[4][1]), None),
        ("M", 3, ts(PLAYS[3][1]), "t1"),
    ],
    reports.top_tracks_per_listener: [("L", 1, "t1", 1), ("L", 2, "t2", 1), ("M", 1, "t1", 1), ("M", 2, "t9", 1)],
    reports.genre_coverage: [(MAY, 1, 0, 0.0), (JANUARY, 2, 2, 1.0), (FEBRUARY, 4, 3, 0.75)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, report):
    names = [name if name != "fact" else "fact_recently_played" for name in report.__code__.co_varnames]
    tables = [spark.createDataFrame(TABLES[name], schemas.TABLES[name]) for name in names if name in TABLES]
    assert_same_rows(spark_rows(report(*tables)), EXPECTED[report])


def test_top_artists_of_the_flat_table(spark):
    """Names are split at commas, also those that hold one; a tab is not trimmed."""
    found = spark_rows(reports.top_artists(legacy(spark), 4))
    assert found == [("Ana", 5), ("Bo", 5), ("\tDi", 1), ("Cy", 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_artists_equal_plain_counting(spark, data_dir, scale):
    credits = spark.read.parquet(f"{data_dir}/{scale}/recently_played_tracks.parquet").select("artist").collect()
    counts = Counter(name.strip(" ") for row in credits if row.artist for name in row.artist.split(","))
    expected = sorted(counts.items(), key=lambda found: (-found[1], found[0]))[:5]
    assert spark_rows(reports.run_top_artists(spark, f"{data_dir}/{scale}")) == expected
