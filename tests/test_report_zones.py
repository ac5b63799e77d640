"""Day and hour reports in a chosen time zone, against rows worked out by hand."""

from datetime import date

import pytest

from backbeat.plans import reports

#: New York leaves summer time at 06:00 UTC on 3 November 2024.
PLAYS = [
    ("2024-11-03T03:59:59Z", "a"),
    ("2024-11-03T04:00:00Z", "a"),
    ("2024-11-03T05:30:00Z", "b"),
    ("2024-11-03T06:30:00Z", "b"),
    ("2024-11-03T06:30:00Z", "b"),
    (None, "a"),
]
SECONDS = {"a": 60, "b": 120}
DAYS = {
    "UTC": [(None, 1.0), (date(2024, 11, 3), 8.0)],
    "America/New_York": [(None, 1.0), (date(2024, 11, 3), 7.0), (date(2024, 11, 2), 1.0)],
}
HOURS = {
    "UTC": [(3, 1), (4, 1), (5, 1), (6, 2), (None, 1)],
    "America/New_York": [(0, 1), (1, 3), (23, 1), (None, 1)],
}


@pytest.fixture(scope="module")
def plays(spark):
    rows = [(at, track, SECONDS[track]) for at, track in PLAYS]
    table = spark.createDataFrame(rows, "at string, track_id string, duration_s int")
    return table.selectExpr("cast(at as timestamp) as played_at", "track_id", "duration_s")


def rows(table):
    return [tuple(float(v) if i and not isinstance(v, int) else v for i, v in enumerate(r)) for r in table.collect()]


@pytest.mark.parametrize("tz", DAYS)
def test_minutes_of_each_day(spark, plays, tz):
    tracks = spark.createDataFrame([(t, s * 1000) for t, s in SECONDS.items()], "track_id string, duration_ms int")
    assert rows(reports.daily_listening_totals(plays, tz)) == DAYS[tz]
    assert rows(reports.daily_totals_star(plays.drop("duration_s"), tracks, tz)) == DAYS[tz]


@pytest.mark.parametrize("tz", HOURS)
def test_plays_of_each_hour(plays, tz):
    assert rows(reports.hourly_playback_totals(plays, tz)) == HOURS[tz]
    assert rows(reports.hourly_totals_star(plays, tz)) == HOURS[tz]
