"""Building the star anew from polls, the flat table and tag responses, all made up."""

import json

import pytest

from backbeat import schemas
from backbeat.plans.rebuild import rebuild_star
from backbeat.sources.warehouse import Warehouse
from tests.fixtures import item, legacy, poll_rows, ts

ANA, BO, BO_2 = ("id-ana", " Ana"), ("id-bo", "Bo"), ("id-bo-2", "Bo")
POLLS = [
    (1, "L1", "2024-02-02T00:00:00Z", [
        item("2024-02-01T10:00:00Z", "t1", "One", None, 1000, [ANA]),
        item("2024-02-01T09:00:00Z", "t2", "Two", None, 1000, [BO, BO_2]),
        item("not a time", "t8", "Eight", None, 1000, [("id-x", "X")]),
    ]),
]
FLAT = [
    (1, "t1", "One", "Somebody", "A", 1, "2024-01-01T00:00:00Z"),  # polled: keeps its artist
    (2, "t3", "Three", "Ana, Bo,,　New ", "A", 1, "2024-01-02T00:00:00Z"),
    (3, "t4", "Four", "New", "A", 1, "2024-01-02T00:00:00Z"),  # a taken time: no play, but an artist's track
    (4, "t3", "Three", "Guest," + "x" * 51, "A", 1, "2024-02-01T10:00:00Z"),  # polled at this time
    (5, "t5", "Five", "Bad", "A", 2**31 - 1, "2024-01-03T00:00:00Z"),
    (6, "t5", None, "Bad", "A", 1, None),
    (7, "t" * 51, "Long", "Bad", "A", 1, "2024-01-04T00:00:00Z"),
    (8, "t3", "Three", None, "A", None, "2024-01-05T00:00:00Z"),
]
RESULT = [
    ("Bo", "Bo", 2, []),  # two polled artists have this name, so it is its own id
    ("Guest", "Guest", 2, []),
    ("New", "New", 2, ["a", "b"]),
    ("id-ana", " Ana", 4, []),
    ("id-bo", "Bo", 1, []),
    ("id-bo-2", "Bo", 1, []),
]
ASIDE = [(5, "duration_overflow"), (6, "null_played_at"), (6, "null_track_name"), (7, "long_track_id")]


@pytest.mark.parametrize("stop_at", [None, 3, 8])
def test_old_and_new_plays_share_artists(spark, scratch, stop_at):
    polls, flat = poll_rows(spark, POLLS), legacy(spark, FLAT)
    body = json.dumps({"artist": {"tags": {"tag": [{"name": "b"}, {"name": "A"}]}}})
    responses = spark.createDataFrame([("New", body, ts("2024-01-01T00:00:00Z"))], schemas.TAG_RESPONSES)
    writes = []

    def stop(name):
        writes.append(name)
        if len(writes) == stop_at:
            raise InterruptedError

    if stop_at:
        with pytest.raises(InterruptedError):
            rebuild_star(Warehouse(spark, scratch, stop), polls, flat, responses)
    wh = Warehouse(spark, scratch)
    for _ in range(2 - bool(stop_at)):
        found = rebuild_star(wh, polls, flat, responses)
        assert sorted(map(tuple, found.collect())) == RESULT
        assert sorted(map(tuple, wh.read("flat_quarantine").collect())) == ASIDE
        assert wh.read("fact_recently_played").count() == 5
        assert wh.read("dim_tracks").count() == 4
