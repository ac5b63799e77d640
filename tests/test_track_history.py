"""Versions of track attributes. The polls are made up."""

from backbeat.plans.history import store_track_history
from backbeat.sources.warehouse import Warehouse
from tests.fixtures import ANA, item, poll_rows, ts
from tests.helpers import spark_rows

PLAYED = "2023-12-31T00:00:00Z"


def _poll(number, at, *shown):
    return (number, "L1", at, [item(PLAYED, *values, [ANA]) for values in shown])


POLLS = [
    _poll(1, "2024-01-01T08:00:00Z", ("t1", "One", None, 100), ("t2", "Two", "B", None)),
    _poll(2, "2024-01-01T09:00:00Z", ("t1", "One", None, 100)),
    _poll(3, "2024-01-02T09:00:00Z", ("t1", "One", None, 100)),  # another day, same version
    _poll(4, "2024-01-02T10:00:00Z", ("t1", "One", "A", 100), ("t1", "One", "B", 100)),  # the smaller counts
    _poll(5, "2024-01-05T00:00:00Z", ("t1", "One", None, 100)),  # returns
    _poll(6, "2024-01-06T00:00:00Z", ("t1", None, None, 100), ("t" * 51, "X", None, 1), (None, "X", None, 1)),
    _poll(7, "2024-01-07T00:00:00Z", ("t2", "Two", "B", 2**31), ("t2", "Two", "B", 7)),
]
VERSIONS = [
    ("t1", "One", None, 100, "2024-01-01T08:00:00Z", "2024-01-02T10:00:00Z"),
    ("t1", "One", "A", 100, "2024-01-02T10:00:00Z", "2024-01-05T00:00:00Z"),
    ("t1", "One", None, 100, "2024-01-05T00:00:00Z", None),
    ("t2", "Two", "B", None, "2024-01-01T08:00:00Z", "2024-01-07T00:00:00Z"),
    ("t2", "Two", "B", 7, "2024-01-07T00:00:00Z", None),
]


def test_versions_do_not_depend_on_landing_order(spark, scratch):
    expected = [(*v[:4], *(t and ts(t).replace(tzinfo=None) for t in v[4:])) for v in VERSIONS]
    wh = Warehouse(spark, scratch)
    for polls in (POLLS[:4], POLLS, POLLS[::-1] + POLLS[2:4]):
        found = spark_rows(store_track_history(wh, poll_rows(spark, polls)))
        if polls != POLLS[:4]:
            assert sorted(found, key=lambda r: (r[0], r[4])) == expected
    assert spark_rows(wh.read("track_history").where("valid_to is null").select("track_id").orderBy("track_id")) == [("t1",), ("t2",)]
