"""Adding polled plays to the flat table."""

from backbeat.plans.flat import load_flat_table
from backbeat.sources.warehouse import Warehouse
from tests.fixtures import ANA, BO, item, legacy, poll_rows, ts
from tests.helpers import assert_same_rows, spark_rows


def _polls(spark):
    late = item("2024-01-05T00:00:00Z", "t9", "Late", None, 1999, [ANA, BO])
    return poll_rows(
        spark,
        [
            (7, "L2", "2024-01-06T00:00:00Z", [item("2024-01-05T01:00:00+01:00", "t8", "Other", "A", 5000, [BO])]),
            (5, "L1", "2024-01-06T00:00:00Z", [late, item("2024-01-05T02:00:00Z", "x" * 51, "Long", "A", 1, [])]),
            (6, "L1", "2024-01-05T03:00:00Z", [item("2024-01-05T02:00:00Z", None, None, "A", None, [("a", None)])]),
            (8, "L1", "2024-01-07T00:00:00Z", [item("junk", "t1", "J", "A", 1, []), item(None, "t1", "N", "A", 1, [])]),
            # stored already, and a length that the table cannot hold
            (9, "L3", "2024-01-07T00:00:00Z", [item("2024-01-02T00:00:00Z", "t1", "Again", "A", 1, [ANA])]),
            (10, "L3", "2024-01-08T00:00:00Z", [item("2024-01-07T00:00:00Z", "t1", "Big", "A", 2147483648000, [ANA])]),
            (11, "L3", "2024-01-09T00:00:00Z", [item("2024-01-07T00:00:00Z", "t1", "Fits", "A", 2147483647999, [ANA])]),
        ],
    )


ADDED = [
    ("t9", "Late", "Ana, Bo", None, 1, ts("2024-01-05T00:00:00Z")),
    (None, None, "", "A", None, ts("2024-01-05T02:00:00Z")),
    ("t1", "Fits", "Ana", "A", 2147483647, ts("2024-01-07T00:00:00Z")),
]


def test_new_times_are_added_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("recently_played_tracks", legacy(spark), "stored")
    before = spark_rows(wh.read("recently_played_tracks"))
    added = spark_rows(load_flat_table(wh, _polls(spark)))
    assert_same_rows(added, [(10 + n, *row) for n, row in enumerate(ADDED)])
    assert load_flat_table(wh, _polls(spark)).count() == 0
    assert_same_rows(spark_rows(wh.read("recently_played_tracks")), before + added)


def test_missing_table_is_created(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert load_flat_table(wh, _polls(spark).limit(0)).count() == 0
    assert wh.exists("recently_played_tracks")
    added = spark_rows(load_flat_table(wh, _polls(spark)))
    assert sorted(row[0] for row in added) == [1, 2, 3, 4]  # with the one that was stored above
