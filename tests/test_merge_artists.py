"""Replacing names that serve as artist ids. All names are made up."""

import pytest

from backbeat import schemas
from backbeat.plans.merge import merge_artist_ids
from backbeat.sources.warehouse import Warehouse

ARTISTS = [
    ("Ana", "Ana"),  # replaced: one counterpart, with white space around its name
    ("id-ana", " Ana　"),
    ("Bo", "Bo"),  # two counterparts
    ("id-bo1", "Bo"),
    ("id-bo2", "Bo"),
    ("Cy", "Cy"),  # none: another case
    ("id-cy", "cy"),
    ("Di", "Di"),  # replaced, without links of its own
    ("id-di", "Di"),
]
CREDITS = [("t1", "Ana"), ("t1", "id-ana"), ("t2", "Ana"), ("t3", "id-ana"), ("t1", "Bo"), ("t4", "Cy")]
GENRES = [("Ana", 1), ("id-ana", 1), ("Ana", 2), ("id-bo1", 3)]

MERGED = [("Ana", "id-ana", 3, 2), ("Di", "id-di", 0, 0)]
LEFT = {
    "dim_artists": [a for a in ARTISTS if a[0] not in ("Ana", "Di")],
    "bridge_track_artists": [("t1", "id-ana"), ("t2", "id-ana"), ("t3", "id-ana"), ("t1", "Bo"), ("t4", "Cy")],
    "bridge_artist_genres": [("id-ana", 1), ("id-ana", 2), ("id-bo1", 3)],
}


def _store(spark, scratch):
    wh = Warehouse(spark, scratch)
    for name, rows in (("dim_artists", ARTISTS), ("bridge_track_artists", CREDITS), ("bridge_artist_genres", GENRES)):
        wh.append(name, spark.createDataFrame(rows, schemas.TABLES[name]), "stored")


def _tables(spark, scratch):
    return {name: sorted(map(tuple, Warehouse(spark, scratch).read(name).collect())) for name in LEFT}


def test_links_move_and_second_run_changes_nothing(spark, scratch):
    _store(spark, scratch)
    assert sorted(map(tuple, merge_artist_ids(Warehouse(spark, scratch)).collect())) == MERGED
    expected = {name: sorted(rows) for name, rows in LEFT.items()}
    assert _tables(spark, scratch) == expected
    assert merge_artist_ids(Warehouse(spark, scratch)).collect() == []
    assert _tables(spark, scratch) == expected


@pytest.mark.parametrize("table", ["bridge_track_artists", "bridge_artist_genres"])
def test_rerun_finishes_a_broken_off_merge(spark, scratch, table):
    _store(spark, scratch)

    def stop(name):
        if name == table:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        merge_artist_ids(Warehouse(spark, scratch, stop))
    artists = {a for a, _ in _tables(spark, scratch)["dim_artists"]}
    assert {a for _, a in _tables(spark, scratch)["bridge_track_artists"]} <= artists
    assert sorted(map(tuple, merge_artist_ids(Warehouse(spark, scratch)).collect())) == MERGED
    assert _tables(spark, scratch) == {name: sorted(rows) for name, rows in LEFT.items()}
