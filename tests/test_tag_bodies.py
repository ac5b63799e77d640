"""Only a body that is exactly one JSON document counts. All bodies are made up."""

import pytest

from backbeat.operators.enrichment import tag_status
from backbeat.plans.enrich import enrich_genres
from backbeat.sources.tables import with_json_flag
from backbeat.sources.warehouse import Warehouse
from backbeat.streaming.plays import _log_status, latest_enrichment

TAGGED = '{"artist": {"name": "A", "tags": {"tag": [{"name": "Rock"}]}}}'
BODIES = [
    (TAGGED, True, "ok", ["rock"]),
    (f" {TAGGED}\n", True, "ok", ["rock"]),
    (TAGGED.replace('"name": "A"', '"name": "A", "name": "B"'), True, "ok", ["rock"]),
    (TAGGED + "<html>", False, "error", []),
    (TAGGED + " x", False, "error", []),
    (TAGGED + "," + TAGGED, False, "error", []),
    (TAGGED + TAGGED, False, "error", []),
    (TAGGED + ",1] x", False, "error", []),
    ("", False, "error", []),
    ("1", True, "error", []),
    ("null", True, "error", []),
    (None, None, "error", []),
]


@pytest.mark.parametrize("body,valid,status,genres", BODIES)
def test_validity_and_status(spark, body, valid, status, genres):
    rows = spark.createDataFrame([("a", body, None)], "artist_name string, body string, fetched_at timestamp")
    assert with_json_flag(rows).first().is_json is valid
    got = tag_status(rows).first()
    assert (got.status, got.genres) == (status, genres)


def test_replayed_batch_keeps_earlier_statuses(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create_missing()
    artists = [("1", "A"), ("2", "B")]
    wh.append("dim_artists", spark.createDataFrame(artists, "artist_id string, artist_name string"), "first")
    responses = spark.createDataFrame([("A", TAGGED, None)], "artist_name string, body string, fetched_at timestamp")
    for _ in range(2):
        enrich_genres(wh, responses, lambda status: _log_status(status, f"{scratch}/log/batch_id=0"))
    got = {(r.artist_id, r.status) for r in latest_enrichment(spark, f"{scratch}/log").collect()}
    assert got == {("1", "ok"), ("2", "error")}
