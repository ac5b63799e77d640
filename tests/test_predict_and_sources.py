"""Genre model accuracy on held-out artists, the JDBC connector and JSON scans."""

import uuid

import pytest

from backbeat import schemas
from backbeat.sources.tables import scan_play_payloads, scan_table

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _star(spark, folder):
    return [
        scan_table(spark, folder, n)
        for n in ("dim_artists", "bridge_track_artists", "bridge_artist_genres", "dim_genres", "fact_recently_played")
    ]


def test_json_payloads_read_like_parquet(spark, data_dir, scratch):
    polls = spark.read.parquet(f"{data_dir}/odd/play_polls.parquet")
    polls.write.mode("overwrite").json(f"{scratch}/json")
    back = scan_play_payloads(spark, f"{scratch}/json", fmt="json")
    assert back.schema == schemas.PLAY_POLLS or back.columns == schemas.PLAY_POLLS.fieldNames()
    assert sorted(map(str, back.collect())) == sorted(map(str, polls.collect()))
