"""Artist-info responses landed as JSON lines. The responses are made up for the test."""

import json

from backbeat.sources.tables import scan_tag_responses, with_json_flag

BODY = {"toptags": {"tag": [{"name": "rock", "count": 100}]}}


def test_body_is_kept_as_text_or_object(spark, scratch):
    landed = [
        {"artist_name": "One", "body": json.dumps(BODY), "fetched_at": "2024-05-01T10:00:00Z"},
        {"artist_name": "Two", "body": BODY, "fetched_at": "2024-05-01T10:00:00Z"},
        {"artist_name": "Three", "body": "<html>", "fetched_at": None},
        {"artist_name": "Four"},
    ]
    lines = spark.createDataFrame([(json.dumps(row),) for row in landed], "value string")
    lines.write.text(f"{scratch}/tag_responses")
    found = {r.artist_name: r for r in with_json_flag(scan_tag_responses(spark, scratch, "json")).collect()}
    assert json.loads(found["One"].body) == json.loads(found["Two"].body) == BODY
    assert found["Three"].body == "<html>"
    assert [found[name].is_json for name in ("One", "Two", "Three", "Four")] == [True, True, False, None]
    assert found["One"].fetched_at == found["Two"].fetched_at is not None
