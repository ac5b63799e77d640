"""Queries without reference SQL, checked against plain-Python versions on
the smallest given tables and the odd tables (nulls, repeats, repeated keys)."""

import datetime
from collections import Counter

import pytest
from backbeat.operators.normalize import flatten_to_legacy, polled_plays
from backbeat.operators.sessions import listening_sessions
from backbeat.plans import enrich, polls as poll_jobs
from tests import reference as ref

SCALES = ["sf0.001", "odd"]


def _folder(data_dir, scale):
    return f"{data_dir}/{scale}"


def _utc(t):
    return t.astimezone(datetime.timezone.utc) if t.tzinfo else t.replace(tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("scale", SCALES)
def test_polled_plays_and_sessions(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    expected = ref.polled_plays(folder)
    plays = polled_plays(poll_jobs.polls_at(spark, folder))
    got = {(r.listener_id, _utc(r.played_at)): (_utc(r.first_polled_at), r.track_id) for r in plays.collect()}
    assert got == {k: (_utc(v[0]), v[1]) for k, v in expected.items()}
    sessions = {
        (r.listener_id, _utc(r.session_start), _utc(r.session_end), r.plays)
        for r in listening_sessions(plays).collect()
    }
    assert sessions == ref.sessions(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_tag_status_matches_rules(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    got = Counter(
        (r.artist_name, r.body, r.status, tuple(r.genres))
        for r in enrich.run_tag_status(spark, folder).collect()
    )
    distinct = {(r["artist_name"], r["body"], r["fetched_at"]) for r in ref.rows(folder, "tag_responses")}
    expected = Counter((n, b, *(lambda s: (s[0], tuple(s[1])))(ref.tag_status(b))) for n, b, _ in distinct)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_to_legacy(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    best = {}
    for poll, pos, it in ref.items(folder):
        at = ref.parse_instant(it["played_at"])
        if at is None:
            continue
        key = (poll["listener_id"], at)
        order = (poll["polled_at"], poll["poll_id"], pos)
        if key not in best or order < best[key][0]:
            track = it["track"] or {}
            names = [a["name"] for a in (track.get("artists") or []) if a and a["name"] is not None]
            ms = track.get("duration_ms")
            album = (track.get("album") or {}).get("name") if track.get("album") else None
            best[key] = (order, (track.get("id"), track.get("name"), ", ".join(names), album, None if ms is None else ms // 1000))
    expected = {k: v[1] for k, v in best.items()}
    got = {
        (r.listener_id, _utc(r.played_at)): (r.track_id, r.track_name, r.artist, r.album, r.duration_s)
        for r in flatten_to_legacy(poll_jobs.polls_at(spark, folder)).collect()
    }
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_reject_invalid_batch(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    expected = set()
    for poll, pos, it in ref.items(folder):
        track = it["track"] or {}
        tid, ms = track.get("id"), track.get("duration_ms")
        artists = track.get("artists") or []
        checks = {
            "bad_played_at": ref.parse_instant(it["played_at"]) is None,
            "null_track_id": tid is None,
            "long_track_id": tid is not None and len(tid) > 50,
            "null_track_name": track.get("name") is None,
            "duration_overflow": ms is not None and not (-(2**31) <= ms < 2**31),
            "null_artist_id": any(a is None or a["id"] is None for a in artists),
            "null_artist_name": any(a is None or a["name"] is None for a in artists),
            "long_artist_id": any(a is not None and a["id"] is not None and len(a["id"]) > 50 for a in artists),
        }
        expected |= {(poll["poll_id"], pos, reason) for reason, bad in checks.items() if bad}
    got = {tuple(r) for r in poll_jobs.run_reject_invalid_batch(spark, folder).collect()}
    assert got == expected
