"""Quality checks, conflict reports and tag lookups against plain Python on
the smallest given tables and the odd tables."""

from collections import Counter, defaultdict

import pytest

from backbeat.functions.text import UNICODE_WHITESPACE
from backbeat.plans import enrich, polls as poll_jobs, reports
from backbeat.plans.load import candidate_artists, candidate_tracks
from backbeat.operators.normalize import flatten_items
from tests import reference as ref

SCALES = ["sf0.001", "odd"]


def _frames(folder):
    tracks, artists, links, plays = set(), set(), set(), []
    for _, _, it in ref.items(folder):
        t = it["track"] or {}
        album = (t.get("album") or {}).get("name") if t.get("album") else None
        tracks.add((t.get("id"), t.get("name"), album, t.get("duration_ms")))
        for a in t.get("artists") or []:
            a = a or {"id": None, "name": None}
            artists.add((a["id"], a["name"]))
            links.add((t.get("id"), a["id"]))
        plays.append(it["played_at"])
    return tracks, artists, links, plays


@pytest.mark.parametrize("scale", SCALES)
def test_batch_checks(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    tracks, artists, links, plays = _frames(folder)
    nulls = {
        ("tracks", "track_id"): sum(t[0] is None for t in tracks),
        ("tracks", "track_name"): sum(t[1] is None for t in tracks),
        ("artists", "artist_id"): sum(a[0] is None for a in artists),
        ("artists", "artist_name"): sum(a[1] is None for a in artists),
        ("links", "track_id"): sum(x[0] is None for x in links),
        ("links", "artist_id"): sum(x[1] is None for x in links),
        ("plays", "played_at"): sum(p is None for p in plays),
    }
    got = {(r.frame, r.column_name): r.violations for r in poll_jobs.run_check_not_null(spark, folder).collect()}
    assert got == {k: v for k, v in nulls.items() if v}

    unique = Counter()
    for t in tracks:
        if t[0] is not None:
            unique[("tracks", t[0])] += 1
    for a in artists:
        if a[0] is not None:
            unique[("artists", a[0])] += 1
    got = {(r.frame, r.key_value): r.copies for r in poll_jobs.run_check_unique(spark, folder).collect()}
    assert got == {k: v for k, v in unique.items() if v > 1}

    def long(x):
        return x is not None and len(x) > 50

    domains = {
        ("tracks", "track_id", "long_id"): sum(long(t[0]) for t in tracks),
        ("tracks", "duration_ms", "int_overflow"): sum(
            t[3] is not None and not (-(2**31) <= t[3] < 2**31) for t in tracks
        ),
        ("artists", "artist_id", "long_id"): sum(long(a[0]) for a in artists),
        ("links", "track_id", "long_id"): sum(long(x[0]) for x in links),
        ("links", "artist_id", "long_id"): sum(long(x[1]) for x in links),
        ("plays", "played_at", "bad_timestamp"): sum(p is not None and ref.parse_instant(p) is None for p in plays),
    }
    got = {
        (r.frame, r.column_name, r.rule): r.violations for r in poll_jobs.run_check_domains(spark, folder).collect()
    }
    assert got == {k: v for k, v in domains.items() if v}


@pytest.mark.parametrize("scale", SCALES)
def test_audit_and_conflicts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    audit = {r.table_name: tuple(r)[1:] for r in reports.run_audit_star_quality(spark, folder).collect()}
    assert set(audit) == {
        "dim_artists", "dim_tracks", "bridge_track_artists", "dim_genres", "bridge_artist_genres", "fact_recently_played"
    }
    required = {
        "dim_artists": ("artist_id", "artist_name"),
        "dim_tracks": ("track_id", "track_name"),
        "bridge_track_artists": ("track_id", "artist_id"),
        "dim_genres": ("genre_id", "genre_name"),
        "bridge_artist_genres": ("artist_id", "genre_id"),
        "fact_recently_played": ("play_id", "played_at"),
    }
    keys = {
        "dim_artists": [("artist_id",)],
        "dim_tracks": [("track_id",)],
        "bridge_track_artists": [("track_id", "artist_id")],
        "dim_genres": [("genre_id",), ("genre_name",)],
        "bridge_artist_genres": [("artist_id", "genre_id")],
        "fact_recently_played": [("play_id",)],
    }
    parents = {
        "dim_tracks": {r["track_id"] for r in ref.rows(folder, "dim_tracks")},
        "dim_artists": {r["artist_id"] for r in ref.rows(folder, "dim_artists")},
        "dim_genres": {r["genre_id"] for r in ref.rows(folder, "dim_genres")},
    }
    fks = {
        "bridge_track_artists": [("track_id", "dim_tracks"), ("artist_id", "dim_artists")],
        "bridge_artist_genres": [("artist_id", "dim_artists"), ("genre_id", "dim_genres")],
        "fact_recently_played": [("track_id", "dim_tracks")],
    }
    for name, (count, nulls, repeated, orphans) in audit.items():
        table = ref.rows(folder, name)
        assert count == len(table)
        assert nulls == sum(any(r[c] is None for c in required[name]) for r in table)
        expected_repeats = 0
        for key in keys[name]:
            seen = Counter(tuple(r[c] for c in key) for r in table if all(r[c] is not None for c in key))
            expected_repeats += sum(1 for n in seen.values() if n > 1)
        assert repeated == expected_repeats, name
        expected_orphans = sum(
            1 for col, parent in fks.get(name, []) for r in table if r[col] is not None and r[col] not in parents[parent]
        )
        assert orphans == expected_orphans, name

    groups = defaultdict(set)
    for r in ref.rows(folder, "dim_artists"):
        groups[r["artist_name"].strip(UNICODE_WHITESPACE)].add(r["artist_id"])
    expected = {n: sorted(ids) for n, ids in groups.items() if len(ids) > 1}
    got = {r.artist_name: r.artist_ids for r in reports.run_artist_id_conflicts(spark, folder).collect()}
    assert got == expected

    stored = {r["track_id"]: (r["track_name"], r["album_name"], r["duration_ms"]) for r in ref.rows(folder, "dim_tracks")}
    variants = defaultdict(set)
    for t in _frames(folder)[0]:
        if t[0] is not None:
            variants[t[0]].add(t[1:])
    expected = {}
    for tid, sets in variants.items():
        differs = tid in stored and any(s != stored[tid] for s in sets)
        if len(sets) > 1 or differs:
            expected[tid] = (len(sets), tid in stored, differs)
    got = {r.track_id: (r.variants, r.stored, r.differs) for r in poll_jobs.run_track_attribute_conflicts(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_lookup_and_parse_tags(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    linked = {r["artist_id"] for r in ref.rows(folder, "bridge_artist_genres")}
    latest = {}
    for r in ref.rows(folder, "tag_responses"):
        key = (r["fetched_at"], r["body"] is not None, r["body"] or "")
        if r["artist_name"] not in latest or key > latest[r["artist_name"]][0]:
            latest[r["artist_name"]] = (key, r)
    expected = {}
    for a in ref.rows(folder, "dim_artists"):
        if a["artist_id"] in linked:
            continue
        name = a["artist_name"].strip(UNICODE_WHITESPACE)
        hit = latest.get(name)
        expected[a["artist_id"]] = (name, hit[1]["body"] if hit else None)
    got = {r.artist_id: (r.lookup_name, r.body) for r in enrich.run_lookup_artist_tags(spark, folder).collect()}
    assert got == expected

    import json

    def names(body):
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            return None
        artist = doc.get("artist") if isinstance(doc, dict) else None
        if not isinstance(artist, dict) or not isinstance(artist.get("tags"), dict):
            return None
        tag = artist["tags"].get("tag")
        tag = [] if tag is None else tag if isinstance(tag, list) else [tag]
        return [t["name"] if isinstance(t, dict) and isinstance(t.get("name"), str) else None for t in tag]

    got = Counter((r.artist_name, r.body, None if r.tags is None else tuple(r.tags)) for r in enrich.run_parse_tags(spark, folder).collect())
    distinct = {(r["artist_name"], r["body"], r["fetched_at"]) for r in ref.rows(folder, "tag_responses")}
    expected = Counter((n, b, None if names(b) is None else tuple(names(b))) for n, b, _ in distinct)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_first_attributes_per_new_id(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"

    def key(at, *values):
        return (at is None, at or 0, *[(v is None, v if v is not None else 0) for v in values])

    best_t, best_a = {}, {}
    for _, _, it in ref.items(folder):
        t = it["track"] or {}
        at = ref.parse_instant(it["played_at"])
        at = None if at is None else at.timestamp()
        album = (t.get("album") or {}).get("name") if t.get("album") else None
        values = (t.get("name"), album, t.get("duration_ms"))
        if t.get("id") is not None:
            k = key(at, *values)
            if t["id"] not in best_t or k < best_t[t["id"]][0]:
                best_t[t["id"]] = (k, values)
        for a in t.get("artists") or []:
            if a and a["id"] is not None:
                k = key(at, a["name"])
                if a["id"] not in best_a or k < best_a[a["id"]][0]:
                    best_a[a["id"]] = (k, a["name"])
    items = flatten_items(poll_jobs.polls_at(spark, folder))
    got_t = {r.track_id: (r.track_name, r.album_name, r.duration_ms) for r in candidate_tracks(items).collect()}
    assert got_t == {k: v[1] for k, v in best_t.items()}
    got_a = {r.artist_id: r.artist_name for r in candidate_artists(items).collect()}
    assert got_a == {k: v[1] for k, v in best_a.items()}
