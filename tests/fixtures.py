"""Small hand-made inputs. All names, ids and times are made up for the tests."""

import datetime

from backbeat import schemas

UTC = datetime.timezone.utc


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def item(played_at, track_id, name, album, duration_ms, artists):
    return {
        "played_at": played_at,
        "track": {
            "id": track_id,
            "name": name,
            "album": None if album is None else {"name": album},
            "duration_ms": duration_ms,
            "artists": [{"id": a, "name": n} for a, n in artists],
        },
    }


ANA = ("a1", "Ana")
BO = ("a2", "Bo")
CY = ("a3", "Cy, The Band")

POLL_1 = [
    item("2024-01-02T00:10:00Z", "t1", "Alpha", "A1", 200500, [ANA, BO]),
    item("2024-01-02T00:05:00.250Z", "t2", "Beta", "A1", 185000, [ANA]),
    item("2024-01-01T23:59:59.999Z", "t1", "Alpha", "A1", 200500, [ANA, BO]),
]
POLL_2 = [
    item("2024-01-02T09:30:00Z", "t3", "Gamma", None, 61000, [CY]),
    item("2024-01-02T09:00:00Z", "t2", "Beta (Remaster)", "A2", 186000, [ANA]),
    item("2024-01-02T00:10:00Z", "t1", "Alpha", "A1", 200500, [ANA, BO]),
]
POLL_3 = [item("2023-12-01T00:00:00Z", "t2", "Beta", "A1", 185000, [ANA])]


def polls(spark, *polls_items, listener="L1"):
    rows = [
        (i + 1, listener, ts(f"2024-01-0{i + 2}T12:00:00Z"), items)
        for i, items in enumerate(polls_items)
    ]
    return spark.createDataFrame(rows, schemas.PLAY_POLLS)


def poll_rows(spark, rows):
    """rows: (poll_id, listener_id, polled_at text, items)."""
    return spark.createDataFrame(
        [(p, listener, ts(at), items) for p, listener, at, items in rows], schemas.PLAY_POLLS
    )


LEGACY_ROWS = [
    (1, "t1", "Alpha", "Ana, Bo", "A1", 200, "2024-01-01T23:59:59.999Z"),
    (2, "t1", "Alpha", "Ana, Bo", "A1", 200, "2024-01-02T00:00:00Z"),
    (3, "t2", "Beta", "Ana", "A1", 185, "2024-01-02T00:30:00Z"),
    (4, "t3", "Beta", "Ana", "A2", 100, "2024-01-02T09:00:00Z"),
    (5, "t4", "Gamma", "Cy, The Band", None, 61, "2024-01-02T10:15:00+01:00"),
    (6, "t1", "Alpha (Live)", "Ana, Bo", "A3", 210, "2024-01-03T09:00:00Z"),
    (7, "t5", "Delta", "", "A4", None, "2024-01-04T12:00:00Z"),
    (8, "t6", "Eps", None, "A4", 30, None),
    (9, "t7", "Zeta", "Bo,\tDi,Bo", "A4", 90, "2024-01-03T23:00:00Z"),
]


def legacy(spark, rows=LEGACY_ROWS):
    return spark.createDataFrame(
        [r[:6] + (None if r[6] is None else ts(r[6]),) for r in rows], schemas.RECENTLY_PLAYED_TRACKS
    )


# Landed artist-info bodies, one per case, with the status each must get.
TAG_CASES = [
    ("Six", '{"artist":{"tags":{"tag":[{"name":"Rock"},{"name":"rock"},{"name":"Indie"},'
     '{"name":"POP"},{"name":" Jazz"},{"name":"Folk"}]}}}', "ok", ["rock", "rock", "indie", "pop", " jazz"]),
    ("One", '{"artist":{"tags":{"tag":{"name":"Rock"}}}}', "ok", ["rock"]),
    ("EmptyList", '{"artist":{"tags":{"tag":[]}}}', "no_tags", []),
    ("NoTagKey", '{"artist":{"tags":{}}}', "no_tags", []),
    ("NullTag", '{"artist":{"tags":{"tag":null}}}', "no_tags", []),
    ("NoTags", '{"artist":{"name":"x"}}', "not_found", []),
    ("ApiError", '{"error":6,"message":"x"}', "not_found", []),
    ("TagsString", '{"artist":{"tags":""}}', "error", []),
    ("TagsNull", '{"artist":{"tags":null}}', "error", []),
    ("TagEmptyObject", '{"artist":{"tags":{"tag":{}}}}', "error", []),
    ("NamelessTag", '{"artist":{"tags":{"tag":[{"name":"Soul"},{"url":"u"}]}}}', "error", []),
    ("Html", "<html>", "error", []),
    ("NullBody", None, "error", []),
]


def tag_responses(spark, cases=TAG_CASES):
    fetched = ts("2024-02-01T00:00:00Z")
    return spark.createDataFrame(
        [(name, body, fetched) for name, body, _, _ in cases], schemas.TAG_RESPONSES
    )


def star_with_artists(spark, wh, names):
    """Store one artist per name (id = 'id-' + name) with no genres yet."""
    wh.replace("dim_artists", spark.createDataFrame([(f"id-{n}", n) for n in names], schemas.DIM_ARTISTS))
