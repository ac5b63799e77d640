"""Properties over generated polls and flat rows (all values made up)."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from backbeat import schemas
from backbeat.plans import load, reports
from backbeat.sources.fs import new_scratch_dir
from backbeat.sources.warehouse import Warehouse

BASE = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)

artist = st.tuples(st.sampled_from(["a1", "a2", "a3", None]), st.sampled_from(["Ana", "Bo", " Cy", None]))
play_item = st.builds(
    lambda minute, frac, zone, track, name, artists: {
        "played_at": None
        if minute is None
        else (BASE + datetime.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S") + frac + zone,
        "track": {
            "id": track,
            "name": name,
            "album": {"name": "Al"},
            "duration_ms": 180000,
            "artists": [{"id": i, "name": n} for i, n in artists],
        },
    },
    st.one_of(st.none(), st.integers(0, 5000)),
    st.sampled_from(["", ".5", ".250"]),
    st.sampled_from(["Z", "+00:00"]),
    st.sampled_from(["t1", "t2", "t3", None]),
    st.sampled_from(["One", "Two", None]),
    st.lists(artist, max_size=3),
)
poll = st.tuples(st.sampled_from(["L1", "L2"]), st.lists(play_item, max_size=6))
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _polls(spark, generated):
    rows = [(i, listener, BASE, items) for i, (listener, items) in enumerate(generated)]
    return spark.createDataFrame(rows, schemas.PLAY_POLLS)


@SETTINGS
@given(st.lists(poll, min_size=1, max_size=4))
def test_loading_twice_equals_loading_once_and_ignores_partitioning(spark, generated):
    polls = _polls(spark, generated)
    results = []
    for layout in (polls.coalesce(1), polls.repartition(3)):
        wh = Warehouse(spark, new_scratch_dir(spark, "prop"))
        wh.create_missing()
        wh.create_missing(["quarantine"])
        first = sorted(map(tuple, load.load_star_quarantine(wh, layout).plays.collect()))
        assert load.load_star_quarantine(wh, layout).plays.count() == 0
        fact = wh.read("fact_recently_played")
        assert fact.count() == len(first)
        tracks = {r.track_id for r in wh.read("dim_tracks").collect()}
        assert all(r.track_id in tracks for r in fact.collect())
        results.append(first)
    assert results[0] == results[1]


flat_row = st.tuples(
    st.one_of(st.none(), st.integers(0, 100_000)),
    st.one_of(st.none(), st.integers(0, 3600)),
)


@SETTINGS
@given(st.lists(flat_row, min_size=1, max_size=30))
def test_hourly_counts_add_up(spark, generated):
    rows = [
        (i, "t", "n", "Ana", "al", d, None if m is None else BASE + datetime.timedelta(minutes=m))
        for i, (m, d) in enumerate(generated)
    ]
    flat = spark.createDataFrame(rows, schemas.RECENTLY_PLAYED_TRACKS)
    hourly = reports.hourly_playback_totals(flat).collect()
    assert sum(r.play_count for r in hourly) == len(rows)
    daily = reports.daily_listening_totals(flat).collect()
    total = sum(d for _, d in generated if d is not None)
    assert abs(sum(r.total_mins or 0 for r in daily) - total / 60) <= 0.005 * len(daily) + 1e-9
