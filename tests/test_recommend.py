"""Recommendations on made-up listeners with clear tastes."""

import random

import numpy as np
import pytest

from backbeat.operators import recommend


@pytest.mark.parametrize("block", [7, 1000])
def test_search_finds_what_scoring_everything_finds(spark, monkeypatch, block):
    monkeypatch.setattr(recommend, "BLOCK_TRACKS", block)
    chance = np.random.default_rng(3)
    people, tracks = chance.standard_normal((30, 4)), chance.standard_normal((60, 4)) * chance.exponential(1, (60, 1))
    people, tracks = people.astype("float32").astype(float), tracks.astype("float32").astype(float)
    heard = {(u, t) for u in range(30) for t in range(60) if chance.random() < 0.3} | {(0, t) for t in range(57)}
    frames = [
        spark.createDataFrame([(f"{kind}{n:02}", v.tolist()) for n, v in enumerate(rows)], f"{column} string, factors array<float>")
        for kind, column, rows in (("u", "listener_id", people), ("t", "track_id", tracks))
    ]
    known = spark.createDataFrame([(f"u{u:02}", f"t{t:02}") for u, t in heard], "listener_id string, track_id string")
    found = recommend.best_unheard(*frames, known, 5).collect()
    expected = []
    for u in range(30):
        scores = sorted((-(people[u] @ tracks[t]), t) for t in range(60) if (u, t) not in heard)
        expected += [(f"u{u:02}", n + 1, f"t{t:02}") for n, (_, t) in enumerate(scores[:5])]
    assert sorted((r.listener_id, r.rank, r.track_id) for r in found) == expected


def test_tastes_beat_the_most_played_tracks(spark):
    chance = random.Random(2)
    plays = []
    for listener in range(60):
        taste = listener % 6  # each group plays its own forty tracks, and now and then a hit
        for n in range(40):
            track = f"hit{chance.randint(0, 9)}" if chance.random() < 0.1 else f"g{taste}-{chance.randint(0, 39)}"
            plays.append((f"L{listener}", n, track))
    plays += [(None, 1, "hit0"), ("L1", 99, None)]
    table = spark.createDataFrame(plays, "listener_id string, played_at int, track_id string")
    hits = recommend.held_out_hits(table)
    assert hits["model"] > 1.5 * hits["most played"]
