"""Plain-Python versions of the rules, used as brute-force references on
small inputs. They read Parquet with pyarrow and never touch Spark."""

from __future__ import annotations

import datetime
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_instant(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return datetime.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(datetime.timezone.utc)
    except ValueError:
        return None


def items(folder: str):
    for poll in rows(folder, "play_polls"):
        for pos, it in enumerate(poll["items"] or []):
            yield poll, pos, it


def polled_plays(folder: str) -> dict:
    """(listener, instant) -> (first polled_at, smallest track id)."""
    out: dict = {}
    for poll, _, it in items(folder):
        at = parse_instant(it["played_at"])
        if at is None:
            continue
        key = (poll["listener_id"], at)
        track = (it["track"] or {}).get("id")
        first, best = out.get(key, (None, None))
        first = poll["polled_at"] if first is None else min(first, poll["polled_at"])
        if track is not None:
            best = track if best is None else min(best, track)
        out[key] = (first, best)
    return out


def sessions(plays: dict, gap=datetime.timedelta(minutes=30)) -> set:
    by_listener = defaultdict(list)
    for listener, at in plays:
        by_listener[listener].append(at)
    out = set()
    for listener, times in by_listener.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap:
                out.add((listener, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        out.add((listener, start, last, n))
    return out


def tag_status(body):
    """(status, genres) of one response body, following the classification rules."""
    if body is None:
        return "error", []
    try:
        doc = json.loads(body)
    except ValueError:
        return "error", []
    if not isinstance(doc, dict):
        return "error", []
    artist = doc.get("artist")
    if not isinstance(artist, dict) or "tags" not in artist:
        return "not_found", []
    tags = artist["tags"]
    if not isinstance(tags, dict):
        return "error", []
    tag = tags.get("tag")
    if tag is None:
        return "no_tags", []
    tag = tag if isinstance(tag, list) else [tag]
    if not tag:
        return "no_tags", []
    first = tag[:5]
    if any(not isinstance(t, dict) or not isinstance(t.get("name"), str) for t in first):
        return "error", []
    return "ok", [t["name"].lower() for t in first]


def common_listeners(folder: str) -> Counter:
    links = defaultdict(set)
    for r in rows(folder, "bridge_track_artists"):
        links[r["track_id"]].add(r["artist_id"])
    audience = defaultdict(set)
    for r in rows(folder, "fact_recently_played"):
        if r["listener_id"] is not None and r["track_id"] is not None:
            for a in links.get(r["track_id"], ()):
                audience[a].add(r["listener_id"])
    by_listener = defaultdict(set)
    for a, ls in audience.items():
        for listener in ls:
            by_listener[listener].add(a)
    pairs: Counter = Counter()
    for artists in by_listener.values():
        for a in artists:
            for b in artists:
                if a != b:
                    pairs[(a, b)] += 1
    return pairs


def genre_propagation(folder: str, rounds: int = 10) -> dict:
    nodes = {r["artist_id"] for r in rows(folder, "dim_artists")}
    names = {r["genre_id"]: r["genre_name"] for r in rows(folder, "dim_genres")}
    by_track = defaultdict(set)
    for r in rows(folder, "bridge_track_artists"):
        if r["artist_id"] in nodes:
            by_track[r["track_id"]].add(r["artist_id"])
    neighbours = defaultdict(set)
    for artists in by_track.values():
        for a in artists:
            neighbours[a] |= artists - {a}
    labels = defaultdict(set)
    for r in rows(folder, "bridge_artist_genres"):
        if r["artist_id"] in nodes and r["genre_id"] in names:
            labels[r["artist_id"]].add(names[r["genre_id"]])
    result = {}
    for rnd in range(1, rounds + 1):
        new = {}
        for a in nodes:
            if labels.get(a):
                continue
            votes = Counter(g for n in neighbours[a] for g in labels.get(n, ()))
            if votes:
                best = min(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0]
                new[a] = best
        if not new:
            break
        for a, g in new.items():
            labels[a] = {g}
            result[a] = (g, rnd)
    return result
