"""Comparison helpers for tests."""

import datetime
import math

import duckdb

TABLES = (
    "play_polls",
    "recently_played_tracks",
    "tag_responses",
    "dim_artists",
    "dim_tracks",
    "bridge_track_artists",
    "dim_genres",
    "bridge_artist_genres",
    "fact_recently_played",
)


def duckdb_rows(sql: str, table_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def spark_rows(df) -> list[tuple]:
    """Collect with timestamps as naive UTC, independent of the session zone."""
    import pyspark.sql.functions as F
    from pyspark.sql.types import TimestampType

    cols = [
        F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name)
        if isinstance(f.dataType, TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = df.select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    ts_fields = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    out = []
    for r in rows:
        values = []
        for name, v in zip(df.columns, r):
            if name in ts_fields and v is not None:
                v = datetime.datetime.fromisoformat(v)
            values.append(v)
        out.append(tuple(values))
    return out


def normalized(rows, ordered=False):
    keyed = [tuple(_norm(v) for v in r) for r in rows]
    return keyed if ordered else sorted(keyed)


def assert_same_rows(actual, expected, ordered=False):
    a, e = normalized(actual, ordered), normalized(expected, ordered)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def close(a: float, b: float, rel: float) -> bool:
    return math.isclose(a, b, rel_tol=rel)
