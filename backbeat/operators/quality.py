"""Data-quality checks standing in for the constraints Parquet does not have:
NOT NULL, PRIMARY KEY / UNIQUE, column types (VARCHAR(50), INTEGER,
TIMESTAMP WITH TIME ZONE) and foreign keys.

Each check is one aggregate per frame, so it scans its input once and sends
only counts through the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backbeat.functions.time import is_iso_instant
from backbeat.operators.normalize import flatten_items

# Longest id a VARCHAR(50) key column holds, in characters.
MAX_ID_LENGTH = 50
INT_MIN = -2147483648
INT_MAX = 2147483647

# Foreign keys of the star: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("bridge_track_artists", "track_id", "dim_tracks", "track_id"),
    ("bridge_track_artists", "artist_id", "dim_artists", "artist_id"),
    ("bridge_artist_genres", "artist_id", "dim_artists", "artist_id"),
    ("bridge_artist_genres", "genre_id", "dim_genres", "genre_id"),
    ("fact_recently_played", "track_id", "dim_tracks", "track_id"),
)

# Required (NOT NULL) columns and primary keys of the star tables.
REQUIRED = {
    "dim_artists": ("artist_id", "artist_name"),
    "dim_tracks": ("track_id", "track_name"),
    "bridge_track_artists": ("track_id", "artist_id"),
    "dim_genres": ("genre_id", "genre_name"),
    "bridge_artist_genres": ("artist_id", "genre_id"),
    "fact_recently_played": ("play_id", "played_at"),
}
# Unique keys per table; dim_genres has two (the id and the name), and its
# repeated keys are the repeats of both added together.
UNIQUE_KEYS = {
    "dim_artists": (("artist_id",),),
    "dim_tracks": (("track_id",),),
    "bridge_track_artists": (("track_id", "artist_id"),),
    "dim_genres": (("genre_id",), ("genre_name",)),
    "bridge_artist_genres": (("artist_id", "genre_id"),),
    "fact_recently_played": (("play_id",),),
}


def _long_text(c: Column) -> Column:
    return F.char_length(c) > MAX_ID_LENGTH


def _outside_int(c: Column) -> Column:
    return (c < INT_MIN) | (c > INT_MAX)


def _batch_rows(polls: DataFrame) -> DataFrame:
    """The rows of all four frames of the normalised batch from one scan, each with its
    ``frame`` and nulls in the columns that the frame does not have. Rows repeat."""
    items = flatten_items(polls)
    artists = F.coalesce(F.col("artists"), F.array())

    def row(frame: str, **values: Column) -> Column:
        columns = [
            values.get(name, F.lit(None)).cast(kind).alias(name)
            for name, kind in (
                ("track_id", "string"),
                ("track_name", "string"),
                ("album_name", "string"),
                ("duration_ms", "long"),
                ("artist_id", "string"),
                ("artist_name", "string"),
                ("played_at", "string"),
            )
        ]
        return F.struct(F.lit(frame).alias("frame"), *columns)

    track_id = F.col("track_id")
    values = {name: F.col(name) for name in ("track_name", "album_name", "duration_ms")}
    rows = F.concat(
        F.array(row("tracks", track_id=track_id, **values), row("plays", played_at=F.col("played_at_text"))),
        F.transform(artists, lambda a: row("artists", artist_id=a["id"], artist_name=a["name"])),
        F.transform(artists, lambda a: row("links", track_id=track_id, artist_id=a["id"])),
    )
    return items.select(F.inline(rows))


def _violations(polls: DataFrame, rules: list[tuple[tuple[str, ...], Column]], names: list[str]) -> DataFrame:
    """One row per broken rule: its labels, named ``names`` and led by the frame, and how
    many of the frame's rows break it. Plays count each time, other rows once.

    Only rows that break a rule reach the shuffle.
    """
    rules = [(labels, (F.col("frame") == labels[0]) & condition) for labels, condition in rules]
    rows = _batch_rows(polls).where(reduce(Column.__or__, [condition for _, condition in rules]))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    broken = F.array(
        *[F.when(c, F.struct(*[F.lit(v).alias(n) for v, n in zip(labels, names)])) for labels, c in rules]
    )
    found = rows.select(F.explode(F.array_compact(broken)).alias("rule"), "frame", "n")
    times = F.when(F.col("frame") == "plays", F.col("n")).otherwise(1)
    return found.groupBy("rule").agg(F.sum(times).alias("violations")).select("rule.*", "violations")


def check_not_null(polls: DataFrame) -> DataFrame:
    """Required columns of the normalised batch holding nulls: (frame, column_name, violations)."""
    required = {
        "tracks": ("track_id", "track_name"),
        "artists": ("artist_id", "artist_name"),
        "links": ("track_id", "artist_id"),
        "plays": ("played_at",),
    }
    rules = [((frame, c), F.col(c).isNull()) for frame, columns in required.items() for c in columns]
    return _violations(polls, rules, ["frame", "column_name"])


def check_unique(polls: DataFrame) -> DataFrame:
    """Ids carrying more than one attribute set: (frame, key_value, copies)."""
    rows = _batch_rows(polls).where(F.col("frame").isin("tracks", "artists"))
    key = F.when(F.col("frame") == "tracks", F.col("track_id")).otherwise(F.col("artist_id"))
    counts = rows.distinct().groupBy("frame", key.alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("key_value").isNotNull() & (F.col("copies") > 1))


def check_domains(polls: DataFrame) -> DataFrame:
    """Values the star's column types cannot hold: (frame, column_name, rule, violations)."""
    long_ids = (("tracks", "track_id"), ("artists", "artist_id"), ("links", "track_id"), ("links", "artist_id"))
    rules = [((frame, c, "long_id"), F.coalesce(_long_text(F.col(c)), F.lit(False))) for frame, c in long_ids]
    overflow = F.coalesce(_outside_int(F.col("duration_ms")), F.lit(False))
    bad_time = F.col("played_at").isNotNull() & ~is_iso_instant(F.col("played_at"))
    rules += [
        (("tracks", "duration_ms", "int_overflow"), overflow),
        (("plays", "played_at", "bad_timestamp"), bad_time),
    ]
    return _violations(polls, rules, ["frame", "column_name", "rule"])


# Item-level reasons that make an ingest batch invalid.
ITEM_REASONS = (
    "bad_played_at",
    "null_track_id",
    "long_track_id",
    "null_track_name",
    "duration_overflow",
    "null_artist_id",
    "null_artist_name",
    "long_artist_id",
)


def item_reasons(items: DataFrame) -> Column:
    """array<string> of the reasons an item (from flatten_items) is bad; [] when good."""
    artists = F.coalesce(F.col("artists"), F.array())

    def any_artist(pred):
        return F.exists(artists, pred)

    checks = [
        ("bad_played_at", ~F.coalesce(is_iso_instant(F.col("played_at_text")), F.lit(False))),
        ("null_track_id", F.col("track_id").isNull()),
        ("long_track_id", F.coalesce(_long_text(F.col("track_id")), F.lit(False))),
        ("null_track_name", F.col("track_name").isNull()),
        ("duration_overflow", F.coalesce(_outside_int(F.col("duration_ms")), F.lit(False))),
        ("null_artist_id", any_artist(lambda a: a.isNull() | a["id"].isNull())),
        ("null_artist_name", any_artist(lambda a: a.isNull() | a["name"].isNull())),
        ("long_artist_id", any_artist(lambda a: F.coalesce(_long_text(a["id"]), F.lit(False)))),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )


def reject_invalid_batch(polls: DataFrame) -> DataFrame:
    """Every (poll_id, pos, reason) that makes the batch invalid, once."""
    items = flatten_items(polls)
    return items.select(
        "poll_id", "pos", F.explode(item_reasons(items)).alias("reason")
    ).distinct()


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts, one row per foreign key (always five rows)."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pcol).alias(col))
        orphans = tables[child].where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
                F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"), "orphans"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def audit_star_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """One quality row per star table: row_count, null_required, repeated_keys, orphans."""
    fk = check_foreign_keys(tables).groupBy("child_table").agg(
        F.sum("orphans").cast("long").alias("orphans")
    )
    parts = []
    for name, required in REQUIRED.items():
        df = tables[name]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        sizes = df.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(any_null).alias("null_required")
        )
        for key in UNIQUE_KEYS[name]:
            key_not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            repeated = (
                df.where(key_not_null)
                .groupBy(*key)
                .agg(F.count(F.lit(1)).alias("n"))
                .agg(F.count_if(F.col("n") > 1).alias("repeated_keys"))
            )
            parts.append(
                repeated.select(
                    F.lit(name).alias("table_name"),
                    F.lit(0).cast("long").alias("row_count"),
                    F.lit(0).cast("long").alias("null_required"),
                    "repeated_keys",
                )
            )
        parts.append(
            sizes.select(
                F.lit(name).alias("table_name"),
                "row_count",
                "null_required",
                F.lit(0).cast("long").alias("repeated_keys"),
            )
        )
    summary = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("row_count").cast("long").alias("row_count"),
        F.sum("null_required").cast("long").alias("null_required"),
        F.sum("repeated_keys").cast("long").alias("repeated_keys"),
    )
    return summary.join(fk.withColumnRenamed("child_table", "table_name"), "table_name", "left").select(
        "table_name",
        "row_count",
        "null_required",
        "repeated_keys",
        F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans"),
    )

