"""Listening reports.

The first four read the legacy flat table (or any frame of that shape, such
as ``star_to_flat``); the others read the star tables. Star reports count
plays per track (or per track and period) first and only then join the
bridges, so the fact table is reduced to one row per track before any join
and a hot track never skews a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backbeat.functions.text import UNICODE_WHITESPACE, strip_unicode
from backbeat.functions.time import utc_date, utc_hour, utc_month, wall_clock
from backbeat.operators.legacy import split_artists_report
from backbeat.operators.quality import audit_star_quality, check_foreign_keys
from backbeat.schemas import STAR_TABLES
from backbeat.sources.tables import scan_legacy_table, scan_table

# Rows in a top-k report.
TOP_K = 5


def _minutes(seconds_sum: Column, divisor: int) -> Column:
    """sum / divisor rounded half away from zero to two places, as a double.

    Computed in decimal arithmetic so the rounding is exact.
    """
    return F.round(seconds_sum.cast("decimal(38,0)") / F.lit(divisor), 2).cast("double")


# --- Flat-table reports ----------------------------------------------------


def daily_listening_totals(flat: DataFrame, tz: str = "UTC") -> DataFrame:
    """Minutes per day in ``tz``, newest first; rows with no played_at form a null day."""
    daily = flat.groupBy(utc_date(wall_clock(F.col("played_at"), tz)).alias("listen_date")).agg(
        _minutes(F.sum("duration_s"), 60).alias("total_mins")
    )
    return daily.orderBy(F.col("listen_date").desc_nulls_first())


def hourly_playback_totals(flat: DataFrame, tz: str = "UTC") -> DataFrame:
    """Plays per hour of day in ``tz`` over all dates; a null hour counts rows without time."""
    hourly = flat.groupBy(utc_hour(wall_clock(F.col("played_at"), tz)).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("play_count")
    )
    return hourly.orderBy(F.col("hour_of_day").asc_nulls_last())


def local_listening_hours(flat: DataFrame, tz: str) -> DataFrame:
    """Plays and minutes per day and hour on the clocks of ``tz``.

    The hour that clocks go through twice in autumn is one row. Rows without a time are
    left out; minutes are null where no play has a duration.
    """
    local = wall_clock(F.col("played_at"), tz)
    hours = flat.where(F.col("played_at").isNotNull()).groupBy(
        utc_date(local).alias("listen_date"), utc_hour(local).alias("hour_of_day")
    )
    return hours.agg(
        F.count(F.lit(1)).alias("play_count"), _minutes(F.sum("duration_s"), 60).alias("total_mins")
    )


def top_artists(flat: DataFrame, k: int = TOP_K) -> DataFrame:
    """Most played names from comma-joined credits, ties by name."""
    names = split_artists_report(flat)
    counts = names.groupBy("artist_name").agg(F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.desc("plays"), F.asc("artist_name")).limit(k)


def top_tracks(flat: DataFrame, k: int = TOP_K) -> DataFrame:
    """Most played (track_id, track_name, artist) groups, without the id."""
    counts = flat.groupBy("track_id", "track_name", "artist").agg(
        F.count(F.lit(1)).alias("play_count")
    )
    ordered = counts.orderBy(
        F.desc("play_count"),
        F.asc_nulls_first("track_id"),
        F.asc_nulls_first("track_name"),
        F.asc_nulls_first("artist"),
    ).limit(k)
    return ordered.select("track_name", "artist", "play_count")


# --- Star reports ------------------------------------------------------------


def track_genres(bridge_track_artists: DataFrame, bridge_artist_genres: DataFrame) -> DataFrame:
    """Distinct (track_id, genre_id) reachable through any credited artist."""
    return (
        bridge_track_artists.join(bridge_artist_genres, "artist_id")
        .select("track_id", "genre_id")
        .distinct()
    )


def track_artist_names(bridge_track_artists: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Distinct (track_id, artist_name) credited through the bridge."""
    return (
        bridge_track_artists.join(dim_artists, "artist_id")
        .select("track_id", "artist_name")
        .distinct()
    )


def plays_per_track(fact: DataFrame, *periods: Column) -> DataFrame:
    """Fact rows per track (and optional period columns), repeats counted."""
    return (
        fact.where(F.col("track_id").isNotNull())
        .groupBy("track_id", *periods)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_genres(
    fact: DataFrame,
    bridge_track_artists: DataFrame,
    bridge_artist_genres: DataFrame,
    dim_genres: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Most played genres; a play counts once per genre it reaches."""
    reached = plays_per_track(fact).join(
        track_genres(bridge_track_artists, bridge_artist_genres), "track_id"
    )
    per_genre = reached.groupBy("genre_id").agg(F.sum("n").alias("plays"))
    named = per_genre.join(dim_genres, "genre_id")
    return (
        named.select("genre_name", F.col("plays").cast("long").alias("plays"))
        .orderBy(F.desc("plays"), F.asc("genre_name"))
        .limit(k)
    )


def top_artists_star(
    fact: DataFrame, bridge_track_artists: DataFrame, dim_artists: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Most played artist names through the bridge; each name once per play."""
    reached = plays_per_track(fact).join(
        track_artist_names(bridge_track_artists, dim_artists), "track_id"
    )
    per_name = reached.groupBy("artist_name").agg(F.sum("n").cast("long").alias("plays"))
    return per_name.orderBy(F.desc("plays"), F.asc("artist_name")).limit(k)


def monthly_genre_plays(
    fact: DataFrame,
    bridge_track_artists: DataFrame,
    bridge_artist_genres: DataFrame,
    dim_genres: DataFrame,
) -> DataFrame:
    """Plays per genre per UTC month; a play counts once per genre it reaches."""
    per_track = plays_per_track(fact, utc_month(F.col("played_at")).alias("month"))
    reached = per_track.join(track_genres(bridge_track_artists, bridge_artist_genres), "track_id")
    per_genre = reached.groupBy("month", "genre_id").agg(F.sum("n").cast("long").alias("plays"))
    return per_genre.join(dim_genres, "genre_id").select(
        "month", "genre_name", "plays"
    )


def star_to_flat(
    fact: DataFrame, dim_tracks: DataFrame, bridge_track_artists: DataFrame, dim_artists: DataFrame
) -> DataFrame:
    """The star in the legacy flat shape, one row per fact row.

    artist lists the track's distinct credited names in code-point order.
    """
    artist_strings = (
        track_artist_names(bridge_track_artists, dim_artists)
        .groupBy("track_id")
        .agg(F.array_join(F.array_sort(F.collect_list("artist_name")), ", ").alias("artist"))
    )
    tracks = dim_tracks.select(
        "track_id",
        "track_name",
        F.col("album_name").alias("album"),
        F.floor(F.col("duration_ms") / 1000).cast("int").alias("duration_s"),
    )
    # tracks meet their artists first, so the plays are joined once
    return fact.join(tracks.join(artist_strings, "track_id", "full"), "track_id", "left").select(
        F.col("play_id").alias("id"),
        "track_id",
        "track_name",
        "artist",
        "album",
        "duration_s",
        "played_at",
        "listener_id",
    )


def star_join(
    fact: DataFrame,
    bridge_track_artists: DataFrame,
    dim_artists: DataFrame,
    bridge_artist_genres: DataFrame,
    dim_genres: DataFrame,
) -> DataFrame:
    """Every play through its track's artists to their genres (inner joins).

    The track -> (artist, genre) table is built first from the dimensions, so
    the fact table is joined once.
    """
    per_track = (
        bridge_track_artists.join(dim_artists, "artist_id")
        .join(bridge_artist_genres, "artist_id")
        .join(dim_genres, "genre_id")
        .select("track_id", "artist_id", "artist_name", "genre_id", "genre_name")
    )
    return fact.join(per_track, "track_id").select(
        "play_id",
        "played_at",
        "listener_id",
        "track_id",
        "artist_id",
        "artist_name",
        "genre_id",
        "genre_name",
    )


def daily_totals_star(fact: DataFrame, dim_tracks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Minutes per day in ``tz`` over the star; missing tracks or durations add nothing."""
    day = utc_date(wall_clock(F.col("played_at"), tz)).alias("listen_date")
    per_day = fact.groupBy(day, "track_id").agg(F.count(F.lit(1)).alias("n"))
    seconds = dim_tracks.select(
        "track_id", F.floor(F.col("duration_ms") / 1000).cast("long").alias("duration_s")
    )
    joined = per_day.join(seconds, "track_id", "left")
    daily = joined.groupBy("listen_date").agg(
        _minutes(F.sum(F.col("n") * F.col("duration_s")), 60).alias("total_mins")
    )
    return daily.orderBy(F.col("listen_date").desc_nulls_first())


def hourly_totals_star(fact: DataFrame, tz: str = "UTC") -> DataFrame:
    """Fact rows per hour of day in ``tz``, repeats counted."""
    hourly = fact.groupBy(utc_hour(wall_clock(F.col("played_at"), tz)).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("play_count")
    )
    return hourly.orderBy(F.col("hour_of_day").asc_nulls_last())



def genre_coverage(
    fact: DataFrame, bridge_track_artists: DataFrame, bridge_artist_genres: DataFrame
) -> DataFrame:
    """Per UTC month: plays, plays whose track reaches a genre, and their share.

    Follows enrichment progress: a play counts as covered when any artist
    credited on its track has a genre link. Plays are counted per (month,
    track) before the join, so a hot track is one row.
    """
    per_track = fact.groupBy(utc_month(F.col("played_at")).alias("month"), "track_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    covered = (
        bridge_track_artists.join(bridge_artist_genres.select("artist_id").distinct(), "artist_id", "left_semi")
        .select("track_id")
        .distinct()
        .withColumn("covered", F.lit(True))
    )
    joined = per_track.join(covered, "track_id", "left")
    monthly = joined.groupBy("month").agg(
        F.sum("n").cast("long").alias("plays"),
        F.sum(F.when(F.col("covered"), F.col("n")).otherwise(0)).cast("long").alias("plays_with_genre"),
    )
    return monthly.withColumn(
        "coverage", F.round(F.col("plays_with_genre") / F.col("plays"), 4)
    ).orderBy("month")

# --- Plays keyed by listener and time -----------------------------------------


def keyed_plays(fact: DataFrame, require_track: bool = False) -> DataFrame:
    """Stored plays with a listener, one per (listener_id, played_at).

    track_id is the smallest non-null track id among the key's rows. With
    ``require_track`` rows without a track id are dropped first.
    """
    rows = fact.where(F.col("listener_id").isNotNull())
    if require_track:
        rows = rows.where(F.col("track_id").isNotNull())
    return rows.groupBy("listener_id", "played_at").agg(F.min("track_id").alias("track_id"))


def listener_daily_minutes(fact: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Plays and minutes per listener per UTC day, each play key once."""
    plays = keyed_plays(fact)
    per_track = plays.groupBy(
        "listener_id", utc_date(F.col("played_at")).alias("listen_date"), "track_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    durations = dim_tracks.select("track_id", F.col("duration_ms").cast("long").alias("ms"))
    joined = per_track.join(durations, "track_id", "left")
    return joined.groupBy("listener_id", "listen_date").agg(
        F.sum("n").cast("long").alias("plays"),
        _minutes(F.sum(F.col("n") * F.col("ms")), 60000).alias("minutes"),
    )


def most_recent_plays(fact: DataFrame, n: int = 50) -> DataFrame:
    """Each listener's n latest plays, rank 1 = latest.

    The rank filter becomes a per-partition group limit before the shuffle,
    so a heavy listener ships at most n rows per map task.
    """
    plays = keyed_plays(fact)
    latest = Window.partitionBy("listener_id").orderBy(F.desc("played_at"))
    ranked = plays.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= n)
    return ranked.select("listener_id", F.col("rank").cast("int"), "played_at", "track_id")


def top_tracks_per_listener(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each listener's k most played tracks, ties by track id."""
    plays = keyed_plays(fact, require_track=True)
    counts = plays.groupBy("listener_id", "track_id").agg(F.count(F.lit(1)).alias("plays"))
    best = Window.partitionBy("listener_id").orderBy(F.desc("plays"), F.asc("track_id"))
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("listener_id", F.col("rank").cast("int"), "track_id", "plays")


def repeated_plays_audit(fact: DataFrame) -> DataFrame:
    """Play keys (null listener equal to null) stored more than once."""
    per_key = fact.groupBy("listener_id", "played_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("play_id").alias("first_play_id"),
        F.count_distinct("track_id").alias("track_ids"),
    )
    return per_key.where(F.col("copies") > 1)


def dedupe_fact(fact: DataFrame) -> DataFrame:
    """The fact table keeping, per play key, the row with the smallest play_id."""
    first = fact.groupBy("listener_id", "played_at").agg(
        F.min(F.struct("play_id", "track_id")).alias("v")
    )
    return first.select("v.play_id", "played_at", "v.track_id", "listener_id")


# --- Runners over a folder of tables ------------------------------------------


def _star(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, root, n) for n in names]


def run_daily_listening_totals(spark: SparkSession, root: str) -> DataFrame:
    return daily_listening_totals(scan_legacy_table(spark, root))


def run_hourly_playback_totals(spark: SparkSession, root: str) -> DataFrame:
    return hourly_playback_totals(scan_legacy_table(spark, root))


def run_local_listening_hours(spark: SparkSession, root: str, tz: str = "America/New_York") -> DataFrame:
    return local_listening_hours(scan_legacy_table(spark, root), tz)


def run_top_artists(spark: SparkSession, root: str) -> DataFrame:
    return top_artists(scan_legacy_table(spark, root))


def run_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return top_tracks(scan_legacy_table(spark, root))


def run_top_genres(spark: SparkSession, root: str) -> DataFrame:
    return top_genres(
        *_star(spark, root, "fact_recently_played", "bridge_track_artists", "bridge_artist_genres", "dim_genres")
    )


def run_top_artists_star(spark: SparkSession, root: str) -> DataFrame:
    return top_artists_star(*_star(spark, root, "fact_recently_played", "bridge_track_artists", "dim_artists"))


def run_monthly_genre_plays(spark: SparkSession, root: str) -> DataFrame:
    return monthly_genre_plays(
        *_star(spark, root, "fact_recently_played", "bridge_track_artists", "bridge_artist_genres", "dim_genres")
    )


def run_star_to_flat(spark: SparkSession, root: str) -> DataFrame:
    return star_to_flat(
        *_star(spark, root, "fact_recently_played", "dim_tracks", "bridge_track_artists", "dim_artists")
    )


def run_star_join(spark: SparkSession, root: str) -> DataFrame:
    return star_join(
        *_star(
            spark,
            root,
            "fact_recently_played",
            "bridge_track_artists",
            "dim_artists",
            "bridge_artist_genres",
            "dim_genres",
        )
    )


def run_daily_totals_star(spark: SparkSession, root: str) -> DataFrame:
    return daily_totals_star(*_star(spark, root, "fact_recently_played", "dim_tracks"))


def run_hourly_totals_star(spark: SparkSession, root: str) -> DataFrame:
    return hourly_totals_star(scan_table(spark, root, "fact_recently_played"))


def run_listener_daily_minutes(spark: SparkSession, root: str) -> DataFrame:
    return listener_daily_minutes(*_star(spark, root, "fact_recently_played", "dim_tracks"))


def run_most_recent_plays(spark: SparkSession, root: str) -> DataFrame:
    return most_recent_plays(scan_table(spark, root, "fact_recently_played"))


def run_top_tracks_per_listener(spark: SparkSession, root: str) -> DataFrame:
    return top_tracks_per_listener(scan_table(spark, root, "fact_recently_played"))


def run_repeated_plays_audit(spark: SparkSession, root: str) -> DataFrame:
    return repeated_plays_audit(scan_table(spark, root, "fact_recently_played"))


def artist_id_conflicts(dim_artists: DataFrame) -> DataFrame:
    """Stripped artist names stored under more than one id, with the ids."""
    named = dim_artists.select(strip_unicode(F.col("artist_name")).alias("artist_name"), "artist_id")
    groups = named.groupBy("artist_name").agg(
        F.count_distinct("artist_id").alias("ids"),
        F.array_sort(F.collect_set("artist_id")).alias("artist_ids"),
    )
    return groups.where(F.col("ids") > 1)


def _star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: scan_table(spark, root, name) for name in STAR_TABLES}


def run_check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_keys(_star_tables(spark, root))


def run_audit_star_quality(spark: SparkSession, root: str) -> DataFrame:
    return audit_star_quality(_star_tables(spark, root))


def run_artist_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return artist_id_conflicts(scan_table(spark, root, "dim_artists"))


# --- Reference SQL (DuckDB dialect) for tests ------------------------------------
# Each constant states in plain SQL what the function of the same name returns,
# over views named like the tables. Minutes are rounded half away from zero with
# integer arithmetic so the reference is exact.

DAILY_LISTENING_TOTALS_SQL = """
SELECT CAST(timezone('UTC', played_at) AS DATE) AS listen_date,
       CAST((SUM(duration_s) * 100 + 30) // 60 AS DOUBLE) / 100 AS total_mins
FROM recently_played_tracks
GROUP BY 1
ORDER BY 1 DESC NULLS FIRST
"""

LOCAL_LISTENING_HOURS_SQL = """
SELECT CAST(timezone('America/New_York', played_at) AS DATE) AS listen_date,
       CAST(EXTRACT(HOUR FROM timezone('America/New_York', played_at)) AS INTEGER) AS hour_of_day,
       COUNT(*) AS play_count,
       CAST((SUM(duration_s) * 100 + 30) // 60 AS DOUBLE) / 100 AS total_mins
FROM recently_played_tracks
WHERE played_at IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_PLAYBACK_TOTALS_SQL = """
SELECT CAST(EXTRACT(HOUR FROM timezone('UTC', played_at)) AS INTEGER) AS hour_of_day,
       COUNT(*) AS play_count
FROM recently_played_tracks
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
"""

TOP_TRACKS_SQL = """
WITH groups AS (
  SELECT track_id, track_name, artist, COUNT(*) AS play_count
  FROM recently_played_tracks
  GROUP BY track_id, track_name, artist
), top AS (
  SELECT * FROM groups
  ORDER BY play_count DESC, track_id NULLS FIRST, track_name NULLS FIRST, artist NULLS FIRST
  LIMIT 5
)
SELECT track_name, artist, play_count FROM top
ORDER BY play_count DESC, track_id NULLS FIRST, track_name NULLS FIRST, artist NULLS FIRST
"""

TOP_GENRES_SQL = """
WITH track_genres AS (
  SELECT DISTINCT b.track_id, g.genre_id
  FROM bridge_track_artists b JOIN bridge_artist_genres g USING (artist_id)
), per_genre AS (
  SELECT tg.genre_id, COUNT(*) AS plays
  FROM fact_recently_played f JOIN track_genres tg USING (track_id)
  GROUP BY tg.genre_id
)
SELECT d.genre_name, CAST(p.plays AS BIGINT) AS plays
FROM per_genre p JOIN dim_genres d USING (genre_id)
ORDER BY plays DESC, genre_name
LIMIT 5
"""

TOP_ARTISTS_STAR_SQL = """
WITH track_names AS (
  SELECT DISTINCT b.track_id, a.artist_name
  FROM bridge_track_artists b JOIN dim_artists a USING (artist_id)
)
SELECT tn.artist_name, CAST(COUNT(*) AS BIGINT) AS plays
FROM fact_recently_played f JOIN track_names tn USING (track_id)
GROUP BY tn.artist_name
ORDER BY plays DESC, artist_name
LIMIT 5
"""

MONTHLY_GENRE_PLAYS_SQL = """
WITH track_genres AS (
  SELECT DISTINCT b.track_id, g.genre_id
  FROM bridge_track_artists b JOIN bridge_artist_genres g USING (artist_id)
)
SELECT CAST(date_trunc('month', timezone('UTC', f.played_at)) AS DATE) AS month,
       d.genre_name, CAST(COUNT(*) AS BIGINT) AS plays
FROM fact_recently_played f
JOIN track_genres tg USING (track_id)
JOIN dim_genres d ON d.genre_id = tg.genre_id
GROUP BY 1, 2
"""

STAR_TO_FLAT_SQL = """
WITH names AS (
  SELECT track_id, string_agg(artist_name, ', ' ORDER BY artist_name) AS artist
  FROM (SELECT DISTINCT b.track_id, a.artist_name
        FROM bridge_track_artists b JOIN dim_artists a USING (artist_id))
  GROUP BY track_id
)
SELECT f.play_id AS id, f.track_id, t.track_name, n.artist, t.album_name AS album,
       CAST(floor(t.duration_ms / 1000.0) AS INTEGER) AS duration_s, f.played_at, f.listener_id
FROM fact_recently_played f
LEFT JOIN dim_tracks t ON t.track_id = f.track_id
LEFT JOIN names n ON n.track_id = f.track_id
"""

STAR_JOIN_SQL = """
SELECT f.play_id, f.played_at, f.listener_id, f.track_id, a.artist_id, a.artist_name,
       g.genre_id, g.genre_name
FROM fact_recently_played f
JOIN bridge_track_artists b ON b.track_id = f.track_id
JOIN dim_artists a ON a.artist_id = b.artist_id
JOIN bridge_artist_genres bg ON bg.artist_id = a.artist_id
JOIN dim_genres g ON g.genre_id = bg.genre_id
"""

DAILY_TOTALS_STAR_SQL = """
SELECT CAST(timezone('UTC', f.played_at) AS DATE) AS listen_date,
       CAST((SUM(CAST(floor(t.duration_ms / 1000.0) AS BIGINT)) * 100 + 30) // 60 AS DOUBLE) / 100
         AS total_mins
FROM fact_recently_played f LEFT JOIN dim_tracks t ON t.track_id = f.track_id
GROUP BY 1
ORDER BY 1 DESC NULLS FIRST
"""

HOURLY_TOTALS_STAR_SQL = """
SELECT CAST(EXTRACT(HOUR FROM timezone('UTC', played_at)) AS INTEGER) AS hour_of_day,
       COUNT(*) AS play_count
FROM fact_recently_played
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
"""

_KEYED_PLAYS_CTE = """
WITH plays AS (
  SELECT listener_id, played_at, MIN(track_id) AS track_id
  FROM fact_recently_played
  WHERE listener_id IS NOT NULL
  GROUP BY listener_id, played_at
)
"""

LISTENER_DAILY_MINUTES_SQL = _KEYED_PLAYS_CTE + """
SELECT p.listener_id, CAST(timezone('UTC', p.played_at) AS DATE) AS listen_date,
       COUNT(*) AS plays,
       CAST((SUM(CAST(t.duration_ms AS BIGINT)) * 100 + 30000) // 60000 AS DOUBLE) / 100 AS minutes
FROM plays p LEFT JOIN dim_tracks t ON t.track_id = p.track_id
GROUP BY 1, 2
"""

MOST_RECENT_PLAYS_SQL = _KEYED_PLAYS_CTE + """
SELECT listener_id, CAST(rank AS INTEGER) AS rank, played_at, track_id
FROM (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC) AS rank
      FROM plays)
WHERE rank <= 50
"""

TOP_TRACKS_PER_LISTENER_SQL = """
WITH plays AS (
  SELECT listener_id, played_at, MIN(track_id) AS track_id
  FROM fact_recently_played
  WHERE listener_id IS NOT NULL AND track_id IS NOT NULL
  GROUP BY listener_id, played_at
), counts AS (
  SELECT listener_id, track_id, COUNT(*) AS plays FROM plays GROUP BY 1, 2
)
SELECT listener_id, CAST(rank AS INTEGER) AS rank, track_id, plays
FROM (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_id) AS rank
      FROM counts)
WHERE rank <= 5
"""

REPEATED_PLAYS_AUDIT_SQL = """
SELECT listener_id, played_at, COUNT(*) AS copies, MIN(play_id) AS first_play_id,
       COUNT(DISTINCT track_id) AS track_ids
FROM fact_recently_played
GROUP BY listener_id, played_at
HAVING COUNT(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'bridge_track_artists' AS child_table, 'track_id' AS fk_column, COUNT(*) AS orphans
FROM bridge_track_artists c WHERE c.track_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_tracks p WHERE p.track_id = c.track_id)
UNION ALL
SELECT 'bridge_track_artists', 'artist_id', COUNT(*)
FROM bridge_track_artists c WHERE c.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_artists p WHERE p.artist_id = c.artist_id)
UNION ALL
SELECT 'bridge_artist_genres', 'artist_id', COUNT(*)
FROM bridge_artist_genres c WHERE c.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_artists p WHERE p.artist_id = c.artist_id)
UNION ALL
SELECT 'bridge_artist_genres', 'genre_id', COUNT(*)
FROM bridge_artist_genres c WHERE c.genre_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_genres p WHERE p.genre_id = c.genre_id)
UNION ALL
SELECT 'fact_recently_played', 'track_id', COUNT(*)
FROM fact_recently_played c WHERE c.track_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_tracks p WHERE p.track_id = c.track_id)
"""

ARTIST_ID_CONFLICTS_SQL = """
SELECT trim(artist_name, """ + "'" + UNICODE_WHITESPACE + "'" + """) AS artist_name,
       COUNT(DISTINCT artist_id) AS ids, list_sort(list_distinct(list(artist_id))) AS artist_ids
FROM dim_artists
GROUP BY 1
HAVING COUNT(DISTINCT artist_id) > 1
"""


def run_genre_coverage(spark: SparkSession, root: str) -> DataFrame:
    return genre_coverage(*_star(spark, root, "fact_recently_played", "bridge_track_artists", "bridge_artist_genres"))


GENRE_COVERAGE_SQL = """
WITH covered AS (
  SELECT DISTINCT b.track_id FROM bridge_track_artists b
  WHERE EXISTS (SELECT 1 FROM bridge_artist_genres g WHERE g.artist_id = b.artist_id)
), plays AS (
  SELECT CAST(date_trunc('month', timezone('UTC', f.played_at)) AS DATE) AS month,
         c.track_id IS NOT NULL AS has_genre
  FROM fact_recently_played f LEFT JOIN covered c ON c.track_id = f.track_id
)
SELECT month, COUNT(*) AS plays, COUNT(*) FILTER (WHERE has_genre) AS plays_with_genre,
       ROUND(COUNT(*) FILTER (WHERE has_genre) / COUNT(*), 4) AS coverage
FROM plays GROUP BY month ORDER BY month
"""
