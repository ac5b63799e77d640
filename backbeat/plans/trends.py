"""Reports on how listening changes: monthly artist charts, new listeners of artists and
each listener's year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backbeat.functions.time import utc_date, utc_month
from backbeat.plans.reports import TOP_K, keyed_plays
from backbeat.sources.tables import scan_table


def monthly_artist_plays(fact: DataFrame, bridge_track_artists: DataFrame) -> DataFrame:
    """Plays of every artist in every UTC month, each play key once.

    Plays are counted per track first, so a hot track is one row a month in the join.
    """
    plays = fact.groupBy("listener_id", "played_at").agg(F.min("track_id").alias("track_id"))
    per_track = plays.groupBy(utc_month(F.col("played_at")).alias("month"), "track_id").agg(F.count(F.lit(1)).alias("n"))
    links = bridge_track_artists.select("track_id", "artist_id").distinct()
    return per_track.join(links, "track_id").groupBy("month", "artist_id").agg(F.sum("n").alias("plays"))


def monthly_artist_chart(
    fact: DataFrame, bridge_track_artists: DataFrame, dim_artists: DataFrame, k: int = TOP_K
) -> DataFrame:
    """The ``k`` most played artists of every month with their place in the month before.

    Ties go by artist id. ``previous_rank`` counts all artists of the calendar month
    before and is null for an artist without plays then. It comes from counting the
    artists ahead of the few in the chart, so no month is sorted as a whole.
    """
    monthly = monthly_artist_plays(fact, bridge_track_artists)
    best = Window.partitionBy("month").orderBy(F.desc("plays"), "artist_id")
    chart = monthly.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    before = monthly.select(F.add_months("month", 1).alias("month"), "artist_id", F.col("plays").alias("then"))
    charted = chart.select("month", "artist_id").join(before, ["month", "artist_id"])
    other = before.select("month", F.col("artist_id").alias("other"), F.col("then").alias("other_then"))
    ahead = (F.col("other_then") > F.col("then")) | (
        (F.col("other_then") == F.col("then")) & (F.col("other") <= F.col("artist_id"))
    )
    # the chart has k rows a month, so it is small enough to go to every task
    previous = F.broadcast(charted).join(other, "month").where(ahead).groupBy("month", "artist_id")
    previous = previous.agg(F.count(F.lit(1)).cast("int").alias("previous_rank"))
    return (
        chart.join(previous, ["month", "artist_id"], "left")
        .join(dim_artists.select("artist_id", "artist_name"), "artist_id", "left")
        .select("month", F.col("rank").cast("int"), "artist_id", "artist_name", "plays", "previous_rank")
    )


def artist_listener_growth(fact: DataFrame, bridge_track_artists: DataFrame) -> DataFrame:
    """How many listeners heard each artist for the first time, by UTC month.

    First plays are found per listener and track before the join, so each listener's
    repeats of a track are one row there.
    """
    heard = fact.where(F.col("listener_id").isNotNull() & F.col("track_id").isNotNull())
    first = heard.groupBy("listener_id", "track_id").agg(F.min("played_at").alias("first"))
    per_artist = first.join(bridge_track_artists, "track_id").groupBy("artist_id", "listener_id")
    months = per_artist.agg(F.min("first").alias("first")).groupBy("artist_id", utc_month(F.col("first")).alias("month"))
    return months.agg(F.count(F.lit(1)).alias("new_listeners"))


def listener_year_recap(
    fact: DataFrame,
    dim_tracks: DataFrame,
    bridge_track_artists: DataFrame,
    bridge_artist_genres: DataFrame,
    dim_genres: DataFrame,
) -> DataFrame:
    """Each listener's UTC year: plays, minutes, most played track, artist and genre, and
    the longest run of days with music.

    A play counts once for each artist of its track and once for each genre name they
    have; ties go by id or name. Plays without a track count in plays and days only.
    Unknown durations add nothing.
    """
    plays = keyed_plays(fact).withColumn("day", utc_date(F.col("played_at")))
    year = ["listener_id", "year"]
    per_track = plays.groupBy("listener_id", F.year("day").alias("year"), "track_id").agg(F.count(F.lit(1)).alias("n"))

    lengths = dim_tracks.select("track_id", F.col("duration_ms").cast("long").alias("ms"))
    listened = F.coalesce(F.sum(F.col("n") * F.col("ms")), F.lit(0)).cast("decimal(38,0)")
    totals = per_track.join(lengths, "track_id", "left").groupBy(*year).agg(
        F.sum("n").alias("plays"), F.floor(listened / 60000).cast("long").alias("minutes")
    )

    # what a play of a track counts for, as (kind, item)
    artists = bridge_track_artists.select("track_id", "artist_id").distinct()
    genres = artists.join(bridge_artist_genres, "artist_id").join(dim_genres, "genre_id")
    counted = artists.select("track_id", F.lit("artist").alias("kind"), F.col("artist_id").alias("item")).unionByName(
        genres.select("track_id", F.lit("genre").alias("kind"), F.col("genre_name").alias("item")).distinct()
    )
    known = per_track.where(F.col("track_id").isNotNull())
    items = known.join(counted, "track_id").groupBy(*year, "kind", "item").agg(F.sum("n").alias("n"))
    items = items.unionByName(known.select(*year, F.lit("track").alias("kind"), F.col("track_id").alias("item"), "n"))
    first = F.struct((-F.col("n")).alias("n"), "item")
    tops = items.groupBy(*year).agg(
        *[F.min(F.when(F.col("kind") == kind, first))["item"].alias(f"top_{kind}") for kind in ("track", "artist", "genre")]
    )

    # days of one run have the same distance to their number in the year
    days = plays.select("listener_id", "day").distinct().withColumn("year", F.year("day"))
    number = F.row_number().over(Window.partitionBy(*year).orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", number)).groupBy(*year, "run").agg(F.count(F.lit(1)).alias("days"))
    streaks = runs.groupBy(*year).agg(F.max("days").cast("int").alias("longest_streak"))
    return (
        totals.join(streaks, year)
        .join(tops, year, "left")
        .select(
            *year,
            "plays",
            "minutes",
            F.col("top_track").alias("top_track_id"),
            F.col("top_artist").alias("top_artist_id"),
            "top_genre",
            "longest_streak",
        )
    )


# --- Runners over a folder of tables ------------------------------------------


def run_monthly_artist_chart(spark: SparkSession, root: str) -> DataFrame:
    tables = ("fact_recently_played", "bridge_track_artists", "dim_artists")
    return monthly_artist_chart(*(scan_table(spark, root, name) for name in tables))


def run_artist_listener_growth(spark: SparkSession, root: str) -> DataFrame:
    tables = ("fact_recently_played", "bridge_track_artists")
    return artist_listener_growth(*(scan_table(spark, root, name) for name in tables))


def run_listener_year_recap(spark: SparkSession, root: str) -> DataFrame:
    tables = ("fact_recently_played", "dim_tracks", "bridge_track_artists", "bridge_artist_genres", "dim_genres")
    return listener_year_recap(*(scan_table(spark, root, name) for name in tables))
