"""Frames derived from the legacy flat play table (one row per play, credited
artists joined into one string).

Two splitters exist, because the migration and the artist report always
treated the credit string differently: the migration strips all Unicode
white space and keeps null and empty strings as one artist; the report trims
ASCII spaces only and drops null and empty strings. Both split names that
themselves hold a comma.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.functions.text import split_commas, strip_unicode, trim_spaces


def split_artists_migration(flat: DataFrame) -> DataFrame:
    """(id, pos, artist_name): every comma piece, Unicode-stripped; null stays one row."""
    pieces = flat.select(
        "id", "track_id", F.posexplode_outer(split_commas(F.col("artist"))).alias("pos", "piece")
    )
    return pieces.select(
        "id",
        "track_id",
        F.coalesce(F.col("pos"), F.lit(0)).cast("int").alias("pos"),
        strip_unicode(F.col("piece")).alias("artist_name"),
    )


def split_artists_report(flat: DataFrame) -> DataFrame:
    """(id, pos, artist_name): comma pieces of non-empty strings, spaces trimmed."""
    kept = flat.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    pieces = kept.select("id", F.posexplode(split_commas(F.col("artist"))).alias("pos", "piece"))
    return pieces.select(
        "id", F.col("pos").cast("int").alias("pos"), trim_spaces(F.col("piece")).alias("artist_name")
    )


def legacy_tracks(flat: DataFrame) -> DataFrame:
    """One row per distinct track_id (null is one value), from its lowest-id row.

    Durations go back to milliseconds as 64-bit integers. The choice is a
    partial min aggregate on the key, so a hot track does not pile up in one
    task.
    """
    first = flat.groupBy("track_id").agg(
        F.min(
            F.struct(
                "id",
                "track_name",
                F.col("album").alias("album_name"),
                (F.col("duration_s").cast("long") * 1000).alias("duration_ms"),
            )
        ).alias("v")
    )
    return first.select("track_id", "v.track_name", "v.album_name", "v.duration_ms")


def legacy_artists(flat: DataFrame) -> DataFrame:
    """Distinct stripped artist names, each used as its own id."""
    names = split_artists_migration(flat).select("artist_name").distinct()
    return names.select(F.col("artist_name").alias("artist_id"), "artist_name")


def legacy_links(flat: DataFrame) -> DataFrame:
    """Distinct (track_id, artist name as id) pairs: the migration's credit bridge."""
    pairs = split_artists_migration(flat).select("track_id", F.col("artist_name").alias("artist_id"))
    return pairs.distinct()


def legacy_plays(flat: DataFrame) -> DataFrame:
    """One fact row per flat row: played_at and track_id, the old id dropped."""
    return flat.select("played_at", "track_id")
