"""Scans of landed and stored tables, always with a declared schema.

A table called ``name`` under a folder ``root`` is stored either as the single
Parquet file or folder ``root/name.parquet`` or as the folder ``root/name``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat import schemas
from backbeat.functions.tags import TagBody, allow_repeated_keys
from backbeat.sources.fs import path_exists


def table_path(spark: SparkSession, root: str, name: str) -> str:
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{root.rstrip('/')}/{name}"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of a stored table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(spark, root, name))


def scan_legacy_table(spark: SparkSession, root: str) -> DataFrame:
    """The legacy flat play table, the input of the migration and flat reports."""
    return scan_table(spark, root, "recently_played_tracks")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it arrives in fewer partitions
    than the cluster has cores.

    Landed payloads are nested and costly per row (explode, JSON parsing),
    but a landing folder holding one small file with one row group is read
    by a single task. Shuffling those few rows is cheaper than leaving all
    cores but one idle; a scan that already has enough partitions is
    returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scan_play_payloads(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Landed recently-played responses, one row per landed poll.

    ``fmt`` is ``parquet`` for landed tables or ``json`` for raw response
    files (one JSON object per line). Only the declared fields are read.
    """
    reader = spark.read.schema(schemas.PLAY_POLLS)
    return spread(reader.json(path) if fmt == "json" else reader.parquet(path))


def scan_tag_responses(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Landed artist-info responses; body is kept as raw text.

    With ``fmt`` ``json`` the folder holds one JSON object per line, whose ``body``
    is the response as text or as the object itself.
    """
    if fmt == "json":
        return spread(spark.read.schema(schemas.TAG_RESPONSES).json(table_path(spark, root, "tag_responses")))
    return spread(scan_table(spark, root, "tag_responses"))


def write_json(rows: DataFrame, path: str) -> None:
    """Land rows as JSON, one object per line, so that reading them with their declared
    schema gives the same rows: times keep their microseconds and their zone."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    rows.write.options(**options).json(path)


def with_json_flag(responses: DataFrame) -> DataFrame:
    """Add is_json: whether body is a well-formed JSON document (null for null)."""
    allow_repeated_keys(responses)
    return responses.withColumn("is_json", TagBody(F.col("body")).is_json)


def poll_summary(polls: DataFrame) -> DataFrame:
    """One row per landed poll: its ids, poll time and number of items."""
    return polls.select(
        "poll_id",
        "listener_id",
        "polled_at",
        # one field of the items tells their number as well as all of them
        F.coalesce(F.size("items.played_at"), F.lit(0)).cast("int").alias("item_count"),
    )


def run_scan_play_payloads(spark: SparkSession, root: str) -> DataFrame:
    return poll_summary(scan_play_payloads(spark, table_path(spark, root, "play_polls")))


def run_scan_tag_responses(spark: SparkSession, root: str) -> DataFrame:
    return with_json_flag(scan_tag_responses(spark, root))


def run_scan_legacy_table(spark: SparkSession, root: str) -> DataFrame:
    return scan_legacy_table(spark, root)


# --- Reference SQL (DuckDB dialect) for tests ------------------------------------

SCAN_LEGACY_TABLE_SQL = """
SELECT id, track_id, track_name, artist, album, duration_s, played_at
FROM recently_played_tracks
"""

SCAN_TAG_RESPONSES_SQL = """
SELECT artist_name, body, fetched_at, json_valid(body) AS is_json
FROM tag_responses
"""
