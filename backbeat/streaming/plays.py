"""Streaming ingest, play deduplication and rolling counts.

Every sink is written by ``foreachBatch`` into a folder per micro-batch
(``batch_id=<n>``) with overwrite, so a micro-batch replayed after a restart
rewrites the same output instead of adding to it. The star loads inside a
micro-batch are insert-if-absent, so replays add nothing there either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backbeat import schemas
from backbeat.functions.time import parse_instant, utc_hour_start
from backbeat.plans.enrich import STATUS_COLUMNS, enrich_genres
from backbeat.plans.load import load_star_quarantine
from backbeat.sources.fs import path_exists
from backbeat.sources.warehouse import Warehouse

# Most plays kept by the continuously maintained top-tracks report.
TOP_TRACKS = 10


def read_poll_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Landed polls as a stream, read with the declared nested schema.

    ``fmt`` is ``parquet`` for landed tables or ``json`` for raw responses,
    one JSON object per line.
    """
    reader = spark.readStream.schema(schemas.PLAY_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing) if fmt == "json" else reader.parquet(landing)


def stream_item_plays(polls: DataFrame) -> DataFrame:
    """Items with a parseable played_at: listener, instant, poll time and track."""
    items = polls.select("listener_id", "polled_at", F.explode("items").alias("it"))
    return items.select(
        "listener_id",
        parse_instant(F.col("it.played_at")).alias("played_at"),
        "polled_at",
        F.col("it.track.id").alias("track_id"),
    ).where(F.col("played_at").isNotNull())


def _start(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    available_now: bool,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


# --- Ingest ----------------------------------------------------------------------


def stream_ingest(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    responses: DataFrame | None = None,
    enrich_log: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Load each micro-batch of landed polls (``fmt`` parquet or json) as a quarantine load.

    With ``responses``, pending artists are enriched after every micro-batch
    and each batch's statuses are written under ``enrich_log``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_star_quarantine(wh, batch)
        if responses is not None:
            log = (lambda status: _log_status(status, f"{enrich_log}/batch_id={batch_id}")) if enrich_log else None
            enrich_genres(wh, responses, log)

    polls = read_poll_stream(spark, landing, max_files_per_trigger, fmt)
    return _start(polls, handle, checkpoint, "append", available_now)


def _log_status(status: DataFrame, folder: str) -> None:
    """Add to the micro-batch's log. A replayed batch no longer sees the artists
    that its first run enriched, so their rows must stay."""
    status.write.mode("append").parquet(folder)


def latest_enrichment(spark: SparkSession, enrich_log: str) -> DataFrame:
    """Each artist ever pending with the status of the last batch that saw it. None are
    there if no batch found a pending artist, as no log is written then."""
    if not path_exists(spark, enrich_log):
        return spark.createDataFrame([], STATUS_COLUMNS)
    log = spark.read.schema(f"{STATUS_COLUMNS}, batch_id int").parquet(enrich_log)
    last = log.groupBy("artist_id").agg(
        F.max(F.struct("batch_id", "artist_name", "status", "genres")).alias("v")
    )
    return last.select("artist_id", "v.artist_name", "v.status", "v.genres")


# --- Play keys -------------------------------------------------------------------


def stream_play_keys(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keyed state per play (listener_id, played_at): earliest poll time and
    smallest track id. Each micro-batch writes the keys it changed."""
    plays = stream_item_plays(read_poll_stream(spark, landing, max_files_per_trigger))
    keys = plays.groupBy("listener_id", "played_at").agg(
        F.min("polled_at").alias("first_polled_at"), F.min("track_id").alias("track_id")
    )
    return _start(keys, _batch_writer(out), checkpoint, "update", available_now)


def play_keys(spark: SparkSession, out: str) -> DataFrame:
    """Current state of every play key from the per-batch updates."""
    updates = spark.read.parquet(out)
    return updates.groupBy("listener_id", "played_at").agg(
        F.min("first_polled_at").alias("first_polled_at"), F.min("track_id").alias("track_id")
    )


def deduplicated_plays(keys: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per streamed play; is_new when the fact table did not hold it."""
    stored = fact.select("listener_id", "played_at").distinct().withColumn("_stored", F.lit(True))
    return keys.join(stored, ["listener_id", "played_at"], "left").select(
        "listener_id",
        "played_at",
        "first_polled_at",
        F.col("_stored").isNull().alias("is_new"),
    )


# --- Rolling hourly counts ---------------------------------------------------------


def stream_hourly_play_counts(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Plays per UTC hour, each play key once; late plays update old hours.

    Deduplication keeps every key in state (no watermark), and the hourly
    counts are emitted in update mode, so each micro-batch writes only the
    hours it changed, with their new totals.
    """
    plays = stream_item_plays(read_poll_stream(spark, landing, max_files_per_trigger))
    unique = plays.dropDuplicates(["listener_id", "played_at"])
    hourly = unique.groupBy(utc_hour_start(F.col("played_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    return _start(hourly, _batch_writer(out), checkpoint, "update", available_now)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Latest total of every hour. Totals only grow, so the latest is the largest."""
    updates = spark.read.parquet(out)
    return updates.groupBy("window_start").agg(F.max("plays").cast("long").alias("plays"))


# --- Continuously maintained top tracks ------------------------------------------


# Plays of one listener within so long share one entry of state.
STATE_SPAN_MICROS = 366 * 24 * 3600 * 1_000_000


def _track_deltas():
    """Per listener and span of time: keep the smallest track id seen for each play;
    emit the changes in plays per track. Built as a closure so it is shipped to the
    Python workers by value."""

    def update(key, batches, state):
        import json
        from collections import Counter

        import pandas as pd

        tracks = json.loads(state.get[0]) if state.exists else {}
        change = Counter()
        for pdf in batches:
            for at, track in zip(pdf["at"].astype(str), pdf["track_id"], strict=True):
                old = tracks.get(at)
                if old is None or track < old:
                    change[track] += 1
                    if old is not None:
                        change[old] -= 1
                    tracks[at] = track
        if change:
            state.update((json.dumps(tracks),))
        rows = [(track, n) for track, n in change.items() if n]
        yield pd.DataFrame(rows, columns=["track_id", "delta"]).astype({"track_id": object, "delta": "int64"})

    return update


def stream_top_tracks(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    k: int = TOP_TRACKS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain play counts per track and the k most played, batch by batch.

    Each micro-batch folds its track deltas into the previous batch's count
    table (one row per track, not per play) and writes the new counts under
    ``out/counts/batch_id=<n>`` and the top k under ``out/top/batch_id=<n>``.
    A replayed batch starts again from the previous batch's counts.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    plays = stream_item_plays(read_poll_stream(spark, landing, max_files_per_trigger))
    at = F.unix_micros("played_at")
    keyed = plays.where(F.col("track_id").isNotNull()).select(
        "listener_id", F.floor(at / STATE_SPAN_MICROS).alias("span"), at.alias("at"), "track_id"
    )
    deltas = keyed.groupBy("listener_id", "span").applyInPandasWithState(
        _track_deltas(),
        "track_id string, delta long",
        "tracks string",
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        from backbeat.sources.fs import list_dirs

        earlier = [
            int(d.split("=", 1)[1])
            for d in list_dirs(spark, f"{out}/counts")
            if d.startswith("batch_id=") and int(d.split("=", 1)[1]) < batch_id
        ]
        change = batch.groupBy("track_id").agg(F.sum("delta").alias("d"))
        if earlier:
            previous = spark.read.parquet(f"{out}/counts/batch_id={max(earlier)}")
            counts = previous.join(change, "track_id", "full").select(
                "track_id", (F.coalesce("plays", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("plays")
            )
        else:
            counts = change.select("track_id", F.col("d").alias("plays"))
        counts = counts.where(F.col("plays") > 0)
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")
        stored = spark.read.parquet(f"{out}/counts/batch_id={batch_id}")
        top = stored.orderBy(F.desc("plays"), F.asc("track_id")).limit(k)
        top.write.mode("overwrite").parquet(f"{out}/top/batch_id={batch_id}")

    return _start(deltas, fold, checkpoint, "append", available_now)


def current_top_tracks(spark: SparkSession, out: str) -> DataFrame:
    """The top tracks written by the latest micro-batch."""
    from backbeat.sources.fs import list_dirs

    batches = [int(d.split("=", 1)[1]) for d in list_dirs(spark, f"{out}/top") if d.startswith("batch_id=")]
    if not batches:
        return spark.createDataFrame([], "track_id string, plays bigint")
    latest = spark.read.parquet(f"{out}/top/batch_id={max(batches)}")
    return latest.select("track_id", F.col("plays").cast("long")).orderBy(F.desc("plays"), F.asc("track_id"))
