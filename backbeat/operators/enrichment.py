"""Genre enrichment: which artists still need genres, which landed response
answers each of them, and what that response says.

Responses are looked up by the artist's name stripped of Unicode white space,
matched exactly (case-sensitive). When a name was fetched several times the
latest fetch wins (ties: the greatest body, null lowest).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.functions.tags import STATUS_OK, TagBody
from backbeat.functions.text import strip_unicode


def artists_missing_genres(dim_artists: DataFrame, bridge_artist_genres: DataFrame) -> DataFrame:
    """Stored artists without any genre link (the enrichment work list)."""
    return dim_artists.join(
        bridge_artist_genres.select("artist_id"), "artist_id", "left_anti"
    ).select("artist_id", "artist_name")


def pending_artist_count(dim_artists: DataFrame, bridge_artist_genres: DataFrame) -> DataFrame:
    """One row: the number of pending artists (0 when all are enriched)."""
    return artists_missing_genres(dim_artists, bridge_artist_genres).agg(
        F.count(F.lit(1)).cast("long").alias("pending")
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """One response per fetched name: the latest fetched_at, then the greatest body.

    ``max`` over (fetched_at, body) orders nulls lowest, as required, and is
    a partial aggregate, so names fetched many times never gather in one task.
    """
    best = responses.groupBy("artist_name").agg(F.max(F.struct("fetched_at", "body")).alias("v"))
    return best.select("artist_name", "v.body", "v.fetched_at")


def lookup_artist_tags(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Each pending artist with its lookup name and chosen response (null if none)."""
    named = pending.withColumn("lookup_name", strip_unicode(F.col("artist_name")))
    chosen = latest_responses(responses).withColumnRenamed("artist_name", "lookup_name")
    return named.join(chosen, "lookup_name", "left").select(
        "artist_id", "artist_name", "lookup_name", "body", "fetched_at"
    )


def parse_tags(responses: DataFrame) -> DataFrame:
    """Distinct responses with tags: the tag names in order (null for a bad tag)."""
    body = TagBody(F.col("body"))
    return body.with_parsed(responses.distinct()).select(
        "artist_name", "fetched_at", "body", body.tag_names().alias("tags")
    )


def with_status(rows: DataFrame) -> DataFrame:
    """Add status and genres from the body column (a null body is an error)."""
    body = TagBody(F.col("body"))
    parsed = body.with_parsed(rows).withColumn("status", body.status())
    return parsed.withColumn("genres", body.genres(F.col("status"))).drop(*TagBody.HELPERS)


def tag_status(responses: DataFrame) -> DataFrame:
    """Distinct responses classified ok / no_tags / not_found / error, with genres."""
    return with_status(responses.distinct()).select(
        "artist_name", "fetched_at", "body", "status", "genres"
    )


def enrichment_status(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per pending artist: status and genres from its chosen response.

    An artist with no landed response has a null body, which classifies as
    an error, so it stays pending and is retried on the next run.
    """
    classified = with_status(lookup_artist_tags(pending, responses))
    return classified.select("artist_id", "artist_name", "status", "genres")


def found_genres(status: DataFrame) -> DataFrame:
    """Distinct (artist_id, genre_name) of ok artists."""
    ok = status.where(F.col("status") == STATUS_OK)
    return ok.select("artist_id", F.explode("genres").alias("genre_name")).distinct()


def fetch_tag_responses(
    pending: DataFrame, fetch: Callable[[str], str | None], concurrency: int = 8
) -> DataFrame:
    """Fetch a response body for every distinct lookup name of the pending artists.

    ``fetch(name)`` is supplied by the caller (for example an HTTP client of
    the tag service) and returns the raw body, or None. Names are spread over
    ``concurrency`` tasks, which bounds the calls in flight. A failing call
    gives a null body: the exception text is not kept, because service keys
    travel in request parameters. Task retries may repeat calls, so land the
    result (write it as tag_responses) before classifying it.
    """
    names = (
        pending.select(strip_unicode(F.col("artist_name")).alias("artist_name"))
        .distinct()
        .repartition(concurrency)
    )

    def call(batches):
        import datetime

        import pandas as pd

        for batch in batches:
            bodies, times = [], []
            for name in batch["artist_name"]:
                try:
                    bodies.append(fetch(name))
                except Exception:
                    bodies.append(None)
                times.append(datetime.datetime.now(datetime.timezone.utc))
            yield pd.DataFrame({"artist_name": batch["artist_name"], "body": bodies, "fetched_at": times})

    return names.mapInPandas(call, "artist_name string, body string, fetched_at timestamp")
