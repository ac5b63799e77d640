"""The scheduled ingest: landed polls -> normalised batch -> validated star
load -> enrichment of pending artists.

Enrichment runs whether or not the load wrote anything, against the artists
as they stand after the load step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backbeat.operators.normalize import NormalizedBatch, normalize_plays
from backbeat.plans.enrich import EnrichmentResult, enrich_genres
from backbeat.plans.load import LoadResult, load_star, load_star_quarantine
from backbeat.sources.warehouse import Warehouse


@dataclass
class IngestResult:
    batch: NormalizedBatch
    load: LoadResult
    enrichment: EnrichmentResult


def run_ingest(wh: Warehouse, polls: DataFrame, responses: DataFrame) -> IngestResult:
    batch = normalize_plays(polls)
    load = load_star(wh, polls)
    enrichment = enrich_genres(wh, responses)
    return IngestResult(batch, load, enrichment)


def with_track_genres(
    plays: DataFrame, bridge_track_artists: DataFrame, bridge_artist_genres: DataFrame, dim_genres: DataFrame
) -> DataFrame:
    """Add ``genres``: the distinct genre names of the play's artists in code-point order,
    empty when there are none."""
    names = bridge_track_artists.join(bridge_artist_genres, "artist_id").join(dim_genres, "genre_id")
    genres = names.groupBy("track_id").agg(F.array_sort(F.collect_set("genre_name")).alias("genres"))
    joined = plays.join(genres, "track_id", "left")
    return joined.select(*plays.columns, F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))


def ingest_new_plays(wh: Warehouse, polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Load the good items of the polls, enrich artists without genres, and return the
    added plays with the genres that their tracks then have. A rerun adds no plays."""
    plays = load_star_quarantine(wh, polls).plays.select("listener_id", "played_at", "track_id")
    wh.create_missing()
    enrich_genres(wh, responses)
    return with_track_genres(
        plays, *(wh.read(name) for name in ("bridge_track_artists", "bridge_artist_genres", "dim_genres"))
    )
