"""backbeat: a Spark-native warehouse for music play events.

It flattens landed recently-played responses into a star schema (plays, tracks,
artists, genres and their bridges), loads them incrementally without duplicates
in batch or with Structured Streaming, validates batches before writing, enriches
artists with genre tags from landed artist-info responses, migrates an older flat
play table, and reports listening totals and top artists, tracks and genres.

Every job is a DataFrame -> DataFrame function; reads and writes go through
``backbeat.sources``.
"""

__version__ = "0.1.0"
