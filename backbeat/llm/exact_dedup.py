"""Exact deduplication that survives very frequent texts.

Texts are compared by the SHA-256 of their white-space-normalised form. A
Misra-Gries summary per partition finds the digests that make up a large share
of all rows. Their winners are counted exactly and broadcast, so rows of those
groups are settled where they are read; only the remaining digests, none of
which is frequent, go through an ordinary shuffle.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.sources.tables import table_path

#: A digest is frequent when it holds at least one in this many rows.
FREQUENT_ONE_IN = 1024
#: Counters each partition keeps; several per frequent digest, so none is missed.
COUNTERS = 4 * FREQUENT_ONE_IN


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition, merged batch by batch."""
    kept = pd.Series(dtype="int64")
    for batch in batches:
        kept = kept.add(batch["digest"].value_counts(), fill_value=0)
        if len(kept) > COUNTERS:
            floor = kept.nlargest(COUNTERS + 1).iloc[-1]
            kept = kept[kept > floor] - floor
    yield pd.DataFrame({"digest": kept.index, "n": kept.to_numpy("int64")})


def frequent_digests(digests: DataFrame, rows: int) -> DataFrame:
    """Every digest held by at least ``1 / FREQUENT_ONE_IN`` of the rows, and
    perhaps some slightly rarer ones; never more than ``2 * FREQUENT_ONE_IN``.

    A summary undercounts by at most ``rows / COUNTERS`` in total, and the
    counts sum to at most ``rows``, which gives both bounds.
    """
    least = rows / FREQUENT_ONE_IN - rows / COUNTERS
    return (
        digests.select("digest")
        .mapInPandas(_summaries, "digest binary, n long")
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= F.lit(least)) & (F.col("n") > 1))
        .select("digest")
    )


def _winners(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("place").alias("winner"), F.count(F.lit(1)).alias("group_size")
    )


def mark_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``keep_id`` (id of the row that stays of
    its group of equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    The smallest id stays; null ids come last, and of rows that repeat an id
    exactly one stays. Null texts equal empty ones. Other columns are ignored.
    An empty table gives an empty result.
    """
    digests = docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).select(
        "id", "digest", F.struct(F.col("id").isNull().alias("last"), "id", "row").alias("place")
    ).checkpoint()
    frequent = F.broadcast(frequent_digests(digests, digests.count()))
    hot = F.broadcast(_winners(digests.join(frequent, "digest", "left_semi")).checkpoint())
    cold = digests.join(hot, "digest", "left_anti")
    settled = digests.join(hot, "digest").unionByName(cold.join(_winners(cold), "digest"))
    return settled.select(
        F.col("id").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("place.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return mark_exact_duplicates(spark.read.parquet(table_path(spark, root, "documents")))
