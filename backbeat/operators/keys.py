"""Keyed-load primitives: pick one row per key, insert only unseen keys, and
hand out increasing surrogate ids without a single-task global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last_key(*cols: Column) -> list[Column]:
    """Sort key parts that order each column ascending with nulls last."""
    parts: list[Column] = []
    for c in cols:
        parts.extend([c.isNull(), c])
    return parts


def keep_first_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """One row per key: the values of the row smallest in ``order``.

    A partial ``min`` over a struct, so the choice is made map-side and a hot
    key never gathers its rows in one task.
    """
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*sort_fields, *[F.col(v) for v in values]).alias("_v")
    picked = df.groupBy(*key).agg(F.min(packed).alias("_v"))
    return picked.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def insert_if_absent(
    candidates: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Candidate rows whose key is not in target (exact, null never matches)."""
    return candidates.join(target.select(*key), list(key), "left_anti")


def assign_sequential_ids(
    rows: DataFrame,
    order: Sequence[str],
    bucket: Column,
    start: int,
    id_col: str,
    id_type: str = "long",
) -> DataFrame:
    """Give rows ids start+1, start+2, ... in ``order``: unique and increasing.

    ``bucket`` must sort like ``order`` (for example the UTC hour of a time
    column, or the first character of a name). Rows are numbered inside their
    bucket, and each bucket's offset is the running count of the buckets
    before it, computed over the per-bucket count table, whose size is the
    number of buckets, not rows. No step sorts all rows in one task.
    """
    with_bucket = rows.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(*order)
    numbered = with_bucket.withColumn("_rn", F.row_number().over(in_bucket))
    ids = numbered.join(offsets, "_bucket").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col("_rn")).cast(id_type)
    )
    return ids.drop("_bucket", "_rn", "_offset")
