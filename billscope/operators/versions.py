"""Latest version per document id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def latest_versions(df: DataFrame, key: str, order: str, count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows tied on (key, order) must be identical copies, so which one wins does
    not matter.  This is one aggregation (one shuffle on ``key``) with a
    map-side partial step, so repeated copies collapse before the shuffle.
    ``count_as`` adds the number of landed rows per key, all versions included.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(*others), F.col(order)).alias("_v")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_v.{c}").alias(c) for c in others]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def version_intervals(df: DataFrame, key: str, order: str, landed: str) -> DataFrame:
    """When each version was the current one: from ``since``, its first landing, to
    ``until``, the first landing of any later version (null if there is none).
    Versions that landed after a later one never count and are left out.

    Repeated copies collapse before the window, which so holds one row per version."""
    others = [c for c in df.columns if c not in (key, order, landed)]
    versions = df.groupBy(key, order).agg(*(F.first(c).alias(c) for c in others), F.min(landed).alias("since"))
    later = Window.partitionBy(key).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumn("until", F.min("since").over(later)).where("until is null or until > since")
