"""Exact quantiles without gathering a group in one task.

A quantile here is the lowest value with at least ``q`` of the group's rows
at or below it.  A running count over every distinct value of a group would
sort the whole group in one task, so the rank is found in two steps:

1. count rows per coarse bucket of ``width`` values; a running count over
   the buckets (few per group) gives the bucket holding the rank and the
   rows below it;
2. a running count over the distinct values inside that bucket only (at
   most ``width`` of them) finds the value.

Both steps read a histogram built by a partial aggregate, so a group holding
most rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(hist: DataFrame, keys: list[str], value: str, count: str,
                    fractions: dict[str, float], width: int = 1 << 20) -> DataFrame:
    """``keys`` plus one column per name in ``fractions``.

    ``hist`` has one row per (``keys``, ``value``) with the row count
    ``count``; ``value`` is integral.
    """
    coarse = hist.groupBy(*keys, F.floor(F.col(value) / F.lit(width)).alias("bucket")).agg(
        F.sum(count).alias("bucket_rows"))
    ordered = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    coarse = coarse.select(*keys, "bucket", "bucket_rows",
                           F.sum("bucket_rows").over(ordered).alias("upto"),
                           F.sum("bucket_rows").over(Window.partitionBy(*keys)).alias("total"))
    picks = None
    for name, q in fractions.items():
        need = F.col("total") * F.lit(q)
        chosen = coarse.groupBy(*keys).agg(F.min(F.when(
            F.col("upto") >= need,
            F.struct("bucket", (F.col("upto") - F.col("bucket_rows")).alias("below"), "total"))).alias("c"))
        chosen = chosen.select(*keys, F.lit(name).alias("quantile"), F.col("c.bucket").alias("bucket"),
                               F.col("c.below").alias("below"), (F.col("c.total") * F.lit(q)).alias("need"))
        picks = chosen if picks is None else picks.unionByName(chosen)
    inside = hist.withColumn("bucket", F.floor(F.col(value) / F.lit(width))).join(
        picks, [*keys, "bucket"])
    within = Window.partitionBy(*keys, "quantile").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("upto", F.col("below") + F.sum(count).over(within))
    found = ranked.where(F.col("upto") >= F.col("need")).groupBy(*keys).pivot(
        "quantile", list(fractions)).agg(F.min(value))
    return found.select(*keys, *[F.col(name).cast("long").alias(name) for name in fractions])
