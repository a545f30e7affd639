"""Exact grouped medians that stay bounded when one group holds most rows.

Spark's ``percentile`` keeps every distinct value of a group in one buffer and
merges the buffers of a group in one task. For day counts that is a few hundred
values, but billed amounts have millions of distinct cents, and one provider
specialty may carry a third of the feed. So amounts take a two-level route:

1. count rows per (group, value) - a partially aggregated shuffle whose size is
   the number of distinct values, not rows;
2. count per (group, coarse bucket of ``width`` values) and locate the buckets
   holding the two middle ranks with a window over that small table;
3. rank the distinct values inside only those buckets (at most ``width`` each).

Both levels read the histogram, so callers store it first.

Every window runs over aggregated rows whose count is bounded by the value
range, never over claim rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COARSE_WIDTH = 10_000


def value_histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows per (keys, value) for non-null integral ``value``; columns keys, ``v``, ``cnt``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def median_from_histogram(hist: DataFrame, keys: list[str], width: int = COARSE_WIDTH) -> DataFrame:
    """Exact median per group of a histogram (keys, ``v``, ``cnt``).

    Returns keys and ``median_x2``: the sum of the two middle values (twice
    the median), so callers can round the half without floating point. Keys
    may be null; a null key is a group of its own. A value may have several
    rows, whose counts add up. ``hist`` feeds both levels and is best stored.
    """
    b = F.floor(F.col("v") / F.lit(width)).cast("long")
    bucketed = hist.withColumn("b", b)
    coarse = bucketed.groupBy(*keys, "b").agg(F.sum("cnt").alias("bcnt"))
    w_all = Window.partitionBy(*keys)
    w_before = w_all.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    coarse = (
        coarse.withColumn("before", F.coalesce(F.sum("bcnt").over(w_before), F.lit(0)))
        .withColumn("n", F.sum("bcnt").over(w_all))
        .withColumn("lo", F.floor((F.col("n") - 1) / 2).cast("long"))
        .withColumn("hi", F.floor(F.col("n") / 2).cast("long"))
    )

    def holds(rank: str):
        return (F.col("before") <= F.col(rank)) & (F.col(rank) < F.col("before") + F.col("bcnt"))

    targets = coarse.where(holds("lo") | holds("hi")).select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], F.col("b").alias("_t_b"), "before", "lo", "hi"
    )
    cond = F.col("b") == F.col("_t_b")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    fine = bucketed.join(targets, cond, "inner").drop(*[f"_t_{k}" for k in keys], "_t_b")
    w_fine = Window.partitionBy(*keys, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    fine = fine.withColumn("start", F.col("before") + F.coalesce(F.sum("cnt").over(w_fine), F.lit(0)))

    def at(rank: str):
        inside = (F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("start") + F.col("cnt"))
        return F.max(F.when(inside, F.col("v")))

    return fine.groupBy(*keys).agg((at("lo") + at("hi")).alias("median_x2"))


def half_of(x2: str = "median_x2"):
    """``x2 / 2`` rounded half away from zero, as an integer."""
    s = F.col(x2)
    return F.when(s < 0, -F.floor((-s + 1) / 2)).otherwise(F.floor((s + 1) / 2)).cast("long")
