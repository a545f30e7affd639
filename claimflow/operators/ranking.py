"""Global ranks and tiles over large tables without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. The
provider dimension grows with the claim volume, so ranks over it are computed
in a distributed way instead:

1. range-partition the rows on the sort key (equal keys share a partition);
2. sort within each partition and take each row's local position from
   ``monotonically_increasing_id`` (partition id in the high bits, row index
   in the low bits), and store this: range boundaries come from a random
   sample, so sizes and positions must be read from one and the same split;
3. add the number of rows in all earlier partitions, from a table with one row
   per partition (a size bounded by the partition count, so it is broadcast).

``rank`` then is one plus the smallest position among equal keys, found with a
partially aggregated group-by, and ``ntile`` follows from position and total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import stored


def range_sorted(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` sorted over all partitions and stored, with each row's ``_part`` and place ``_local`` in it."""
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumns(
        {"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return stored(ranged.withColumn("_local", local).drop("_mid"), "ranged-rows")


def positions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position in ``order``) and ``_n`` (row count).

    ``order`` must be a total order (end it with a unique column) for the
    positions to be deterministic.
    """
    ranged = range_sorted(df, order, partitions)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part")
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_n"),
    )
    out = ranged.join(F.broadcast(offsets), "_part")
    return out.withColumn("_pos", F.col("_off") + F.col("_local")).drop("_part", "_local", "_off")


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Add running sums over the whole frame in ``order``: ``totals`` maps new names to the columns they add up.

    Null values add nothing. Each partition sums its own rows; the sums of all
    earlier partitions, one row per partition, are added to them.
    """
    ranged = range_sorted(df, order, partitions)
    so_far = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    inside = ranged.withColumns({name: F.sum(c).over(so_far) for name, c in totals.items()})
    sums = ranged.groupBy("_part").agg(*(F.sum(c).alias(f"_sum_{name}") for name, c in totals.items()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", *(F.sum(f"_sum_{name}").over(earlier).alias(f"_off_{name}") for name in totals))
    found = inside.join(F.broadcast(offsets), "_part")

    def both(name: str) -> Column:
        own, before = F.col(name), F.col(f"_off_{name}")
        return F.coalesce(own + before, own, before).alias(name)

    return found.select(*df.columns, *map(both, totals))


def rank_from_positions(pos: DataFrame, key: str, name: str) -> DataFrame:
    """SQL ``rank()``: one plus the first position among rows with an equal ``key`` (nulls equal)."""
    first = pos.groupBy(key).agg(F.min("_pos").alias("_first"))
    joined = pos.join(first, pos[key].eqNullSafe(first[key]), "inner").drop(first[key])
    return joined.withColumn(name, (F.col("_first") + 1).cast("int")).drop("_first")


def ntile_from_positions(pos: DataFrame, tiles: int, name: str) -> DataFrame:
    """SQL ``ntile(tiles)``: consecutive groups, sizes differ by at most one, larger first."""
    n, p = F.col("_n"), F.col("_pos")
    base = F.floor(n / tiles)
    extra = n - base * tiles
    big = extra * (base + 1)
    tile = F.when(p < big, F.floor(p / (base + 1)) + 1).otherwise(
        extra + F.floor((p - big) / base) + 1
    )
    return pos.withColumn(name, tile.cast("int"))


def order_key(c: str, descending: bool = False, nulls_last: bool = True) -> Column:
    col = F.col(c)
    if descending:
        return col.desc_nulls_last() if nulls_last else col.desc_nulls_first()
    return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()


def rank_by(df: DataFrame, key: str, tie: str, name: str, descending: bool = False,
            nulls_last: bool = True) -> DataFrame:
    """SQL ``rank()`` over the whole frame ordered by ``key``: ties share the lowest rank, then gaps."""
    pos = positions(df, [order_key(key, descending, nulls_last), F.col(tie).asc_nulls_last()])
    return rank_from_positions(pos, key, name).drop("_pos", "_n")
