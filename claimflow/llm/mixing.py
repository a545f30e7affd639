"""Mixes the sources of a corpus to wanted sizes by entropy balancing.

Each document gets a rate, the mean number of its copies in the mix. Of all rates that give every source its wanted
number of words, entropy balancing takes those nearest to one copy of everything. They are ``exp(a * size)``, with one
number ``a`` for each source and an upper limit, so sources that shrink lose long documents first and no text is repeated
often. The numbers solve a convex problem by Newton steps, each one a Spark job over how many documents of a source
share a size. Rates are then rounded to whole copies, document by document in order of size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.texts import read_table, word_list
from claimflow.operators.ranking import positions
from claimflow.session import stored

#: Copies of a document at most, the wanted sizes' share of all words, and the sources' weights in turn.
LIMIT, SHARE, WEIGHTS = 2, 1.5, (5, 2, 1)
#: How far the mean size of a source may be from what is wanted.
TOLERANCE = 1e-5
#: Documents of one size and source that are rounded in one list; more are dealt to several lists.
LIST = 10_000
#: Places from which the rounding of a source may start; the one that comes nearest to the wanted size is taken.
STARTS = 64


def shared_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, limit: int = LIMIT) -> DataFrame:
    """Wanted words of each source: ``share`` of all words, dealt by weight.

    ``sizes`` has ``source`` and ``size``. The weights go to the sources in order of code points, null last, and repeat.
    No source gets more than ``limit`` times its size; what is left over is dealt again by weight. Returns ``source``,
    ``source_size`` and ``target``.
    """
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("_pos", F.lit(len(weights))).cast("int"))
    ranked = stored(positions(sources, [F.col("source").asc_nulls_last()]).withColumn("_weight", weight), "sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    most, level, full = F.col("source_size") * limit, 0.0, -1
    while True:
        is_full = most <= F.col("_weight") * level
        row = ranked.agg(F.count_if(is_full), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("_weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], max(level, (total * share - (row[1] or 0)) / row[2])
    return ranked.select("source", "source_size", F.least(most.cast("double"), F.col("_weight") * level).alias("target"))


def _rate(limit: int) -> Column:
    """Mean copies of a document, from its size and its source's exponent."""
    return F.when(F.col("target") >= F.col("source_size") * limit, F.lit(float(limit))).otherwise(
        F.when(F.col("target") > 0, F.least(F.lit(float(limit)), F.exp(F.col("exponent") * F.col("size")))).otherwise(0.0)
    )


def _exact(c: Column) -> Column:
    """A sum that doesn't depend on the order of its rows."""
    return F.sum(c.cast("decimal(38,9)")).cast("double")


def exponents(counts: DataFrame, targets: DataFrame, limit: int = LIMIT, tolerance: float = TOLERANCE) -> DataFrame:
    """Adds to ``targets`` the ``exponent`` that gives each source its wanted words.

    ``counts`` has ``source``, ``size`` and ``n``, the number of such documents. Each step joins the sources' exponents to
    these counts and moves them by Newton's rule on the logarithm of the words; a step that leaves the range known to hold
    the solution halves that range instead.
    """
    open_ = (F.col("target") > 0) & (F.col("target") < F.col("source_size") * limit)
    low = F.when(open_, F.least(F.lit(0.0), F.log(F.try_divide("target", "source_size"))))
    state = targets.select("source", "source_size", "target", F.lit(0.0).alias("exponent"), low.alias("low"), F.lit(math.log(limit)).alias("high"))
    while True:
        mine = state.withColumnRenamed("source", "_source")
        words = F.col("n") * F.col("size") * _rate(limit)
        sums = counts.join(mine, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source").agg(
            _exact(words).alias("words"), _exact(F.when(_rate(limit) < limit, words * F.col("size"))).alias("slope")
        )
        step = mine.join(sums.withColumnRenamed("_source", "_same"), F.col("_source").eqNullSafe(F.col("_same"))).withColumn("gap", F.log(F.try_divide("words", "target")))
        step = step.withColumns({
            "high": F.when(F.col("gap") > 0, F.col("exponent")).otherwise(F.col("high")),
            "low": F.when(F.col("gap") < 0, F.col("exponent")).otherwise(F.col("low")),
        })
        moved = F.col("exponent") - F.col("gap") * F.try_divide("words", "slope")
        inside = (moved > F.col("low")) & (moved < F.col("high"))
        done = ~open_ | (F.abs("gap") <= tolerance)
        new = F.when(done, F.col("exponent")).when(inside, moved).otherwise((F.col("low") + F.col("high")) / 2)
        left = Observation()
        step = step.observe(left, F.count_if(~done).alias("sources"))
        state = stored(step.select(F.col("_source").alias("source"), "source_size", "target", new.alias("exponent"), "low", "high"), "exponents")
        if not left.get["sources"]:
            return state.drop("low", "high")


def _copies(start: Column, rate: Column, first: Column, last: Column) -> Column:
    """Whole copies of the documents at the places ``first`` to ``last`` of a list whose running rate begins at ``start``."""
    return (F.floor(start + rate * last) - F.floor(start + rate * (first - 1))).cast("long")


def _start(before: Column) -> Column:
    """The part below one, with few enough binary places that whole rates add up exactly."""
    return F.floor((before - F.floor(before)) * (1 << 20)) / (1 << 20)


def mix(df: DataFrame, targets: DataFrame, limit: int = LIMIT, id_column: str = "doc_id") -> DataFrame:
    """Adds to each document its ``source_size``, its source's ``target``, its ``rate`` and the whole ``copies`` to take.

    ``df`` has ``id_column``, ``source`` and ``size`` (words, none null) and is read twice, so give it written; ``targets`` is
    as ``shared_targets`` returns it. No copies exceed ``limit``. Which documents get the extra copy depends on their ids and
    sizes alone, so reruns agree; of rows that share an id, any may get it. Empty documents count nothing, and an empty table
    gives an empty one. A window holds one row for each size in a source, or about ``LIST`` documents at most, however many a
    source has.
    """
    counts = stored(df.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    solved = exponents(counts, targets, limit).withColumnRenamed("source", "_source")
    longer = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rated = counts.join(solved, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("rate", _rate(limit))
    rated = rated.withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(longer), F.lit(0.0)))
    tries = rated.withColumn("_try", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1)))).withColumn("_at", _start(F.col("before") + F.col("_try") / STARTS))
    taken = tries.groupBy("source", "_try", "target").agg(F.sum(F.col("size") * _copies(F.col("_at"), F.col("rate"), F.lit(1), F.col("n"))).alias("_taken"))
    best = taken.groupBy(F.col("source").alias("_source")).agg(F.min(F.struct(F.abs(F.col("_taken") - F.col("target")), "_try"))["_try"].alias("_try"))
    cells = rated.join(best, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("size").alias("_size"), "n", "source_size", "target", "rate", (F.col("before") + F.col("_try") / STARTS).alias("_before")
    )
    cells = stored(cells, "rates")
    # Lists of one cell start at places spread evenly over a whole copy, so their roundings cancel out.
    lists = F.ceil(F.col("n") / LIST)
    dealt = df.join(cells, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).withColumn("_list", F.pmod(F.xxhash64(id_column), lists))
    place = F.row_number().over(Window.partitionBy("source", "size", "_list").orderBy(id_column))
    start = _start(F.col("_before") + F.col("_list") * ((math.sqrt(5) - 1) / 2))
    copies = dealt.withColumn("_place", place).withColumn("copies", _copies(start, F.col("rate"), F.col("_place"), F.col("_place")))
    return copies.select(*df.columns, "source_size", "target", "rate", "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes; a null text has none."""
    sizes = read_table(spark, folder, "documents").select("doc_id", "source", F.size(word_list("text")).cast("long").alias("size"))
    sizes = stored(sizes, "document-sizes")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix(sizes, shared_targets(sizes)).select("doc_id", "size", "source_size", "target", taken)
