"""Shows what each text filter removes, and how that depends on the order in which the filters run.

A set of filters that have run is a state, and running one more leads to another state. The number of orders that pass
through such a step follows from counting the ways to its first state forwards and from its second one backwards. Documents
are reduced to counts by the set of filters they fail; each step's counts are then worked out once, weighed by the number of
orders for the filters' Shapley values, and read again by every order that takes the step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.texts import read_table, word_list
from claimflow.session import stored


class Lattice:
    """The states that some order of ``n`` filters passes; ``precedes`` names pairs of which the first must run earlier."""

    def __init__(self, n: int, precedes: tuple[tuple[int, int], ...] = ()) -> None:
        self.n = n
        needs = [sum(1 << a for a, b in set(precedes) if b == f) for f in range(n)]
        self.steps = [(s, f) for s in range(1 << n) for f in range(n) if not s >> f & 1 and s & needs[f] == needs[f]]
        self.reaching, self.leaving = [1] + [0] * ((1 << n) - 1), [0] * ((1 << n) - 1) + [1]
        for s, f in self.steps:
            self.reaching[s | 1 << f] += self.reaching[s]
        for s, f in reversed(self.steps):
            self.leaving[s] += self.leaving[s | 1 << f]
        if not self.leaving[0]:
            raise ValueError("no order of the filters satisfies all pairs")

    def orders(self) -> list[list[tuple[int, int]]]:
        """Every order as its steps."""
        found: list[list[tuple[int, int]]] = [[]]
        for _ in range(self.n):
            found = [o + [(s, f)] for o in found for s, f in self.steps if s == (o[-1][0] | 1 << o[-1][1] if o else 0)]
        return found


def interactions(df: DataFrame, filters: dict[str, Column], part: str, lost: dict[str, Column], precedes: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """What every order of ``filters`` does at each step, for each ``part`` of the rows.

    ``filters`` maps names to conditions under which a row fails; a null condition passes. ``lost`` maps names of columns to
    marks of rows whose loss is to be counted. Returns ``part``, ``filter_order`` (names joined), ``step`` from 1,
    ``filter``, ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed before), ``unique_fails``
    (failing this filter alone), the ``lost`` marks among the removed, and ``shapley``: the removed, summed over all orders.
    Each part has a row for every order and step, and a null part is one of its own. An empty table gives no rows. The result
    has a row for each order, so a handful of filters is the limit.
    """
    names = list(filters)
    lattice = Lattice(len(names), tuple((names.index(a), names.index(b)) for a, b in precedes))
    fails = reduce(Column.bitwiseOR, [F.when(c, 1 << k).otherwise(0) for k, c in enumerate(filters.values())])
    rows = df.select(F.col(part).alias("part"), fails.alias("_fails"), *(c.alias(name) for name, c in lost.items()))
    counts = rows.groupBy("part", "_fails").agg(F.count("*").alias("_n"), *(F.count_if(name).alias(name) for name in lost))

    # One number stands for a step: the state before it times the number of filters, plus the filter.
    known = {s * lattice.n + f: lattice.reaching[s] * lattice.leaving[s | 1 << f] for s, f in lattice.steps}
    steps = counts.withColumn("_step", F.explode(F.lit(list(known))))
    state, bit = F.floor(F.col("_step") / lattice.n).cast("int"), F.call_function("shiftleft", F.lit(1), (F.col("_step") % lattice.n).cast("int"))
    early, own = F.col("_fails").bitwiseAND(state) != 0, F.col("_fails").bitwiseAND(bit) != 0

    def number(condition: Column, of: str = "_n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    steps = steps.groupBy("part", "_step").agg(
        number(~early & ~own).alias("kept"),
        number(~early & own).alias("removed"),
        number(early & own).alias("redundant"),
        number(F.col("_fails") == bit).alias("unique_fails"),
        *(number(~early & own, name).alias(name) for name in lost),
    )
    steps = stored(steps, "filter-steps")  # at most one row for each part and step

    spark = df.sparkSession
    weights = spark.createDataFrame([(k, k % lattice.n, n) for k, n in known.items()], "_step int, _filter int, _orders long")
    values = steps.join(F.broadcast(weights), "_step").groupBy(F.col("part").alias("_part"), "_filter").agg(F.sum(F.col("removed") * F.col("_orders")).alias("shapley"))
    walks = [("".join(names[f] for _, f in o), k, names[f], f, s * lattice.n + f) for o in lattice.orders() for k, (s, f) in enumerate(o, 1)]
    walks = spark.createDataFrame(walks, "filter_order string, step int, filter string, _filter int, _step int")
    out = steps.join(F.broadcast(walks), "_step")
    out = out.join(values.withColumnRenamed("_filter", "_same"), F.col("part").eqNullSafe(F.col("_part")) & (F.col("_filter") == F.col("_same")))
    return out.select("part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")


def is_copy(df: DataFrame, text: str, id_column: str) -> DataFrame:
    """Adds ``is_copy``: whether a row with a smaller id has the same value in ``text``.

    Only the smallest id of each value is kept in the grouping, and it finds its row by its id, so values that very many rows
    share stay cheap. A null id counts as the smallest.
    """
    own = F.coalesce(F.col(id_column), F.lit(-(1 << 63)))
    first = df.groupBy(text).agg(F.min(own).alias("_first")).select("_first").distinct()
    return df.withColumn("_own", own).join(first, F.col("_own") == F.col("_first"), "left").withColumn("is_copy", F.col("_first").isNull()).drop("_own", "_first")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents by source: short, repetitive, shouting, full of signs, and copied texts."""
    text, words = F.coalesce("text", F.lit("")), F.col("_words")
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text").withColumn("_words", word_list("text"))
    facts = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        F.sha2(text, 256).alias("digest"),
        (F.size(words) < 200).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text)).alias("C"),
        text.rlike(r"[#$%&*|]").alias("D"),
    )
    facts = is_copy(stored(facts, "filter-facts"), "digest", "doc_id")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    marked = facts.join(labels, "doc_id", "left")
    filters = {name: F.col(name) for name in "ABCD"} | {"E": F.col("is_copy")}
    return interactions(marked, filters, "source", {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
