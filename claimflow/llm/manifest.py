"""A Merkle tree over a dataset, and proofs that single rows belong to it.

Each row's hash is a leaf. The leaves of a group stand in a fixed order, and every ``WIDTH`` neighbours are hashed into the
node above them until one is left; the groups' last nodes form one more tree, whose top vouches for the whole dataset.
Nodes are kept by tree, level and place.

Proofs are made for many leaves at once. A stretch of neighbouring leaves can work out most nodes above it by itself. It
lists the places of those it can't, which are the fewest that suffice, fetches them with one join, and then builds the
proof of each leaf without looking anything up again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.texts import read_table
from claimflow.operators.ranking import positions
from claimflow.session import scratch_path, stored

WIDTH = 16
#: Leaves that are proven together: whole nodes of the third level.
STRETCH = WIDTH**3
#: The highest level that a tree can have.
MAX_LEVEL = 15
#: The number of the tree over the groups' own trees.
TOP = -1
NODES = "tree long, level int, place long, size long, hash string"


def row_hash(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows write the same bytes."""

    def written(c: Column) -> Column:
        text = c.cast("string")
        return F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(written, columns.values())), 256)


def placed(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds each leaf's ``tree`` (groups in order, null first), its ``place`` there, and the ``size`` of the tree.

    Rows are sorted over all tasks; a group's rows may lie in many of them. Their places follow from how many rows of the
    group lie in earlier tasks.
    """
    ranged = leaves.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "leaves")
    runs = ranged.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_run")).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = stored(runs.withColumns({"size": F.sum("_n").over(whole), "_before": before}), "runs")
    trees = positions(runs.select(F.col("_group").alias("_same")).distinct(), [F.col("_same").asc_nulls_first()])
    runs = runs.join(trees, F.col("_group").eqNullSafe(F.col("_same"))).select("_group", "_run", "_first", "_before", "size", F.col("_pos").alias("tree"))
    found = ranged.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_run")))
    return found.select(*leaves.columns, "tree", (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "size")


def grow(leaves: DataFrame, path: str) -> DataFrame:
    """Writes all nodes above ``leaves`` (``tree``, ``place``, ``size``, ``hash``) below ``path``; returns the trees' tops.

    A level holds at most a ``WIDTH``-th of the one below, and no more than ``WIDTH`` nodes meet in one group.
    """
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "hash")
    spark, number = leaves.sparkSession, 0
    while True:
        level.write.mode("append").parquet(f"{path}/{number}")
        level = spark.read.schema(NODES).parquet(f"{path}/{number}")
        if not level.where("size > 1").limit(1).count():
            break
        number += 1
        children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda c: c["hash"]), "")
        up = level.where("size > 1").groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"))
        level = up.agg(F.sha2(children, 256).alias("hash")).select("tree", F.lit(number).alias("level"), "place", "size", "hash")
    return spark.read.schema(NODES).parquet(*(f"{path}/{k}" for k in range(number + 1))).where("size = 1")


def missing(first: Column, last: Column, size: Column) -> Column:
    """Levels and places of the nodes that the leaves from ``first`` to ``last`` need from elsewhere to reach the top."""

    def at(level: Column) -> Column:
        width = F.pow(F.lit(WIDTH), level).cast("long")
        low, high, count = F.floor(first / width), F.floor(last / width), F.ceil(size / width)
        run, end = F.floor(low / WIDTH) * WIDTH, F.least(count, (F.floor(high / WIDTH) + 1) * WIDTH) - 1
        others = F.filter(F.sequence(run, end), lambda p: (p < low) | (p > high))
        return F.transform(F.filter(others, lambda p: count > 1), lambda p: F.struct(level.alias("level"), p.alias("place")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MAX_LEVEL)), at))


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def _climb(start: dict[int, bytes], size: int, fetched: dict[tuple[int, int], bytes]) -> tuple[list[dict[int, tuple[list[bytes], int]]], bytes]:
    """For each level, the run of nodes that each own node belongs to and its place there; and the top."""
    levels, own, level = [], start, 0
    while size > 1:
        here: dict[int, tuple[list[bytes], int]] = {}
        above: dict[int, bytes] = {}
        for run in sorted({p // WIDTH for p in own}):
            places = range(run * WIDTH, min(size, (run + 1) * WIDTH))
            hashes = [own[p] if p in own else fetched[level, p] for p in places]
            above[run] = _digest(b"".join(hashes))
            here |= {p: (hashes, p - places[0]) for p in places if p in own}
        levels.append(here)
        own, size, level = above, -(-size // WIDTH), level + 1
    return levels, next(iter(own.values()))


def prove(leaves: DataFrame, path: str, group_tops: DataFrame) -> DataFrame:
    """Adds to each leaf the ``subroot`` of its tree, the dataset's ``root``, its ``proof`` and the ``folded_root``.

    ``leaves`` has ``tree``, ``place``, ``size``, ``hash`` and ``presented``, the hash of the row as it is now. The proof is
    the text of all sibling hashes, level by level, left to right; folding ``presented`` with them gives the dataset's root
    if and only if the row is unchanged. ``path`` holds the nodes that ``grow`` wrote for the trees, and ``path``/top those
    for the tree over ``group_tops``.
    """
    spark = leaves.sparkSession
    trees = group_tops.groupBy().count().first()[0]
    sizes = leaves.where("place = 0").select("tree", "size")
    stretch = F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / STRETCH))).alias("stretch")
    stretches = sizes.select("tree", "size", stretch)
    first = F.col("stretch") * STRETCH
    below = missing(first, F.least(first + STRETCH, F.col("size")) - 1, F.col("size"))
    above = missing(F.col("tree"), F.col("tree"), F.lit(trees))
    wanted = stretches.select("tree", "stretch", F.inline(F.concat(
        F.transform(below, lambda n: F.struct(F.col("tree").alias("_of"), n["level"].alias("_level"), n["place"].alias("_place"))),
        F.transform(above, lambda n: F.struct(F.lit(TOP).cast("long").alias("_of"), n["level"].alias("_level"), n["place"].alias("_place"))),
    )))
    nodes = spark.read.schema(NODES).option("recursiveFileLookup", "true").parquet(path).select(F.col("tree").alias("_tree"), "level", "place", "hash")
    fetched = wanted.join(nodes, (F.col("_of") == F.col("_tree")) & (F.col("_level") == F.col("level")) & (F.col("_place") == F.col("place")))
    fetched = fetched.select(F.col("tree").alias("_for"), F.col("stretch").alias("_stretch"), "_of", "level", "place", "hash")
    names = [c for c in leaves.columns if c not in ("tree", "place", "size", "presented")]
    added = ["subroot", "root", "proof", "folded_root"]
    keyed = leaves.withColumn("stretch", F.floor(F.col("place") / STRETCH))

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        places = own["place"].to_pylist()
        tree, size = own["tree"][0].as_py(), own["size"][0].as_py()
        known: dict[bool, dict[tuple[int, int], bytes]] = {True: {}, False: {}}
        for of, level, place, found in zip(*(others[c].to_pylist() for c in ("_of", "level", "place", "hash"))):
            known[of == TOP][level, place] = found.encode()
        levels, subroot = _climb({p: h.encode() for p, h in zip(places, own["hash"].to_pylist())}, size, known[False])
        over, root = _climb({tree: subroot}, trees, known[True])
        proofs, folded = [], []
        for place, now in zip(places, own["presented"].to_pylist()):
            siblings, now = [], now.encode()
            for here, p in [(here, place // WIDTH**k) for k, here in enumerate(levels)] + [(here, tree // WIDTH**k) for k, here in enumerate(over)]:
                hashes, at = here[p]
                left, right = b"".join(hashes[:at]), b"".join(hashes[at + 1 :])
                siblings += left, right
                now = _digest(left + now + right)
            proofs.append(b"".join(siblings).decode())
            folded.append(now.decode())
        n = len(places)
        new = [pa.array([subroot.decode()] * n), pa.array([root.decode()] * n), pa.array(proofs, pa.string()), pa.array(folded)]
        return pa.table([own[c] for c in names] + new, names=names + added)

    types = {f.name: f.dataType.simpleString() for f in leaves.schema.fields}
    schema = ", ".join([f"`{c}` {types[c]}" for c in names] + [f"{c} string" for c in added])
    return keyed.groupBy("tree", "stretch").cogroup(fetched.groupBy("_for", "_stretch")).applyInArrow(expand, schema)


def proven(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Builds the tree over ``leaves`` and proves every one; see ``prove`` for the columns added.

    ``leaves`` has ``hash``, ``presented``, ``group`` and ``order``. Equal rows get neighbouring leaves. A null group is one
    of its own and comes first, as do null values of ``order``. An empty table gives an empty one.
    """
    path = scratch_path(leaves.sparkSession, "manifest")
    rows = stored(placed(leaves, group, [*order, "hash"]), "placed-leaves")
    tops = grow(rows, f"{path}/groups")
    count = tops.count()
    top = tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("size"), "hash")
    grow(top, f"{path}/top")
    return prove(rows, path, tops)


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proves every document by source, and shows that proofs fail for a fifth whose capital letters were made small."""
    documents = read_table(spark, folder, "documents")
    columns = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = row_hash(columns | {"text": F.translate("text", capitals, capitals.lower())})
    leaf = row_hash(columns)
    is_changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0) & F.coalesce(F.col("text").rlike("[A-Z]"), F.lit(False))
    leaves = documents.select("doc_id", "source", leaf.alias("hash"), F.when(is_changed, changed).alias("_changed"))
    leaves = stored(leaves, "row-hashes").select("doc_id", "source", "hash", F.coalesce("_changed", "hash").alias("presented"))
    found = proven(leaves, "source", ["doc_id"])
    return found.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
