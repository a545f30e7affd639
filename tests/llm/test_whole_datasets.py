"""Mixing, filter audits and manifests against plain versions. All rows are made up."""

import hashlib
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimflow.llm import filter_audit, manifest, mixing

SIZES = "doc_id long, source string, size long"


def test_targets_share_what_full_sources_leave(spark):
    rows = [(1, "a", 100), (2, "b", 1000), (3, "c", 50), (4, "d", 1000), (5, None, 10), (6, "e", 0)]
    found = {r["source"]: r["target"] for r in mixing.shared_targets(spark.createDataFrame(rows, SIZES)).collect()}
    # a, d weigh 5, b, e 2, c and null 1 and 1: all but b and d are full, which share the rest until d is full too.
    assert found["a"] == 200 and found["c"] == 100 and found["e"] == 0 and found[None] == 20
    assert found["d"] == 2000 and found["b"] == pytest.approx(2160 * 1.5 - 2320)
    assert mixing.shared_targets(spark.createDataFrame([], SIZES)).count() == 0


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LIST", 50)
    rng = random.Random(1)
    rows = [(k, rng.choice(["big", "big", "small", None]), int(rng.lognormvariate(4, 1.2))) for k in range(3000)]
    rows += [(k, "same", 7) for k in range(5000, 6000)] + [(None, "big", 3), (9000, "big", 90_000), (9001, "nothing", 0)]
    docs = spark.createDataFrame(rows, SIZES).withColumn("rate_", F.lit(1))
    words = Counter()
    for _, source, size in rows:
        words[source] += size
    wanted = {"big": 0.4, "small": 1.7, None: 1.0, "same": 0.3, "nothing": 2}
    targets = spark.createDataFrame([(s, words[s], float(words[s] * x)) for s, x in wanted.items()], "source string, source_size long, target double")
    found = mixing.mix(docs, targets).collect()
    assert len(found) == len(rows)
    taken, rates = Counter(), defaultdict(set)
    for row in found:
        assert row["copies"] in (math.floor(row["rate"]), math.ceil(row["rate"])) and row["copies"] <= 2
        taken[row["source"]] += row["copies"] * row["size"]
        if row["size"]:
            rates[row["source"]].add(round(math.log(row["rate"]) / row["size"], 6) if row["rate"] < 2 else None)
    for source, share in wanted.items():
        assert taken[source] == pytest.approx(words[source] * share, rel=0.02, abs=1)
    assert all(len(r - {None}) <= 1 for r in rates.values())  # one exponent for each source
    again = {(r["doc_id"], r["copies"]) for r in mixing.mix(docs.repartition(5), targets).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in found}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]), *(rng.choice([True, False, False, None]) for _ in range(4))) for _ in range(400)]
    df = spark.createDataFrame(rows, "part string, A boolean, B boolean, C boolean, good boolean")
    found = filter_audit.interactions(df, {c: F.col(c) for c in "ABC"}, "part", {"good_lost": F.col("good")}).collect()
    expected, values = {}, Counter()
    for part in ("x", "y", None):
        own = [({c for c, fails in zip("ABC", r[1:4]) if fails}, r[4]) for r in rows if r[0] == part]
        for order in map("".join, itertools.permutations("ABC")):
            alive = own
            for step, name in enumerate(order, 1):
                gone = [r for r in alive if name in r[0]]
                alive = [r for r in alive if name not in r[0]]
                failing = sum(name in r[0] for r in own)
                expected[part, order, step] = (len(alive), len(gone), failing - len(gone), sum(r[0] == {name} for r in own), sum(r[1] is True for r in gone))
                values[part, name] += len(gone)
    assert {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"]) for r in found} == expected
    assert all(r["shapley"] == values[r["part"], r["filter"]] for r in found)


def test_audit_with_fixed_pairs_and_without_rows(spark):
    lattice = filter_audit.Lattice(4, ((0, 1), (2, 1)))
    orders = [o for o in itertools.permutations(range(4)) if o.index(0) < o.index(1) > o.index(2)]
    assert sorted([f for _, f in o] for o in lattice.orders()) == sorted(map(list, orders))
    assert lattice.leaving[0] == lattice.reaching[-1] == len(orders)
    with pytest.raises(ValueError):
        filter_audit.Lattice(2, ((0, 1), (1, 0)))
    empty = spark.createDataFrame([], "part string, A boolean")
    assert filter_audit.interactions(empty, {"A": F.col("A")}, "part", {}).count() == 0


def test_copies_are_those_after_the_smallest_id(spark):
    df = spark.createDataFrame([(3, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "b"), (4, "")], "doc_id long, t string")
    assert sorted((r["doc_id"] or 0, r["is_copy"]) for r in filter_audit.is_copy(df, "t", "doc_id").collect()) == [
        (0, False), (1, False), (1, False), (2, True), (3, True), (4, False)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree and each leaf's siblings, as text before and after it on every level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k : k + 16])) for k in range(0, len(levels[-1]), 16)])
    paths = []
    for k in range(len(leaves)):
        path = []
        for level in levels[:-1]:
            run = level[k // 16 * 16 : k // 16 * 16 + 16]
            path.append(("".join(run[: k % 16]), "".join(run[k % 16 + 1 :])))
            k //= 16
        paths.append(path)
    return levels[-1][0], paths


@pytest.mark.parametrize("stretch", [16, 256, 4096])
def test_proofs_equal_plain_trees(spark, monkeypatch, stretch):
    monkeypatch.setattr(manifest, "STRETCH", stretch)
    groups = {None: 3, "": 1, "a": 700, "b": 17, "é": 257} | {f"s{k}": 1 for k in range(14)}
    rows = [(n, g, sha(f"{g} {n}"), sha("changed" if n % 5 == 0 else f"{g} {n}"), "extra") for g, size in groups.items() for n in range(size)]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "n long, g string, hash string, presented string, root_ string").repartition(7)
    found = {(r["g"], r["n"]): r for r in manifest.proven(df, "g", ["n"]).collect()}
    assert len(found) == len(rows)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([sha(f"{g} {n}") for n in range(groups[g])]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    for place, g in enumerate(order):
        for n, path in enumerate(trees[g][1]):
            row, path = found[g, n], path + tops[place]
            now = row["hash"]
            for left, right in path:
                now = sha(left + now + right)
            assert row["root"] == root == now and row["subroot"] == trees[g][0]
            assert row["proof"] == "".join(left + right for left, right in path)
            assert (row["folded_root"] == root) == (n % 5 != 0)


def test_manifests_of_repeated_single_and_no_rows(spark):
    schema = "n long, g string, hash string, presented string"
    assert manifest.proven(spark.createDataFrame([], schema), "g", ["n"]).count() == 0
    alone = manifest.proven(spark.createDataFrame([(None, None, sha("x"), sha("x"))], schema), "g", ["n"]).first()
    assert alone["root"] == alone["hash"] == alone["folded_root"] and alone["proof"] == ""
    twice = manifest.proven(spark.createDataFrame([(1, "a", sha("x"), sha("x"))] * 2, schema), "g", ["n"]).collect()
    assert [r["folded_root"] for r in twice] == [sha(sha("x") * 2)] * 2


def test_row_hash_tells_nulls_and_lengths_apart(spark):
    df = spark.createDataFrame([(None, "é"), ("-", ""), ("", "-")], "a string, b string")
    found = [r[0] for r in df.select(manifest.row_hash({"a": F.col("a"), "b": F.col("b")})).collect()]
    assert found == [sha("-2:é"), sha("1:-0:"), sha("0:1:-")]
