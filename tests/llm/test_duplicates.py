"""Near duplicates and repeated passages against plain pairwise searches. The texts are made up."""

import random

import pyarrow as pa
import pytest
import xxhash

from claimflow.llm import byte_dedup, passage_dedup, repeats, simhash
from claimflow.llm.components import connected_components


def roots(n, linked):
    root = list(range(n))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [find(k) for k in range(n)]


def test_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(k, k + 1) for k in range(400, 460)] + [(7, 7)]
    ends = {frozenset(e) for e in edges}
    expected = roots(500, lambda a, b: frozenset((a, b)) in ends)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(expected[k] == v for k, v in found.items())
    assert set(found) == {k for e in edges if e[0] != e[1] for k in e}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(simhash, "PART", 8)


def test_near_duplicates_equal_plain_comparison(spark, small_parts, tmp_path):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n", "One two", "one TWO", "x " * 5000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 400]))]
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(k, t, 0) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").write.parquet(f"{tmp_path}/documents.parquet")
    prints = [plain_fingerprint(t) for t in texts]
    expected = roots(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicate_components(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {k: (f"{p:016x}", expected[k]) for k, p in enumerate(prints)}
    kept = simhash.keep_one_of_each(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))


def test_keeping_one_of_repeated_and_null_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "other words are here now"), (None, None)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d e f"), (None, "other words are here now"), (None, None)]
    assert simhash.keep_one_of_each(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_repeats(texts, split, length, within):
    seen, out = set(), {}
    for k, text in texts:
        row = split((text or "").encode())
        hit, new = [False] * len(row), []
        for a in range(len(row) - length + 1):
            key = tuple(row[a : a + length])
            if key in seen:
                hit[a : a + length] = [True] * length
            elif within:
                seen.add(key)
            else:
                new.append(key)
        seen.update(new)
        edges = [a for a, (x, y) in enumerate(zip([False, *hit], [*hit, False])) if x != y]
        out[k] = edges
    return out


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize(
    ("find", "split", "within"), [(byte_dedup.repeated_bytes, lambda t: t, True), (passage_dedup.repeated_words, lambda t: t.split(), False)]
)
def test_repeats_equal_plain_search(spark, find, split, within, seed):
    rng = random.Random(seed)
    alphabet = ["a", "b", "é ", "c "][: rng.choice([2, 4])] if within else ["a ", "b\n", "cé ", "d\t "]
    parts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(5, 60))) for _ in range(12)]
    texts = [None, "", "a" * 300, "a " * 200, " "]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(8))) for _ in range(60)]
    rows = list(enumerate(texts))
    expected = plain_repeats(rows, split, 12, within)
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, repeated string").drop("repeated")
    assert {r["doc_id"]: r["repeated"] for r in find(df, 12).collect()} == expected


@pytest.mark.parametrize("size", [1 << 22, 100])
def test_new_windows_of_a_context_come_as_one_run(monkeypatch, size):
    monkeypatch.setattr(repeats, "MEETING_BYTES", size)
    rng = random.Random(5)
    # each made-up context has five bytes before and after its anchor, hence six windows of twelve bytes
    contexts = [(gram, k, 100, 5, bytes(rng.choices(b"ab", k=5)) + b"%7d" % gram + bytes(rng.choices(b"ab", k=5))) for gram in (3, 4) for k in range(60)]
    first = {}
    for gram, k, place, _, text in contexts:
        for a in range(6):
            first.setdefault(text[a : a + 12], (k, place + a))
    names = ["_gram", "_id", "_first", "_anchor", "_piece"]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*contexts[k : k + 20])], names=names) for k in range(0, 120, 20)]
    rows = [r for b in repeats.new_windows(iter(batches), repeats.byte_row, 12, True, byte_dedup.induced) for r in b.to_pylist()]
    least = {}
    for r in rows:
        least[r["_window"]] = min(least.get(r["_window"], (1 << 62, 0)), (r["_id"], r["_mark"]))
    places = repeats._unrolled(pa.array([[mark * 2] for _, mark in least.values()], pa.list_(pa.int64()))).to_pylist()
    assert sorted((k, p // 2) for (k, _), run in zip(least.values(), places) for p in run) == sorted(first.values())
    assert size == 100 or len(rows) < 0.7 * len(first)


def test_repeats_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_dedup.repeated_bytes(empty).count() == passage_dedup.repeated_words(empty).count() == 0
