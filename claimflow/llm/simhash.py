"""Near duplicates by SimHash fingerprints, compared as bit planes.

A fingerprint has 64 bits; texts link if theirs differ in few. Fingerprints are dealt to buckets by every choice of
two of ``radius + 2`` blocks of their bits: two fingerprints within the radius agree on two whole blocks at least, so
they meet in a bucket. In a bucket, plane ``p`` holds bit ``p`` of every fingerprint, 64 of them to a machine word.
Shifting a plane against itself compares each fingerprint with the one ``d`` places on; the differences of 64 pairs
are counted at once by carry-save adders, and words whose pairs have all left the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimflow.llm.components import connected_components
from claimflow.llm.texts import Texts, map_texts, read_table
from claimflow.session import ensure_checkpoint_dir

SHINGLE_WORDS, RADIUS = 4, 4
#: Fingerprints of one bucket that a task compares with each other; larger buckets are cut and all pairs of parts met.
PART = 1 << 14
BATCH = 1 << 17
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> bytes:
    """Eight bytes: each bit is 1 if it is set in over half the hashes of the word shingles; no words give zero."""
    words = text.lower().split()  # bytes: A-Z only, and ASCII white space
    if not words:
        return bytes(8)
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(line)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts, ends[width - 1 :] or ends[-1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits.sum(0, dtype=np.int32) * 2 > len(bits)).tobytes()


def with_fingerprints(df: DataFrame, text: str = "text", output: str = "fingerprint", width: int = SHINGLE_WORDS) -> DataFrame:
    """Adds each whole text's fingerprint as a signed long; null and empty texts get zero."""

    def work(texts: Texts) -> list[pa.Array]:
        return [pa.array(np.frombuffer(b"".join(fingerprint(t, width) for t in texts.strings()), ">i8").astype(np.int64))]

    return map_texts(df, text, StructType([StructField(output, LongType())]), work)


def near_pairs(values: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the place of the first one that it reaches by steps of up to ``radius`` differing bits.

    Values of a group stand together; only they are compared. The result has one link for each value, not for each
    pair, so groups of close values stay small.
    """
    n = len(values)
    root = np.arange(n)
    last = np.flatnonzero(np.append(groups[1:] != groups[:-1], True))
    left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(n)
    n_words = -(-n // 64)
    padded = np.zeros(n_words * 64, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    spare = n // 64 + 2
    planes = np.zeros((64, n_words + spare), np.uint64)
    planes[:, :n_words] = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    reach = np.zeros(n_words * 64, np.int64)
    reach[:n] = left
    furthest = reach.reshape(-1, 64).max(1)
    reach = reach.reshape(-1, 64)
    shift = 1
    while len(active := np.flatnonzero(furthest >= shift)):
        shifts = np.arange(shift, min(shift + max(1, 8192 // len(active)), int(furthest.max()) + 1))
        shift = int(shifts[-1]) + 1
        word = np.tile(active, len(shifts))
        by = np.repeat(shifts, len(active))
        valid = np.packbits(reach[word] >= by[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
        far = ~valid
        ones, twos, fours, eights = (np.zeros(len(word), np.uint64) for _ in range(4))
        for first in range(0, 64, 8):
            low, high = word + by // 64, word + by // 64 + 1
            r = (by % 64).astype(np.uint64)
            up = np.uint64(63) - r
            for plane in planes[first : first + 8]:
                carry = plane[word] ^ ((plane[low] >> r) | (plane[high] << up << np.uint64(1)))
                ones, carry = ones ^ carry, ones & carry
                twos, carry = twos ^ carry, twos & carry
                fours, carry = fours ^ carry, fours & carry
                far |= eights & carry
                eights ^= carry
            beyond = _above((ones, twos, fours, eights), radius) | far
            kept = beyond != FULL
            if first == 56 or not kept.all():
                word, by, far, ones, twos, fours, eights, beyond = (x[kept] for x in (word, by, far, ones, twos, fours, eights, beyond))
            if not len(word):
                break
        if len(word):
            row, lane = np.nonzero(np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            a = word[row] * 64 + lane
            _join(root, a, a + by[row])
    return root


def _above(counter: tuple[np.ndarray, ...], limit: int) -> np.ndarray:
    """Lanes whose binary counter, lowest bit first, is over ``limit``."""
    over, equal = np.zeros_like(counter[0]), np.full_like(counter[0], FULL)
    for k in reversed(range(len(counter))):
        if limit >> k & 1:
            equal = equal & counter[k]
        else:
            over = over | (equal & counter[k])
            equal = equal & ~counter[k]
    return over


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the sets that the pairs connect; each place points to the first of its set."""
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def _bucket_keys(value: str, radius: int) -> F.Column:
    """One key for each choice of two blocks: the choice's number and the bits of both blocks."""
    n = radius + 2
    edges = [64 * k // n for k in range(n + 1)]
    block = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(
        *(
            F.shiftleft(F.lit(k).cast("long"), 48).bitwiseOR(F.shiftleft(block[i], 24)).bitwiseOR(block[j])
            for k, (i, j) in enumerate(combinations(range(n), 2))
        )
    )


def links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct longs in ``value`` whenever chains of near ones do.

    ``radius`` is at most 14. A bucket over ``PART`` is cut into parts, and each pair of parts is met in a task of its own.
    """
    if not 0 <= radius <= 14:
        raise ValueError("the radius must be between 0 and 14")
    dealt = fingerprints.select("value", F.explode(_bucket_keys("value", radius)).alias("bucket"))
    sizes = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.least(own, k) * F.col("parts") + F.greatest(own, k))
    met = dealt.join(sizes, "bucket", "left").select(
        "value", "bucket", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(cells)).alias("cell")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: np.ndarray) -> pa.RecordBatch:
            new = np.append(True, (rows[1:, 1:] != rows[:-1, 1:]).any(1))
            group = np.cumsum(new)
            shared = np.bincount(group)[group] > 1
            values, group = rows[shared, 0], group[shared]
            root = near_pairs(values.view(np.uint64), group, radius) if len(values) else np.zeros(0, np.int64)
            moved = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], names=["a", "b"])

        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1))
            size += len(held[-1])
            if size < BATCH:
                continue
            rows = np.concatenate(held)
            same = (rows[:, 1:] == rows[-1, 1:]).all(1)
            cut = len(rows) - int(same[::-1].argmin()) if not same.all() else 0
            if cut:
                yield linked(rows[:cut])
            held, size = [rows[cut:]], len(rows) - cut
        if size:
            yield linked(np.concatenate(held))

    sorted_ = met.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    return sorted_.mapInArrow(compare, "a long, b long")


def components(df: DataFrame, id_column: str = "doc_id", fingerprint_column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint of ``df``: ``value``, ``component``, the smallest id that it reaches, and
    ``root``, which names the component whatever its ids.

    Null ids count only where a component has no other.
    """
    values = df.groupBy(F.col(fingerprint_column).alias("value")).agg(F.min(id_column).alias("least"))
    roots = connected_components(links(values.select("value"), radius))
    rooted = values.join(roots.withColumnRenamed("node", "value"), "value", "left").withColumn("root", F.coalesce("root", "value"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return rooted.join(least, "root").select("value", "component", "root")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document that near-duplicate links reach from it."""
    ensure_checkpoint_dir(spark)
    rows = with_fingerprints(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "fingerprint").checkpoint()
    found = components(rows)
    return rows.join(found, rows["fingerprint"] == found["value"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Keeps one row of each near-duplicate group, the one with the smallest id, whole and unchanged."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = with_fingerprints(docs.select(id_column, text), text, "value").select(F.col(id_column).alias("id"), "value").checkpoint()
    found = components(rows, "id", "value")
    first = rows.join(found, "value").where("id <=> component").groupBy("root").agg(F.min(F.struct("value", "id")).alias("first"))
    chosen = first.select(F.col("first.id").alias("_id"), F.col("first.value").alias("_value"))
    marked = with_fingerprints(docs, text, "_print").join(chosen, F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_print") == F.col("_value")), "left_semi")
    return marked.dropDuplicates([id_column, "_print"]).select(*docs.columns)
