"""Exact top-k search by inner product over integer vectors, largest impacts first.

A posting is one component of one vector; its impact is the component's size, quantised to a power of two. The index
keeps the postings of each impact together. Queries add up postings from the highest impact down. What is still to come
is bounded, so each vector's score is known within limits, and vectors that can't reach a query's k best drop out. Once
few are left, these are scored exactly; nothing stops a query but this proof.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.texts import read_table

#: Vectors and queries that meet in one step.
SHARD_ROWS, QUERY_ROWS = 4096, 1024
#: A query block stops adding impacts once this part of all pairs at most is still possible.
FEW = 0.05


def integer_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``v``: components times ``scale``, rounded down.

    Left out are null ids, and vectors that are null, empty or hold a null or non-finite component. Exact repeats of a
    row count once.
    """
    large = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    rows = df.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull()).where((F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True)))
    return rows.select(F.col(id_column).alias("id"), F.transform(large, lambda x: F.floor(x * scale)).alias("v")).distinct()


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors in blocks of at most ``size``: ``ids`` and ``matrix`` as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows >= size:
                yield block(held.slice(0, size))
                held = held.slice(size)
        if held is not None and held.num_rows:
            yield block(held)

    def block(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("id").to_numpy().astype(np.int64)
        lists = table.column("v").combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        matrix = np.zeros((len(ids), lengths.max()), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        return pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([matrix.tobytes()])], names=[f"{name}_ids", f"{name}_matrix"])

    return rows.mapInArrow(run, f"{name}_ids binary, {name}_matrix binary")


class ImpactIndex:
    """Vectors' components by quantised impact, the highest first."""

    def __init__(self, matrix: np.ndarray, number: type) -> None:
        self.matrix = matrix
        level = np.frexp(np.abs(matrix).astype(float))[1]  # 0 for 0, else 1 + floor(log2)
        #: (most that a later component can be, this segment's components, which components are still to come)
        self.segments = []
        for now in sorted(set(np.unique(level)) - {0}, reverse=True):
            later = (level < now) & (level > 0)
            most = int(np.abs(matrix[later]).max()) if later.any() else 0
            self.segments.append((most, np.where(level == now, matrix, 0).T.astype(number), later.T.astype(number)))

    def top(self, queries: np.ndarray, own: np.ndarray, k: int, number: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query: its number, and places and scores of all vectors that may be among its ``k`` best.

        ``own`` marks pairs that don't count.
        """
        sizes, signed = np.abs(queries).astype(number), queries.astype(number)
        total = np.zeros((len(queries), len(self.matrix)), number)
        possible = ~own
        for most, segment, later in self.segments:
            total += signed @ segment
            if not most:
                break
            slack = (sizes @ later) * most
            lower = np.where(own, -np.inf, total - slack)
            if lower.shape[1] > k:
                sure = np.partition(lower, lower.shape[1] - k, axis=1)[:, lower.shape[1] - k]
                possible = ~own & (total + slack >= sure[:, None])
            if possible.mean() <= FEW:
                break
        else:
            most = 0
        if not most and total.shape[1] > k:
            sure = np.partition(np.where(own, -np.inf, total), total.shape[1] - k, axis=1)[:, total.shape[1] - k]
            possible = ~own & (total >= sure[:, None])
        for q in range(len(queries)):
            places = np.flatnonzero(possible[q])
            yield q, places, self.matrix[places] @ queries[q]


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``v`` (see ``integer_vectors``). Ties go to the smaller id, a query's own id doesn't
    count, and shorter vectors end in zeros. Blocks of queries meet blocks of vectors, and each meeting gives ``k`` rows
    a query at most.
    """
    n_blocks = -(-queries.count() // QUERY_ROWS) or 1
    numbered = queries.repartition(n_blocks, "id")
    blocks = _packed(numbered, QUERY_ROWS, "query").withColumn("block", F.pmod(F.xxhash64("query_ids"), F.lit(n_blocks)))
    shards = _packed(vectors, SHARD_ROWS, "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    met = blocks.join(shards, "block").repartition("query_ids", "shard_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query, shard_ids, shard in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, shard_ids = np.frombuffer(query_ids, np.int64), np.frombuffer(shard_ids, np.int64)
                query, shard = np.frombuffer(query, np.int64).reshape(len(query_ids), -1), np.frombuffer(shard, np.int64).reshape(len(shard_ids), -1)
                width = min(query.shape[1], shard.shape[1])
                query, shard = query[:, :width], shard[:, :width]
                largest = float(np.abs(query).max(initial=0)) * float(np.abs(shard).max(initial=0)) * width * 4
                number = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
                own = query_ids[:, None] == shard_ids
                out = []
                for q, places, scores in ImpactIndex(shard, number).top(query, own, k, number):
                    best = np.lexsort((shard_ids[places], -scores))[:k]
                    out.append((np.full(len(best), query_ids[q]), shard_ids[places[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = met.select("query_ids", "query_matrix", "shard_ids", "shard_matrix").mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all vectors."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return search(vectors, vectors.where(F.col("id") % 50 == 0), 5)
