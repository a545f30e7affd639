"""Removes every byte of a corpus that a long string covers which also stands earlier, by induced suffix sorting.

Only suffixes that begin at anchors are sorted outright. Any other suffix is one character before a sorted one, so its
order follows from that character and the other's rank, and the length of what it shares with its neighbour is one more
than theirs. Step by step, this sorts all suffixes that begin up to a string's length before an anchor. Strings of the
given length are equal if neighbours share that much. Spark's shuffle sorts and spills the tuples between tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimflow.llm.repeats import Meeting, byte_row, find_repeats, pairs
from claimflow.llm.texts import Texts, map_texts, read_table

LENGTH, GRAM = 100, 32


class _Least:
    """The smallest of any stretch of numbers, from tables of stretches whose lengths are powers of two."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.tables, width = [numbers], 1
        while 2 * width <= len(numbers):
            last = self.tables[-1]
            self.tables.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.zeros(len(first), self.tables[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.tables[k][first[own]], self.tables[k][last[own] + 1 - (1 << k)])
        return out


def induced(met: Meeting) -> np.ndarray:
    """Marks where strings of the window's length begin that no earlier context of the same anchor has."""
    data, bounds, length = met.texts.data, met.row.bounds, met.window
    new = np.zeros(len(data) + 1, bool)
    if not len(data):
        return new
    at = bounds[:-1] + met.anchor
    ahead = bounds[1:] - at
    width = -(-length // 8) * 8
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    right = padded[at[:, None] + np.arange(width)]
    right[np.arange(width) >= ahead[:, None]] = 0
    number = np.cumsum(np.diff(met.gram, prepend=met.gram[0]) != 0)
    order = np.lexsort((ahead, *right.view(">u8").astype(np.uint64).T[::-1], number))
    differs = right[order][1:] != right[order][:-1]
    common = np.where(differs.any(1), differs.argmax(1), width)
    common = np.minimum(common, np.minimum(ahead[order][1:], ahead[order][:-1]))
    common = np.concatenate([[0], np.where(np.diff(number[order]) == 0, common, 0)]).astype(np.int32)
    for back in range(int(met.anchor.max()) + 1):
        if back:
            rank = np.flatnonzero(met.anchor[order] >= back)
            owner = order[rank]
            key = number[owner] * 256 + data[at[owner] - back]
            step = np.argsort(key, kind="stable")
            same = np.diff(key[step]) == 0
            rank, least = rank[step], _Least(common)
            order, common = owner[step], np.zeros(len(step), np.int32)
            common[1:][same] = 1 + least.between(rank[:-1][same] + 1, rank[1:][same])
        long = ahead[order] + back >= length
        run = np.cumsum(common < length)[long]
        rows = order[long]  # rows are numbered by text id and place, so a run's smallest is its first
        earliest = np.lexsort((rows, run))
        earliest = earliest[np.diff(run[earliest], prepend=-1) != 0]
        new[at[rows[earliest]] - back] = True
    return new


def repeated_bytes(df: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``repeated``: spans of UTF-8 bytes covered by strings of ``length`` bytes that also start earlier.

    Earlier means in a text with a smaller id, or before in the same text. See ``find_repeats`` for odd rows.
    """
    return find_repeats(df, byte_row, length, min(GRAM, length // 2 + 1), True, induced, id_column, text)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of what is left of every document."""
    found = repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept_sha256": StringType()}

    def digest(texts: Texts) -> list[pa.Array]:
        rows = []
        for text, spans in zip(texts.strings(), pairs(texts, "repeated")):
            edges = [0, *spans, len(text)]
            kept = hashlib.sha256()
            for a, b in zip(edges[::2], edges[1::2]):
                kept.update(text[a:b])
            rows.append((len(text), sum(spans[1::2]) - sum(spans[::2]), len(spans) // 2, kept.hexdigest()))
        return [pa.array(c) for c in zip(*rows)]

    return map_texts(found, "text", StructType([StructField(n, t) for n, t in names.items()]), digest).select("doc_id", *names)
