"""Texts of Arrow batches as flat byte arrays, and helpers to map them without losing columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that one vectorised step handles; a longer text is handled alone and whole. A step's arrays take many times
#: this, in each Python worker.
STEP_BYTES = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_list(text: str) -> Column:
    """The words of a text between ASCII white space; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")


@dataclass
class Texts:
    """Some rows of a batch with their texts as UTF-8 in one array; null is empty."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> Iterator[bytes]:
        whole = self.data.tobytes()
        bounds = self.offsets.tolist()
        return (whole[a:b] for a, b in zip(bounds, bounds[1:]))


def steps(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES) -> Iterator[Texts]:
    """Cuts a batch into runs of rows with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    values = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()), b"")
    _, places, content = values.buffers()
    bounds = np.frombuffer(places, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(values))
        yield Texts(batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def _by_batch(batches: Iterator[pa.RecordBatch], work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``work`` makes of each batch. Arrow's spare memory is given back each time, since workers stay when tasks end."""
    for batch in batches:
        yield from work(batch)
        del batch
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, column: str, added: StructType, work: Callable[[Texts], list[pa.Array]], limit: int = STEP_BYTES
) -> DataFrame:
    """Adds the columns ``added``, which ``work`` computes from the texts; columns of the same names are replaced."""
    taken = {name.lower() for name in added.names}
    kept = [c for c in df.columns if c.lower() not in taken or c == column]
    source = df.select(*(F.col(f"`{c}`") for c in kept))
    out_names = [c for c in kept if c.lower() not in taken]
    schema = StructType([source.schema[c] for c in out_names] + list(added.fields))
    types = [field.type for field in to_arrow_schema(added)]

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in steps(batch, column, limit):
            new = [a if a.type == t else a.cast(t) for a, t in zip(work(texts), types)]
            old = [texts.rows.column(texts.rows.schema.get_field_index(c)) for c in out_names]
            yield pa.RecordBatch.from_arrays(old + new, names=out_names + list(added.names))

    return source.mapInArrow(lambda batches: _by_batch(batches, run), schema)


def gather(df: DataFrame, column: str, schema: StructType, work: Callable[[Texts], list[np.ndarray]], limit: int = STEP_BYTES) -> DataFrame:
    """Rows of ``schema`` that ``work`` finds in the texts, any number for each."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in steps(batch, column, limit):
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in work(texts)], names=schema.names)

    return df.mapInArrow(lambda batches: _by_batch(batches, run), schema)
