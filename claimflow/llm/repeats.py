"""Finds stretches of texts that repeat elsewhere, exactly, without comparing texts in pairs.

A text is a row of symbols: its bytes, or hashes of its words. A window is ``window`` symbols in a row; it is repeated
if the same symbols also stand at an earlier place. Every window has one anchor, the run of ``gram`` symbols in it with
the smallest hash, so equal windows have equal anchors at equal places. Neighbouring windows share anchors, which cuts
what must be shuffled to a few rows for each hundred symbols:

1. All windows of an anchor together are its context. Of equal contexts, the first place is kept.
2. Where one anchor has several contexts, these may still share some windows. The first places of these contexts meet,
   sorted by anchor, and the caller's method finds which of their windows are new. All contexts of an anchor meet at
   once, so a run of new windows in one context is a single row. Only a very long list is met in parts; so that windows
   of several parts count once, each of its new windows is a row of its own, and the first place is kept.
3. Each text learns which of its contexts and windows come first. All others are repeated.

Both groupings only keep minima and are combined before each shuffle, so passages that very many texts share stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from claimflow.llm.texts import Texts, gather, map_texts, steps

#: Bits for a place in one block of windows; longer texts take several blocks.
PLACE_BITS = 23
BLOCK = 1 << 19
#: Bits for the number of windows in a run, which never leaves its block.
RUN_BITS = 20
#: Bytes of texts that one step handles; what it works out takes some hundred times as much memory.
STEP = 1 << 19
BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit number over all bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


class Hashes:
    """Hashes of any runs of a row of symbols, from sums over its beginnings."""

    def __init__(self, symbols: np.ndarray, base: int) -> None:
        known = _powers.get(base)
        if known is None or len(known[0]) < len(symbols) + 1:
            size = max(len(symbols) + 1, 1 << 16)
            steps = np.full((2, size), 1, np.uint64)
            steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 1 << 64)
            known = _powers[base] = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
        self.back = known[1]
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * known[0][: len(symbols)], out=self.sums[1:])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[first]) * self.back[first])

    def every(self, width: int) -> np.ndarray:
        """The hash of the ``width`` symbols from each place."""
        n = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:n]) * self.back[:n])


@dataclass
class Row:
    """Symbols of several texts in a row, and where each text begins and the last ends."""

    symbols: np.ndarray | ByteSymbols
    bounds: np.ndarray


BYTE_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class ByteSymbols:
    """Symbols of bytes, worked out for one slice at a time."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data

    def __len__(self) -> int:
        return len(self.data)

    def __getitem__(self, part: slice) -> np.ndarray:
        return BYTE_SYMBOLS[self.data[part]]


def byte_row(texts: Texts) -> Row:
    return Row(ByteSymbols(texts.data), texts.offsets)


def word_places(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word (white space is ASCII), and the number of the first word of each text."""
    solid = np.ones(len(texts.data) + 2, bool)
    solid[[0, -1]] = False
    solid[1:-1] = ~((texts.data == 32) | ((texts.data >= 9) & (texts.data <= 13)))
    starts = solid[1:-1] & ~solid[:-2]
    inner = texts.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(texts.data))]
    cut = inner[solid[inner + 1] & solid[inner]]  # words that touch across two texts
    starts[cut] = True
    first = np.flatnonzero(starts)
    end = np.sort(np.concatenate([np.flatnonzero(solid[1:-1] & ~solid[2:]) + 1, np.unique(cut)]))
    return first, end, np.searchsorted(first, texts.offsets)


def word_row(texts: Texts) -> Row:
    first, end, bounds = word_places(texts)
    symbols = np.zeros(len(first), np.uint64)
    low = 0
    while low < len(first):  # a few MB at a time
        high = max(low + 1, int(np.searchsorted(end, first[low] + BLOCK, "right")))
        from_, to = first[low], end[high - 1]
        symbols[low:high] = Hashes(BYTE_SYMBOLS[texts.data[from_:to]], BASE).of(first[low:high] - from_, end[low:high] - from_)
        low = high
    return Row(symbols, bounds)


@dataclass
class Contexts:
    """For each anchor: its text, its first and last window's places in the row, and hashes of anchor and context."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray
    context: np.ndarray
    anchor: np.ndarray


@dataclass
class Meeting:
    """Contexts that share anchors, sorted by anchor, text id and place, as texts and as a row of symbols."""

    texts: Texts
    row: Row
    gram: np.ndarray
    ids: np.ndarray
    anchor: np.ndarray
    window: int


#: Finds which places of a meeting's row begin a window that no earlier context has.
Resolve = Callable[[Meeting], np.ndarray]
#: Bytes of contexts that meet at once; only a longer list for one anchor is cut.
MEETING_BYTES = 1 << 22


def contexts_of(row: Row, window: int, gram: int) -> Contexts:
    """Groups all windows that stay inside one text by their anchors."""
    found: list[tuple[np.ndarray, ...]] = []
    for begin in range(0, max(len(row.symbols) - window + 1, 0), BLOCK):
        symbols = row.symbols[begin : begin + BLOCK + window - 1]
        if len(symbols) < window:
            break
        low, high = np.searchsorted(row.bounds, [begin + 1, begin + len(symbols)])
        ends = np.minimum(row.bounds[low : high + 1], begin + len(symbols)) - begin
        inside = np.zeros(len(symbols) + 1, np.int8)
        begins = np.concatenate([[0], ends[:-1]])
        roomy = ends - begins >= window
        inside[begins[roomy]] += 1
        inside[ends[roomy] - window + 1] -= 1
        valid = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
        if not len(valid):
            continue
        sums = Hashes(symbols, BASE)
        grams = sums.every(gram)
        least = (grams & np.uint64(-(1 << PLACE_BITS) & (1 << 64) - 1)) | np.arange(len(grams), dtype=np.uint64)
        span, width = window - gram + 1, 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)[valid]
        new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        first, last = valid[new], valid[np.append(new[1:], len(valid)) - 1]
        anchor = place[new]
        context = mixed(Hashes(symbols, OTHER_BASE).of(first, last + window) ^ ((anchor - first) * 1000003 + (last - first)).astype(np.uint64))
        text = np.searchsorted(row.bounds, first + begin, "right") - 1
        found.append((text, first + begin, last + begin, grams[anchor], context, anchor - first))
    if not found:
        return Contexts(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64)))
    return Contexts(*map(np.concatenate, zip(*found)))


def _ids(texts: Texts) -> np.ndarray:
    return texts.rows.column(texts.rows.schema.get_field_index("_id")).to_numpy(zero_copy_only=False).astype(np.int64)


def _earliest(keys: np.ndarray, ids: np.ndarray, marks: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
    """One row for each key: the one with the smallest id and mark."""
    order = np.lexsort((marks, ids, keys))
    order = order[np.concatenate([[True], keys[order][1:] != keys[order][:-1]])] if len(order) else order
    return [x[order].astype(np.int64) if x.dtype != np.uint64 else x[order].view(np.int64) for x in (keys, ids, marks, *more)]


def _even(hashes: np.ndarray) -> np.ndarray:
    """Hashes as marks: half their value, so that a mark and a flag fit a long."""
    return (hashes >> np.uint64(2)).astype(np.int64)


def _contains(lists: pa.Array, text: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which marks are in their texts' lists of ``2 * mark + flag``, and the flags there."""
    lengths = np.array([n or 0 for n in lists.value_lengths().to_pylist()])
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(known) or not len(marks):
        return np.zeros(len(marks), bool), np.zeros(len(marks), bool)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((known, owner))
    known = known[order]
    bounds = np.cumsum([0, *lengths])
    there, flag = np.zeros(len(marks), bool), np.zeros(len(marks), bool)
    edges = np.searchsorted(text, np.arange(len(lengths) + 1))
    for k in range(len(lengths)):
        own, asked = known[bounds[k] : bounds[k + 1]], marks[edges[k] : edges[k + 1]]
        if len(own) and len(asked):
            at = np.minimum(np.searchsorted(own, asked * 2), len(own) - 1)
            there[edges[k] : edges[k + 1]] = own[at] >> 1 == asked
            flag[edges[k] : edges[k + 1]] = own[at] & 1 == 1
    return there, flag


def _window_hashes(row: Row, place: np.ndarray, window: int) -> np.ndarray:
    hashes = np.zeros(len(place), np.uint64)
    low = 0
    while low < len(place):
        high = int(np.searchsorted(place, place[low] + BLOCK, "right"))
        begin, end = place[low], place[high - 1] + window
        hashes[low:high] = Hashes(row.symbols[begin:end], OTHER_BASE).of(place[low:high] - begin, place[low:high] - begin + window)
        low = high
    return hashes


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int | None]]:
    """Joins sorted batches into parts of about ``MEETING_BYTES`` that end with an anchor, if its list isn't longer.

    With each part comes the last anchor whose list was cut.
    """
    held: list[pa.RecordBatch] = []
    shared = None
    size = 0
    for batch in batches:
        for k in range(0, batch.num_rows, 10_000):
            part = batch.slice(k, 10_000)
            held.append(part)
            size += part.nbytes
            if size < MEETING_BYTES:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            gram = table.column("_gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if not cut and size >= 4 * MEETING_BYTES:
                cut, shared = len(gram), int(gram[0])
            if cut:
                yield table.slice(0, cut).combine_chunks().to_batches()[0], shared
            held = table.slice(cut).combine_chunks().to_batches() if cut < len(gram) else []
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0], shared


def new_windows(
    batches: Iterator[pa.RecordBatch], row_of: Callable[[Texts], Row], window: int, within: bool, resolve: Resolve
) -> Iterator[pa.RecordBatch]:
    """Hash, text id and mark of the new windows among contexts that come sorted by anchor, text id and place.

    If ``within``, a row stands for a run of windows: its mark is the first one's place, followed by ``RUN_BITS`` for
    their number.
    """
    for batch, shared in _meetings(batches):
        for texts in steps(batch, "_piece", 1 << 40):
            gram, ids, firsts, anchor = (texts.rows.column(k).to_numpy() for k in range(4))
            row = row_of(texts)
            place = np.flatnonzero(resolve(Meeting(texts, row, gram, ids, anchor, window)))
            owner = np.searchsorted(row.bounds, place, "right") - 1
            if within:
                alone = gram[owner] == shared if shared is not None else np.zeros(len(place), bool)
                begins = np.flatnonzero(alone | (np.diff(place, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
                count = np.diff(begins, append=len(place))
                place, owner = place[begins], owner[begins]
                marks = (firsts[owner] + place - row.bounds[owner] << RUN_BITS) + count
            hashes = _window_hashes(row, place, window)
            if not within:
                marks = _even(hashes)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in _earliest(hashes, ids[owner], marks)], names=["_window", "_id", "_mark"])


def _unrolled(lists: pa.Array) -> pa.Array:
    """Lists of runs of windows as lists of each window's place, all with a flag of 0."""
    runs = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) >> 1
    count = runs & ((1 << RUN_BITS) - 1)
    ends = np.cumsum(count)
    places = np.repeat((runs >> RUN_BITS) - ends + count, count) + np.arange(count.sum())
    bounds = np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())])
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends)[bounds], pa.int32()), pa.array(places * 2))


def find_repeats(
    df: DataFrame,
    row_of: Callable[[Texts], Row],
    window: int,
    gram: int,
    within: bool,
    resolve: Resolve,
    id_column: str = "doc_id",
    text: str = "text",
    output: str = "repeated",
) -> DataFrame:
    """Adds the spans of each text that repeated windows cover: first symbol and end (exclusive) of each span in turn.

    A window is repeated if it also stands in a text with a smaller id or, if ``within``, earlier in the same text. Null
    ids count as the smallest. ``resolve`` finds the new windows among contexts that share anchors. Rows that share an id never make each other's windows repeated. Null texts and those
    shorter than a window have no spans. ``df`` is read twice.
    """
    lowest = -(1 << 63)
    keyed = df.withColumn("_id", F.coalesce(F.col(id_column).cast("long"), F.lit(lowest)))
    long = lambda *names: StructType([StructField(n, LongType()) for n in names])

    def contexts(texts: Texts) -> list[np.ndarray]:
        found = contexts_of(row_of(texts), window, gram)
        marks = found.first - _starts(texts, found.text) if within else _even(found.context)
        return _earliest(found.context, _ids(texts)[found.text], marks, found.gram)

    def _starts(texts: Texts, text_of: np.ndarray) -> np.ndarray:
        return bounds_of(texts)[text_of]

    def bounds_of(texts: Texts) -> np.ndarray:
        return texts.offsets if row_of is byte_row else word_places(texts)[2]

    def listed(first: DataFrame, flag, name: str) -> DataFrame:
        return first.groupBy(F.col("f._id").alias("_id")).agg(F.collect_list(F.col("f._mark") * 2 + flag).alias(name))

    place = F.min(F.struct("_id", "_mark")).alias("f")
    found = gather(keyed.select("_id", text), text, long("_context", "_id", "_mark", "_gram"), contexts, STEP)
    one = Window.partitionBy("_gram")
    first = found.repartition("_gram").groupBy("_gram", "_context").agg(place)
    several = F.min("_context").over(one) != F.max("_context").over(one)
    known = listed(first.select("f", several.cast("long").alias("s")), F.col("s"), "_contexts")

    def opened(texts: Texts) -> list[pa.Array]:
        row = row_of(texts)
        found, marks = seen(texts, row)
        there, flag = _contains(texts.rows.column("_contexts"), found.text, marks)
        chosen = there & flag
        first, end = (found.first[chosen], found.last[chosen] + window - 1)
        if row_of is word_row:
            starts, ends, _ = word_places(texts)
            begin, close = starts[first], ends[end]
        else:
            begin, close = first, end + 1
        content = texts.data.tobytes()
        owner = found.text[chosen]
        pieces = pa.array([content[a:b] for a, b in zip(begin.tolist(), close.tolist())], pa.binary())
        return [found.gram[chosen].view(np.int64), _ids(texts)[owner], first - row.bounds[owner], found.anchor[chosen], pieces]

    def seen(texts: Texts, row: Row) -> tuple[Contexts, np.ndarray]:
        found = contexts_of(row, window, gram)
        return found, found.first - row.bounds[found.text] if within else _even(found.context)

    def each_window(row: Row, found: Contexts, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, count = found.first[chosen], (found.last - found.first + 1)[chosen]
        place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        hashes = _window_hashes(row, place, window)
        return np.repeat(found.text[chosen], count), place, hashes

    # both uses read all columns, so the texts are shuffled once
    joined = keyed.join(known, "_id", "left")
    schema = StructType([*long("_gram", "_id", "_first", "_anchor").fields, StructField("_piece", BinaryType())])
    met = gather(joined, text, schema, opened, STEP).repartition("_gram").sortWithinPartitions("_gram", "_id", "_first")

    new = met.mapInArrow(lambda batches: new_windows(batches, row_of, window, within, resolve), long("_window", "_id", "_mark"))
    firsts = listed(new.groupBy("_window").agg(place), F.lit(0), "_windows")

    def spans(texts: Texts) -> list[pa.Array]:
        row = row_of(texts)
        found, marks = seen(texts, row)
        there, flag = _contains(texts.rows.column("_contexts"), found.text, marks)
        text_of, place, hashes = each_window(row, found, there & flag)
        known = texts.rows.column("_windows")
        new, _ = _contains(_unrolled(known) if within else known, text_of, place - row.bounds[text_of] if within else _even(hashes))
        begin = np.concatenate([found.first[~there], place[~new]])
        end = np.concatenate([found.last[~there], place[~new]]) + window
        text_of = np.concatenate([found.text[~there], text_of[~new]])
        order = np.argsort(begin, kind="stable")
        begin, end, text_of = begin[order], end[order], text_of[order]
        reach = np.maximum.accumulate(end) if len(end) else end
        fresh = np.flatnonzero(np.concatenate([[True], (begin[1:] > reach[:-1]) | (text_of[1:] != text_of[:-1])])) if len(end) else end
        last = np.append(fresh[1:], len(end)) - 1 if len(end) else end
        owner = text_of[fresh]
        pairs = np.stack([begin[fresh] - row.bounds[owner], reach[last] - row.bounds[owner]], 1).ravel() if len(end) else np.zeros(0, np.int64)
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)) * 2
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pairs, pa.int64()))]

    whole = joined.join(firsts, "_id", "left")
    return map_texts(whole, text, StructType([StructField(output, ArrayType(LongType()))]), spans, STEP).drop("_id", "_contexts", "_windows")


def pairs(texts: Texts, column: str) -> list[list[int]]:
    """Spans of each text as a flat list."""
    return [x or [] for x in texts.rows.column(texts.rows.schema.get_field_index(column)).to_pylist()]
