"""Finds and removes passages of test items in training texts, with a suffix automaton of the items.

The automaton accepts every run of words of every item. Training words stream through it; it keeps the longest run
that ends at each word, so a hit is known as soon as its last word is read. Words are lower-cased runs of letters and
digits (any character beyond ASCII counts as a letter).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from claimflow.llm.automaton import SuffixAutomaton
from claimflow.llm.texts import Texts, map_texts, read_table

WINDOW = 10
#: Words of items that one automaton holds; more items make more automata, which texts pass one after another.
SHARD_WORDS = 500_000
#: A text is dropped whole if more than this part of its words is hit.
MAX_COVERAGE = 0.5

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class Automaton(SuffixAutomaton):
    """Suffix automaton over the words of items, with the windows that count as hits."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW) -> None:
        super().__init__()
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items if words]
        for _, word_ids in coded:
            self.add(word_ids)
        #: The shortest run that can be a hit.
        self.shortest = min((min(len(ids), window) for _, ids in coded), default=0)
        self.long: dict[int, set[str]] = {}
        short: dict[int, set[tuple[int, str | None]]] = {}
        for name, word_ids in coded:
            state = 0
            for place, word in enumerate(word_ids, 1):
                state = self.next[state][word]
                if place >= window:
                    self.long.setdefault(self.suffix(state, window), set()).update([name] if name is not None else [])
            if len(word_ids) < window:
                short.setdefault(self.suffix(state, len(word_ids)), set()).add((len(word_ids), name))
        #: For each state, the whole short items that end wherever its runs end.
        self.short: list[list[tuple[int, str | None]]] = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above = self.short[self.link[state]]
            own = short.get(state)
            self.short[state] = above + sorted(own, key=str) if own else above

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of hit words (end exclusive, apart from each other) and the names of items with a window there."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, items
        known = np.fromiter(map(self.vocabulary.get, words, iter(lambda: -1, 0)), np.int64, len(words))
        outside = np.flatnonzero(known < 0)
        edges = np.concatenate([[-1], outside, [len(words)]])
        long_enough = np.flatnonzero(np.diff(edges) > self.shortest)
        for first, last in zip((edges[long_enough] + 1).tolist(), edges[long_enough + 1].tolist()):
            state = length = 0
            for place, word in enumerate(known[first:last].tolist(), first + 1):
                state, length = self.step(state, length, word)
                hit = 0
                if length >= self.window:
                    hit = self.window
                    items |= self.long[self.suffix(state, hit)]
                for size, name in self.short[state]:
                    if size <= length:
                        hit = max(hit, size)
                        if name is not None:
                            items.add(name)
                if hit:
                    begin = place - hit
                    while spans and spans[-1][1] >= begin:
                        begin = min(begin, spans.pop()[0])
                    spans.append((begin, place))
        return spans, items


def _shards(benchmark: DataFrame, item_id: str, text: str, words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items in runs of about ``words`` words; the driver holds one run at a time."""
    shard, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(text).alias("text")).where("text is not null").distinct()
    for row in rows.toLocalIterator():
        shard.append((row["name"], words_of(row["text"].encode())))
        size += len(shard[-1][1])
        if size >= words:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


FOUND = StructType(
    [StructField("n_words", LongType()), StructField("hit_spans", ArrayType(LongType())), StructField("hit_items", ArrayType(StringType()))]
)


def find_passages(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Adds ``n_words``, ``hit_spans`` and ``hit_items`` to each text.

    A hit is any ``window`` consecutive words of an item, or all words of a shorter item. ``hit_spans`` lists first
    word and end (exclusive) of each hit span in turn; ``hit_items`` lists the items, sorted as strings and without
    repeats. Null and empty texts have no words; items without words never match; an item without an id hits but isn't
    listed. Usually all items fit one automaton. Beyond ``shard_words``, texts pass one automaton after another, with a
    checkpoint between, so that no worker holds more than one.
    """
    found = None
    for shard in _shards(benchmark, item_id, item_text, shard_words):
        found = _pass(df if found is None else found.checkpoint(), text, Automaton(shard, window), found is None)
    return _pass(df, text, Automaton([], window), True) if found is None else found


def _pass(df: DataFrame, text: str, automaton: Automaton, first: bool) -> DataFrame:
    """Matches texts against one automaton and adds to what earlier ones found."""
    shared = df.sparkSession.sparkContext.broadcast(automaton)
    before = {} if first else {"hit_spans": "_spans_before", "hit_items": "_items_before"}

    def work(texts: Texts) -> list[pa.Array]:
        counts, spans, items = [], [], []
        for content in texts.strings():
            words = words_of(content)
            where, what = shared.value.match(words)
            counts.append(len(words))
            spans.append([x for span in where for x in span])
            items.append(sorted(what))
        if before:
            old_spans, old_items = (texts.rows.column(texts.rows.schema.get_field_index(c)).to_pylist() for c in before.values())
            spans = [[x for span in _joined([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])]) for x in span] for a, b in zip(spans, old_spans)]
            items = [sorted({*a, *b}) for a, b in zip(items, old_items)]
        return [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]

    return map_texts(df.withColumnsRenamed(before), text, FOUND, work).drop(*before.values())


def hit_words() -> F.Column:
    """Number of words in ``hit_spans``: the ends less the beginnings."""
    return F.aggregate(F.transform("hit_spans", lambda x, k: F.when(k % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and test items of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
        "hit_items",
    )


def cut_spans(text: str | None, spans: list[int]) -> str | None:
    """The text without the given words and what stands between them; one blank closes each gap."""
    if not len(spans):
        return text
    content = text.encode()
    places = [m.span() for m in _WORD.finditer(content.lower())]
    parts, at = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        parts.append(content[at : places[first][0]].rstrip(b" "))
        at = places[end - 1][1]
    return b" ".join(p for p in [*parts, content[at:].lstrip(b" ")] if p).decode()


def remove_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cuts hit spans out of the texts and drops texts of which more than ``max_coverage`` is hit; others stay as they are."""
    spare = "_whole"
    found = find_passages(df.withColumn(spare, F.struct(*df.columns)), benchmark, text)
    kept = found.where((F.size("hit_spans") == 0) | (hit_words() <= max_coverage * F.col("n_words")))
    cut = F.udf(cut_spans, "string", useArrow=True)
    new = cut(F.col(f"{spare}.{text}"), "hit_spans")
    return kept.select(*((new if c == text else F.col(f"{spare}.`{c}`")).alias(c) for c in df.columns))
