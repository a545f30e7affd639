"""Removes every word of a corpus that a long passage covers which also stands in an earlier document.

Passages that may match meet by their anchors, as reference shards of bounded size. In a shard they stream through a
suffix automaton of the earlier ones, which gives the longest match that ends at each word; what has new windows is
then added to it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimflow.llm.automaton import SuffixAutomaton
from claimflow.llm.repeats import Meeting, find_repeats, pairs, word_row
from claimflow.llm.texts import Texts, map_texts, read_table

WORDS, GRAM = 50, 8


def matched(met: Meeting) -> np.ndarray:
    """Marks where windows begin that no context of the same anchor from a text with a smaller id has."""
    new = np.zeros(len(met.row.symbols) + 1, bool)
    symbols, bounds, window = met.row.symbols.tolist(), met.row.bounds.tolist(), met.window
    gram = text_id = None
    waiting: list[list[int]] = []
    for k, key in enumerate(zip(met.gram.tolist(), met.ids.tolist())):
        if key != (gram, text_id):
            if key[0] != gram:
                known, waiting = SuffixAutomaton(), []
            for words in waiting:
                known.add(words)
            waiting = []
            gram, text_id = key
        words = symbols[bounds[k] : bounds[k + 1]]
        state = length = 0
        fresh = []
        for end, word in enumerate(words, bounds[k] + 1):
            state, length = known.step(state, length, word)
            if length < window:
                fresh.append(end - window)
        fresh = fresh[window - 1 :]  # no window ends before
        if fresh:
            new[fresh] = True
            waiting.append(words)
    return new


def repeated_words(df: DataFrame, words: int = WORDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``repeated``: spans of words covered by passages of ``words`` words that also stand in a text with a smaller id."""
    return find_repeats(df, word_row, words, min(GRAM, words // 2 + 1), False, matched, id_column, text)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words, and a digest of what is left of every document."""
    found = repeated_words(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = {"n_words": LongType(), "n_removed": LongType(), "kept_sha256": StringType()}

    def digest(texts: Texts) -> list[pa.Array]:
        rows = []
        for text, spans in zip(texts.strings(), pairs(texts, "repeated")):
            words = text.split()
            edges = [0, *spans, len(words)]
            kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return [pa.array(c) for c in zip(*rows)]

    return map_texts(found, "text", StructType([StructField(n, t) for n, t in names.items()]), digest).select("doc_id", *names)
