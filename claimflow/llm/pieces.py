"""SentencePiece encoding and decoding by a Viterbi search that commits ids as it reads.

The search keeps the best way to reach each place in the text, from at most one longest piece back. Once all places
that a piece could still start from trace back to one boundary, what lies before it can't change: its ids are given out
and forgotten. The text itself is never altered, so decoding returns it exactly.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from claimflow.llm.texts import Texts, map_texts, read_table

BLANK = "▁"
#: The log probability of a character that is no piece.
UNKNOWN = -30.0
#: Stretches of fewer characters are searched together.
SHORT = 64
#: Bytes of text whose stretches are gathered at once.
STEP = 1 << 19
#: Characters of a long stretch that are searched at a time, which keeps the search's lists short.
SLICE = 4096


def default_model() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The pieces of a model with their log probabilities; text blanks stand where pieces have their blank mark.

    A model made by merges stores each piece's rank, not its probability. Ranks are read as Zipf's law has it: the
    chance of a piece is in inverse proportion to its rank.
    """

    def __init__(self, model: bytes) -> None:
        file = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = file.get_piece_size()
        plain = [k for k in range(size) if not (file.is_byte(k) or file.is_control(k) or file.is_unknown(k) or file.is_unused(k))]
        scores = {k: file.get_score(k) for k in plain}
        if all(s == int(s) for s in scores.values()):
            ranks = {k: i for i, k in enumerate(sorted(plain, key=lambda k: -scores[k]), 1)}
            total = math.log(sum(1 / i for i in ranks.values()))
            scores = {k: -math.log(i) - total for k, i in ranks.items()}
        texts = {k: file.id_to_piece(k).replace(BLANK, " ") for k in plain}
        self.score = {texts[k]: (scores[k], k) for k in plain}
        self.longest = max(map(len, self.score))
        self.chance = np.array([scores.get(k, -math.inf) for k in range(size)] + [UNKNOWN])
        self._plant()
        self.byte = {int(file.id_to_piece(k)[3:5], 16): k for k in range(size) if file.is_byte(k)}
        self.unknown = file.unk_id()
        #: Bytes of each id; ids without text give none.
        self.content = [b""] * size
        for k, text in texts.items():
            self.content[k] = text.encode()
        for value, k in self.byte.items():
            self.content[k] = bytes([value])
        self._prepare()

    def _prepare(self) -> None:
        inside = {pair for text in self.score for pair in zip(text, text[1:])}
        alone = "".join(c for c in "\n\r\t" if not any(c in pair for pair in inside))
        free = not any(b == " " and a != " " for a, b in inside)
        #: Stretches between boundaries that no piece crosses.
        self.stretch = re.compile(f" *[^ {alone}]+| +|[{alone}]" if free and alone else " *[^ ]+| +" if free else r"(?s).+")

    def _plant(self) -> None:
        """Lays the pieces out as a tree of characters in flat arrays, so that many places can walk it at once.

        What follows node ``n`` by the symbol ``s`` is node ``base[n] + s``, if that one's parent is ``n``.
        """
        alphabet = {c: k for k, c in enumerate(sorted({c for text in self.score for c in text}), 1)}
        self.symbol = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)  # 0: in no piece
        self.symbol[[*map(ord, alphabet)]] = [*alphabet.values()]
        after: list[dict[int, int]] = [{}]
        ends = {}
        for text, (_, k) in self.score.items():
            node = 0
            for c in text:
                node = after[node].setdefault(alphabet[c], len(after))
                if node == len(after):
                    after.append({})
            ends[node] = k
        first, base, place, taken = 1, [0] * len(after), [0] * len(after), set()
        for node in sorted(range(len(after)), key=lambda n: -len(after[n])):
            while any(first + s in taken for s in after[node]):
                first += 1
            base[node] = first
            for s, child in after[node].items():
                place[child] = first + s
                taken.add(first + s)
        size = first + len(alphabet) + 1
        self.base, self.parent, self.piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.base[place] = base
        for node, children in enumerate(after):
            self.parent[[place[child] for child in children.values()]] = place[node]
        self.piece[[place[node] for node in ends]] = [*ends.values()]

    def _ways(self, text: str, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of all pieces in a text that start from ``first`` on and before ``last``.

        Characters that are no piece count as pieces with the id -1.
        """
        codes = np.frombuffer(text[first : last + self.longest].encode("utf-32-le"), "<u4")
        symbols = np.concatenate([self.symbol[np.minimum(codes, len(self.symbol) - 1)], np.zeros(self.longest, np.int32)])
        start, node = np.arange(last - first), np.zeros(last - first, np.int32)
        found = []
        for width in range(1, self.longest + 1):
            after = self.base[node] + symbols[start + width - 1]
            there = self.parent[after] == node
            piece = np.where(there, self.piece[after], -1)
            whole = piece >= 0 if width > 1 else np.ones(len(start), bool)
            found.append((start[whole] + first, start[whole] + first + width, piece[whole]))
            start, node = start[there], after[there]
            if not len(start):
                break
        return tuple(map(np.concatenate, zip(*found)))

    def search(self, parts: Iterable[str]) -> Iterator[int]:
        """The ids of the likeliest pieces of a text that comes in parts.

        A character that is no piece becomes its UTF-8 bytes, or else unknown.
        """
        text, at = "", 0  # what follows the last committed boundary, and the next place to start pieces from
        best, back, token = [0.0], [0], [-1]
        for part in parts:
            text += part
            ready = len(text) - self.longest
            if ready <= at:
                continue
            self._extend(text, at, ready, best, back, token)
            at = ready
            meet = self._meeting(best, back, at)
            yield from self._trace(text, back, token, meet)
            text, at = text[meet:], at - meet
            best, back, token = best[meet:], [max(0, b - meet) for b in back[meet:]], token[meet:]
        self._extend(text, at, len(text), best, back, token)
        yield from self._trace(text, back, token, len(text))

    def _extend(self, text: str, at: int, end: int, best: list[float], back: list[int], token: list[int]) -> None:
        """Tries all pieces that start from the places ``at`` to ``end``, and keeps the best way to each place."""
        more = len(text) + 1 - len(best)
        best += [-math.inf] * more
        back += [0] * more
        token += [-1] * more
        if end <= at:
            return
        starts, ends, ids = self._ways(text, at, end)
        order = np.argsort(starts, kind="stable")
        for start, place, piece, chance in zip(*(x[order].tolist() for x in (starts, ends, ids, self.chance[ids]))):
            if best[start] + chance > best[place]:
                best[place], back[place], token[place] = best[start] + chance, start, piece

    def _meeting(self, best: list[float], back: list[int], at: int) -> int:
        """The last boundary on the paths to all places from ``at`` on that have been reached."""
        places = {k for k in range(at, min(len(best), at + self.longest + 1)) if best[k] > -math.inf}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(back[last])
        return places.pop()

    def _trace(self, text: str, back: list[int], token: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end:
            start = back[end]
            if token[end] >= 0:
                ids.append(token[end])
            else:
                ids += reversed(self._spelled(text[start:end]))
            end = start
        return ids[::-1]

    def _spelled(self, character: str) -> list[int]:
        return [self.byte.get(b, self.unknown) for b in character.encode()] if self.byte else [self.unknown]

    def _search_short(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same search for many short stretches side by side: all their ids in a row, and how many each has."""
        if not stretches:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        length = np.fromiter(map(len, stretches), np.int64, len(stretches))
        end = np.cumsum(length + 1) - 1
        begin = end - length
        text = "\0".join([*stretches, ""])
        start, stop, piece = self._ways(text, 0, len(text))
        depth = (np.arange(len(text)) - np.repeat(begin, length + 1)).astype(np.uint8)
        depth[end] = SHORT  # pieces hold no zero characters, so only these single ones lie outside a stretch
        depth = depth[start]
        order = np.argsort(depth, kind="stable")
        start, stop, piece = start[order], stop[order], piece[order]
        chance = self.chance[piece]
        best, way = np.full(len(text), -np.inf), np.zeros(len(text), np.int64)
        best[begin] = 0
        edges = np.cumsum([0, *np.bincount(depth, minlength=SHORT)[:SHORT]]).tolist()
        for a, b in zip(edges, edges[1:]):  # pieces that start equally deep in their stretches end at different places
            reached = best[start[a:b]] + chance[a:b]
            better = np.flatnonzero(reached > best[stop[a:b]])
            best[stop[a:b][better]] = reached[better]
            way[stop[a:b][better]] = a + better
        taken, sizes = [], np.zeros(len(stretches), np.int64)
        row, at = np.arange(len(stretches)), end
        while len(row):
            last = way[at]
            taken.append((row, last))
            sizes[row] += 1
            at = start[last]
            more = at > begin[row]
            row, at = row[more], at[more]
        close = np.cumsum(sizes)
        ways = np.zeros(sizes.sum(), np.int64)
        for k, (row, last) in enumerate(taken, 1):
            ways[close[row] - k] = last
        ids = piece[ways]
        odd = np.flatnonzero(ids < 0)
        if len(odd):
            spelled = [self._spelled(text[k]) for k in start[ways[odd]].tolist()]
            repeats = np.ones(len(ids), np.int64)
            repeats[odd] = [*map(len, spelled)]
            sizes = np.diff(np.append(0, np.cumsum(repeats))[np.append(0, close)])
            ids = np.repeat(ids, repeats)
            ids[ids < 0] = [*chain.from_iterable(spelled)]
        return ids, sizes

    def encode_all(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end.

        A blank goes before each text, as the pieces expect at the start of a word. Empty texts have no ids. A stretch
        that comes several times is searched once.
        """
        numbers: dict[str, int] = defaultdict(count().__next__)
        used, bounds = array("q"), [0]
        for text in texts:
            if text:
                used.extend(map(numbers.__getitem__, self.stretch.findall(f" {text}")))
            bounds.append(len(used))
        short = [s for s in numbers if len(s) < SHORT]
        ids, sizes = self._search_short(short)
        order = np.fromiter(map(numbers.__getitem__, short), np.int64, len(short))
        if len(short) < len(numbers):
            long = {k: self._search_long(s) for s, k in numbers.items() if len(s) >= SHORT}
            ids = np.concatenate([ids, *long.values()])
            sizes, order = np.append(sizes, [*map(len, long.values())]), np.append(order, [*long])
        first, size = np.zeros((2, len(numbers)), np.int64)
        first[order], size[order] = np.cumsum(sizes) - sizes, sizes
        which = np.frombuffer(used, np.int64)
        size = size[which]
        ends = np.cumsum(size)
        return ids[np.repeat(first[which] - ends + size, size) + np.arange(size.sum())], np.append(0, ends)[bounds]

    def _search_long(self, stretch: str) -> np.ndarray:
        return np.fromiter(self.search(stretch[k : k + SLICE] for k in range(0, len(stretch), SLICE)), np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.content.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def load(path: str) -> Pieces:
    with open(path, "rb") as file:
        return Pieces(file.read())


def encode(df: DataFrame, pieces: Pieces, text: str = "text", output: str = "ids") -> DataFrame:
    """Adds the ids of each whole text; null and empty texts have an empty list."""
    shared = df.sparkSession.sparkContext.broadcast(pieces)

    def work(texts: Texts) -> list[pa.Array]:
        ids, bounds = shared.value.encode_all(t.decode() for t in texts.strings())
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]

    return map_texts(df, text, StructType([StructField(output, ArrayType(IntegerType()))]), work, STEP)


def decode(df: DataFrame, pieces: Pieces, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Adds the text of each list of ids; a null list gives null."""
    shared = df.sparkSession.sparkContext.broadcast(pieces)
    kept = df.select(*(c for c in df.columns if c.lower() != output.lower() or c == ids))
    schema = StructType([f for f in kept.schema.fields if f.name != output] + [StructField(output, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = part.column(part.schema.get_field_index(ids))
                places = np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())]).tolist()
                numbers = lists.flatten().to_numpy(zero_copy_only=False)
                texts = [shared.value.decode(numbers[a:b].tolist()) for a, b in zip(places, places[1:])]
                texts = [t if there else None for t, there in zip(texts, lists.is_valid().to_pylist())]
                arrays = [part.column(part.schema.get_field_index(c)) for c in schema.names[:-1]]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and whether decoding them gives the whole text back.

    Texts are encoded and decoded in one pass, so that each task needs the pieces in one Python worker only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load(model or default_model()))
    added = StructType([StructField("ids", ArrayType(IntegerType())), StructField("round_trip", BooleanType())])

    def work(texts: Texts) -> list[pa.Array]:
        pieces = shared.value
        ids, bounds = pieces.encode_all(t.decode() for t in texts.strings())
        same = [pieces.decode(ids[a:b].tolist()) == t.decode() for t, a, b in zip(texts.strings(), bounds, bounds[1:])]
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.array(same, pa.bool_())]

    found = map_texts(docs.select("doc_id", "text"), "text", added, work, STEP)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, decoded again as proof."""
    return encoded(read_table(spark, folder, "documents"))
