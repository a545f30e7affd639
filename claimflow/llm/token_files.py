"""Token ids in compact files: canonical Huffman codes of limited length, in blocks that decode on their own.

A file is a Parquet table of blocks, so Spark's writers commit it and its readers find it anywhere. A block holds the
ids of consecutive documents as one bit string, each document's id and number of tokens, the place of its first token
in the whole corpus, and the bit offset of every ``EVERY``-th token. Decoding reads codes from a table of all
``MAX_BITS``-bit beginnings and works on all these offsets side by side. Code lengths lie in a second table; with them
the codes are fixed, since codes of one length follow each other by id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from claimflow.llm.texts import Texts, read_table, steps
from claimflow.session import ensure_checkpoint_dir, scratch_path

MAX_BITS, EVERY, BLOCK_TOKENS = 16, 128, 1 << 18
END_ID = 1
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Signs before which a word may be cut after a letter, as the tokenizer does itself.
SIGNS = np.isin(np.arange(256), list(b".,;:!?%*&$#()"))
SOLID = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space and case and cut words at signs.

    Known words are remembered as they are written, since composed letters and special tokens depend on case. New ones of
    Latin letters alone need no more than lower case and merging, many at a time: each ends with the one id that ends a word.
    """

    def __init__(self, description: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(description)
        self.merger = Tokenizer.from_str(description)
        self.merger.normalizer = normalizers.Sequence([])
        self.merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.known: dict[bytes, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[k for text, k in self.tokenizer.get_vocab().items() if text.endswith("</w>")]] = True

    @staticmethod
    def words(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words in a row, each distinct one kept once, and how many words lie before the end of each text."""
        data = texts.data
        solid = SOLID[data]
        starts = solid.copy()
        starts[1:] &= ~solid[:-1] | (LETTERS[data[:-1]] & SIGNS[data[1:]])
        first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        starts[first] = solid[first]
        begin = np.flatnonzero(starts)
        bounds = np.append((np.cumsum(solid) - solid)[begin], solid.sum()).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(data[solid])])
        return words.dictionary_encode(), np.searchsorted(begin, texts.offsets[1:])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text end."""
        words, until = self.words(texts)
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = distinct
        self._learn(new)
        found = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, size = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.cumsum(size)
        place = np.arange(size.sum()) + np.repeat(begins - ends + size, size)
        return np.frombuffer(b"".join(found), np.uint32)[place], np.append(0, ends)[until]

    def _learn(self, new: list[bytes]) -> None:
        known = self.known
        plain, other = [], []
        for word in new:
            text = word.decode()
            if text.isalpha() and max(text) <= "ÿ":
                plain.append((word, text.lower()))
            else:
                other.append((word, text))
        for k in range(0, len(plain), 2000):
            some = plain[k : k + 2000]
            ids = np.array(self.merger.encode_batch_fast([" ".join(t for _, t in some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) != len(some):
                other += some
                continue
            content = ids.tobytes()
            known.update((word, content[a:b]) for (word, _), a, b in zip(some, [0, *ends], ends))
        for k in range(0, len(other), 2000):
            some = other[k : k + 2000]
            for (word, _), found in zip(some, self.tokenizer.encode_batch_fast([t for _, t in some], add_special_tokens=False)):
                known[word] = np.array(found.ids, np.uint32).tobytes()


#: One encoder with the words it remembers for each worker, for the tokenizer in use.
_encoder: dict[str, WordEncoder] = {}


def encoder_for(description: str) -> WordEncoder:
    if description not in _encoder:
        _encoder.clear()
        _encoder[description] = WordEncoder(description)
    return _encoder[description]


def tokenized(df: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Ids of whole texts in ascending order of their documents' ids, with ``END_ID`` after each.

    Returns ``doc_id``, ``part`` (rising with ``doc_id``), ``before`` (tokens of earlier documents of that part) and
    ``ids`` (32-bit numbers). Null and empty texts have the end alone; null ids come first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_for(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in steps(batch, "text"):
                ids, ends = encoder.encode(texts)
                ids, ends = np.insert(ids, ends, END_ID), ends + np.arange(1, len(ends) + 1)
                starts = np.append(0, ends[:-1])
                lists = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((np.append(0, ends) * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [texts.rows.column(0), pa.array(np.full(len(ends), part, np.int32)), pa.array(before + starts), lists],
                    names=["doc_id", "part", "before", "ids"],
                )
                before += int(ends[-1])

    rows = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "doc_id long, part int, before long, ids binary")


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of the best code for each id with no code over ``limit`` bits, by package merging; 0 where the count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(leaves))
        merged = both[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Codes:
    """Canonical codes from their lengths: shorter ones first, and by id among those of one length."""

    def __init__(self, lengths: np.ndarray, limit: int = MAX_BITS) -> None:
        self.lengths, self.limit = lengths.astype(np.int64), limit
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = np.int64(1) << (limit - self.lengths[order])
        begins = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = begins >> (limit - self.lengths[order])
        self.table = np.zeros(1 << limit, np.int64)
        self.table[: room.sum()] = np.repeat(order << 5 | self.lengths[order], room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ids, and the bit offset of every ``EVERY``-th one."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        size = self.lengths[ids]
        ends = np.cumsum(size)
        begins = ends - size
        codes, word = self.codes[ids], begins >> 6
        room = 64 - (begins & 63) - size  # below zero where a code runs into the next word
        over = np.flatnonzero(room < 0)
        high = codes << np.maximum(room, 0).astype(np.uint64)
        high[over] = codes[over] >> (-room[over]).astype(np.uint64)
        words = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.add.reduceat(high, first)
        words[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[: -(-int(ends[-1]) // 8)], begins[::EVERY]

    def decode(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids; runs of ``EVERY`` ids are read side by side."""
        content = np.frombuffer(bits + bytes(EVERY * self.limit // 8 + 8), np.uint8).astype(np.int64)
        ahead = content[:-3] << 24 | content[1:-2] << 16 | content[2:-1] << 8 | content[3:]
        at, out = offsets.astype(np.int64), np.zeros((EVERY, len(offsets)), np.int64)
        for k in range(min(EVERY, count)):
            found = self.table[ahead[at >> 3] >> (32 - self.limit - (at & 7)) & (1 << self.limit) - 1]
            out[k] = found >> 5
            at = at + (found & 31)
        return out.T.ravel()[:count]


def write(tokens: DataFrame, path: str, size: int) -> None:
    """Writes ``tokens`` (see ``tokenized``) as ``path``/blocks and ``path``/codes; ids are below ``size``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    spark = tokens.sparkSession
    counts = np.zeros(size, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    parts = {r["part"]: r["n"] for r in tokens.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n")).collect()}
    begin, starts = 0, {}
    for part in sorted(parts):
        starts[part] = begin
        begin += parts[part]
    shared = spark.sparkContext.broadcast((Codes(lengths), starts))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, starts = shared.value

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(r[3] for r in rows), np.uint32)
            bits, offsets = codes.encode(ids)
            values = [starts[rows[0][1]] + rows[0][2], [r[0] for r in rows], [len(r[3]) // 4 for r in rows], offsets.tolist(), bits]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

        names = ["start", "doc_ids", "sizes", "offsets", "bits"]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                follows = held and row[1] == held[-1][1] and row[2] == held[-1][2] + len(held[-1][3]) // 4
                if held and (size >= BLOCK_TOKENS or not follows):
                    yield packed(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 4
        if held:
            yield packed(held)

    schema = "start long, doc_ids array<long>, sizes array<long>, offsets array<long>, bits binary"
    tokens.select("doc_id", "part", "before", "ids").mapInArrow(blocks, schema).write.parquet(f"{path}/blocks")
    used = [(int(k), int(lengths[k])) for k in np.flatnonzero(lengths)]
    spark.createDataFrame(used, "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file that ``write`` made: ``doc_id``, ``start`` and ``ids`` (32-bit numbers)."""
    rows = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for row in rows:
        lengths[row["id"]] = row["bits"]
    shared = spark.sparkContext.broadcast(Codes(lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, offsets, bits in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.cumsum(sizes)
                content = shared.value.decode(bits, np.array(offsets), int(ends[-1])).astype("<u4").tobytes()
                ids = [content[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - sizes), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"]
                )

    return spark.read.parquet(f"{path}/blocks").select("start", "doc_ids", "sizes", "offsets", "bits").mapInArrow(run, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents' ids below the session's shared folder, reads the file back and describes each document."""
    ensure_checkpoint_dir(spark)
    tokenizer = tokenizer or default_tokenizer()
    tokens = tokenized(read_table(spark, folder, "documents"), tokenizer)
    ids, path = scratch_path(spark, "token-ids"), scratch_path(spark, "token-file")
    tokens.write.option("compression", "zstd").parquet(ids)
    write(spark.read.parquet(ids), path, Tokenizer.from_file(tokenizer).get_vocab_size())
    return read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
