"""Toxicity scores from a subsequence string kernel.

Two words are alike if they share triples of letters in order, with gaps; a triple that spans ``s`` letters beyond
its first counts ``GAP ** s``, up to a span of ``MAX_SPAN``. So an insult stays close to itself with letters
inserted, an ending added, or its letters spread out by blanks or signs. A support vector machine is trained on the
Nyström features of this kernel, which compare a word with landmark words. A text is as toxic as its worst word, and
only texts carry labels, so training alternates between picking each toxic text's worst word and fitting.

The kernel has finitely many features (the triples), so landmarks and weights fold into one weight per triple:
scoring costs the same for any number of landmarks and takes each text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from claimflow.llm.texts import Texts, map_texts, read_table, steps

GAP, MAX_SPAN = 0.7, 5
PATTERNS = [(a, span - a) for span in range(2, MAX_SPAN + 1) for a in range(1, span)]
#: Labelled texts of each class that training uses at most.
SAMPLE_ROWS = 1500
LANDMARKS = 256
ROUNDS = 6
#: Words with more letters than ``LONG`` are as bad as their worst stretch of an insult's length, so texts without blanks hide nothing.
LONG, STRETCH = 24, 8
BREAK = 255


def _letter_codes() -> np.ndarray:
    """a-z in either case are 1 to 26, letters beyond ASCII 27 to 31; white space ends words, the rest is skipped."""
    codes = np.zeros(256, np.uint8)
    for k in range(26):
        codes[ord("a") + k] = codes[ord("A") + k] = k + 1
    codes[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 0x1F) % 5
    codes[[9, 10, 11, 12, 13, 32]] = BREAK
    return codes


CODES = _letter_codes()


@dataclass
class Words:
    """Letters of all words in a row, where each word begins, its length and its text's number."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Splits texts into words of letter codes; neighbouring words of one letter are joined."""
    codes = CODES[data]
    breaks = codes == BREAK
    places = np.flatnonzero((codes > 0) & ~breaks)
    if not len(places):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.int32), none, none, none)
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    number = np.cumsum(breaks, dtype=np.int32)[places]
    first = np.zeros(len(places), bool)
    first[0] = True
    first[1:] = number[1:] != number[:-1]
    edges = np.searchsorted(places, inner)
    first[edges[edges < len(places)]] = True
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(places))
    text = np.searchsorted(offsets, places[starts], "right") - 1
    single = lengths == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    starts, text = starts[~joined], text[~joined]
    return Words(codes[places].astype(np.int32), starts, np.diff(starts, append=len(places)), text)


def triples(words: Words):
    """For each gap pattern: the triple beginning at each letter (0 where the word is too short) and its weight."""
    n = len(words.letters)
    left = np.repeat(words.starts + words.lengths, words.lengths) - np.arange(n)
    padded = np.concatenate([words.letters, np.zeros(MAX_SPAN, np.int32)])
    for a, b in PATTERNS:
        triple = (padded[:n] << 10) | (padded[a : n + a] << 5) | padded[a + b : n + a + b]
        triple[left <= a + b] = 0
        yield triple, np.float32(GAP ** (a + b))


def norms(lengths: np.ndarray) -> np.ndarray:
    """What a word of each length is divided by, so that long words don't score by length alone."""
    total = sum(np.maximum(lengths - a - b, 0) * GAP ** (2 * (a + b)) for a, b in PATTERNS)
    return np.sqrt(np.maximum(total, GAP**4))


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(len(words.letters), np.float32)
    for triple, weight in triples(words):
        total += weights[triple] * weight
    if not len(words.starts):
        return total
    scores = np.add.reduceat(total, words.starts) / norms(words.lengths)
    long = np.flatnonzero(words.lengths > LONG)
    if len(long):
        so_far = np.concatenate([[0.0], np.cumsum(total, dtype=float)])
        stretches = np.append(so_far[STRETCH:] - so_far[:-STRETCH], 0.0)
        first, end = words.starts[long], words.starts[long] + words.lengths[long] - STRETCH + 1
        worst = np.maximum.reduceat(stretches, np.stack([first, end], 1).ravel())[::2]
        scores[long] = np.maximum(scores[long], worst / norms(np.array([STRETCH])))
    return scores


@dataclass
class ToxicityModel:
    """A weight for each triple of letters, the bias, and the line that turns the worst word into log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, texts: Texts) -> np.ndarray:
        """The worst word's distance from the separating plane; a text without words has the bias alone."""
        words = words_of(texts.data, texts.offsets)
        worst = np.zeros(len(texts))
        if len(words.starts):
            np.maximum.at(worst, words.text, word_scores(words, self.weights))
        return worst + self.bias

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Squared-hinge linear machine by Newton steps on the rows inside the margin; the last feature is the bias."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        part = x[inside] * cost[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + ridge * np.eye(x.shape[1]), part.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds, with softened labels so that separable samples stay finite."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    features, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, features.T @ (target - p) - 1e-4 * w), -5, 5)
    return float(w[0]), float(w[1])


def _flat(distinct: list[bytes]) -> Words:
    lengths = np.array([len(w) for w in distinct], np.int64)
    letters = np.frombuffer(b"".join(distinct), np.uint8).astype(np.int32)
    return Words(letters, np.cumsum(lengths) - lengths, lengths, np.arange(len(distinct)))


def train(sample: pa.Table, seed: int = 7) -> ToxicityModel:
    """Fits the model to a table of ``text`` and ``label`` (0 or 1). Without both classes, every text scores low."""
    never = ToxicityModel(np.zeros(1 << 15, np.float32), -1.0, 1.0, -2.0)
    labels = np.asarray(sample.column("label").to_pylist() if sample.num_rows else [], float)
    if len(set(labels.tolist())) < 2:
        return never
    known: dict[bytes, int] = {}
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    done = 0
    for batch in sample.select(["text"]).combine_chunks().to_batches():
        for texts in steps(batch, "text"):
            words = words_of(texts.data, texts.offsets)
            flat = words.letters.astype(np.uint8).tobytes()
            ids = [known.setdefault(flat[a : a + n], len(known)) for a, n in zip(words.starts.tolist(), words.lengths.tolist())]
            pair = np.unique(np.stack([words.text + done, np.array(ids, np.int64)], 1).reshape(-1, 2), axis=0)
            pairs.append((pair[:, 0], pair[:, 1]))
            done += len(texts)
    text, word = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    if not len(word):
        return never
    distinct = list(known)
    words = _flat(distinct)
    toxic = labels[text] == 1
    hits, misses = (np.bincount(word[m], minlength=len(distinct)) for m in (toxic, ~toxic))
    lift = np.log((hits + 0.5) / (labels.sum() + 1)) - np.log((misses + 0.5) / ((1 - labels).sum() + 1))
    order = np.random.default_rng(seed).permutation(len(distinct))
    long_enough = words.lengths >= 3
    score = np.where(long_enough, lift * np.sqrt(hits), -1e9)  # first guess at each text's worst word

    suspects = np.argsort(-score, kind="stable")[: LANDMARKS // 2]
    ordinary = order[(misses[order] > 0) & long_enough[order]]
    chosen = np.unique(np.concatenate([suspects, ordinary[: LANDMARKS // 2]]))
    own = _flat([distinct[k] for k in chosen])
    table = np.zeros((1 << 15, len(chosen)), np.float32)
    holder = np.repeat(np.arange(len(chosen)), own.lengths)
    for triple, weight in triples(own):
        np.add.at(table, (triple, holder), weight)
    table[0] = 0
    table /= norms(own.lengths).astype(np.float32)
    values, vectors = np.linalg.eigh((table.T @ table).astype(float))
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])

    def features(ids: np.ndarray) -> np.ndarray:
        return np.concatenate([some_features(ids[k : k + 1000]) for k in range(0, len(ids), 1000)])

    def some_features(ids: np.ndarray) -> np.ndarray:
        part = _flat([distinct[k] for k in ids])
        total = np.zeros((len(ids), len(chosen)), np.float32)
        holders = np.repeat(np.arange(len(ids)), part.lengths)
        for triple, weight in triples(part):
            used = triple > 0
            np.add.at(total, holders[used], table[triple[used]] * weight)
        total = total / norms(part.lengths)[:, None]
        return np.concatenate([total @ project, np.ones((len(ids), 1))], 1)

    def worst(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
        t, w = text[rows], word[rows]
        rank = np.lexsort((w, -by[w], t))
        return w[rank][np.diff(t[rank], prepend=-1) != 0]

    base = ordinary[:4000]
    hard = np.zeros(0, np.int64)
    for _ in range(ROUNDS):
        positive = worst(toxic, score)
        hard = np.union1d(hard, worst(~toxic, score)) if len(hard) else worst(~toxic, score)
        bad, times = np.unique(positive, return_counts=True)
        good = np.setdiff1d(np.union1d(base, hard), bad[misses[bad] == 0])
        ids = np.concatenate([bad, good])
        y = np.concatenate([np.ones(len(bad)), -np.ones(len(good))])
        cost = np.concatenate([times / times.sum(), np.full(len(good), 1 / max(len(good), 1))]) * 2000
        w = _svm(features(ids), y, cost)
        weights = (table @ (project @ w[:-1])).astype(np.float32)
        score = np.where(long_enough, word_scores(words, weights), -1e9)
    model = ToxicityModel(weights, float(w[-1]), 1.0, 0.0)
    margins = np.concatenate([model.margins(t) for b in sample.select(["text"]).combine_chunks().to_batches() for t in steps(b, "text")])
    model.slope, model.shift = _logistic(margins, labels)
    return model


def fit(labelled: DataFrame, max_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Trains on at most ``max_rows`` rows of each class of ``labelled`` (``text``, ``label``).

    The rows are those with the smallest hashes, so reruns agree. Rows with a null label are ignored.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    each = [rows.where(F.col("label") == k).orderBy(F.xxhash64("text")).limit(max_rows).toArrow() for k in (0, 1)]
    return train(pa.concat_tables(each))


def score(df: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Adds the toxicity of each whole text, from 0 to 1; null and empty texts score as texts without words."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    added = StructType([StructField(output, DoubleType())])
    return map_texts(df, text, added, lambda texts: [pa.array(shared.value.scores(texts))])


def held_out() -> F.Column:
    """Marks the third of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_documents(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on the labelled documents that aren't held out.

    The sample is drawn from the labels, by hash, so only its ids (``SAMPLE_ROWS`` of each class) meet the documents.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")).dropDuplicates(["doc_id"])
    each = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for k in (0, 1)]
    return fit(documents.select("doc_id", "text").join(F.broadcast(each[0].unionByName(each[1])), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; ``predicted`` is 1 from a score of 0.7."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_documents(documents, read_table(spark, folder, "labels"))
    scored = score(documents, model, output="score")
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
