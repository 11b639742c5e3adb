"""Log-bilinear language model that scores whole documents.

The model predicts a unit from the two units before it: a frequent word is a unit
of its own, other words share the unit of their ending and are told apart by their
counts. Scores are products of context and unit vectors, trained by
noise-contrastive estimation on every training document where it lies; the tasks'
parameters are averaged. Since the two contexts add up inside the exponent, one
matrix product gives the normaliser of every pair of contexts, and scoring a token
takes three table look-ups.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import in_slices
from tickwright.session import materialized

#: Words that are units, endings that are, and the length of a unit's vectors.
WORD_UNITS, ENDINGS, WIDTH = 1500, 250, 24
#: Words of which every task holds the count. Counts of others are joined.
HELD_WORDS = 100_000
#: Positions and noise units of a training step, and the steps that a task takes
#: at least, by reading its documents again if they are few.
BATCH, NOISE, LEAST_STEPS = 1024, 128, 400
END = b""


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, split at ASCII white space, and END."""
    return [*(text or "").encode().lower().split(), END]


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def _key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, ending, count) over all tokens of ``documents`` (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.record_batch(
                [
                    pa.array(counts.keys(), pa.binary()),
                    pa.array([_ending(w) for w in counts], pa.int32()),
                    pa.array(counts.values(), pa.int64()),
                ],
                names=["word", "ending", "count"],
            )

        counts: Counter = Counter()
        for batch in in_slices(batches):
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text))
            if len(counts) > 200_000:
                yield flush()
                counts.clear()
        if counts:
            yield flush()

    return (
        documents.select("text")
        .mapInArrow(run, "word binary, ending int, count long")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )


@dataclass
class Vocabulary:
    """What tasks know of the words: positions, counts and units of the held ones,
    and how many tokens and different words each ending stands for."""

    index: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    tokens: int
    distinct: int

    def units_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(unit, position among the held words or -1) of each word."""
        get = self.index.get
        at = np.array([get(w, -1) for w in words], dtype=np.int64)
        units = self.units[at]
        for i in np.flatnonzero(at < 0).tolist():
            units[i] = WORD_UNITS + _ending(words[i])
        return units, at

    def unit_shares(self) -> np.ndarray:
        """Share of each unit among the tokens, smoothed."""
        seen = np.bincount(self.units, self.counts, WORD_UNITS + ENDINGS)
        seen[WORD_UNITS:] = self.ending_tokens
        return (seen + 1) / (seen + 1).sum()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the HELD_WORDS most frequent words and the sums of ``counts``."""
    top = counts.orderBy(F.desc("count"), "word").limit(HELD_WORDS).collect()
    top.sort(key=lambda r: (bytes(r["word"]) != END, -r["count"], bytes(r["word"])))
    words = [bytes(r["word"]) for r in top]
    if not words or words[0] != END:  # fewer documents than HELD_WORDS words are frequent
        end = counts.where(F.col("word") == F.lit(bytearray(END))).first()
        top.insert(0, {"word": END, "count": end["count"] if end else 0, "ending": _ending(END)})
        words.insert(0, END)
    tokens, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("count").alias("t"), F.count("*").alias("d")).collect():
        tokens[r["ending"]], distinct[r["ending"]] = r["t"], r["d"]
    total, different = int(tokens.sum()), int(distinct.sum())
    for r in top[:WORD_UNITS]:
        tokens[r["ending"]] -= r["count"]
        distinct[r["ending"]] -= r["count"] > 0
    units = [i if i < WORD_UNITS else WORD_UNITS + r["ending"] for i, r in enumerate(top)]
    return Vocabulary(
        {w: i for i, w in enumerate(words)}, np.array([r["count"] for r in top], dtype=float),
        np.array(units), tokens, distinct, total, different,
    )


def _add(rows: np.ndarray, at: np.ndarray, change: np.ndarray, seen: np.ndarray, rate: float) -> None:
    """Add to ``rows[at]`` the changes, summed by row, with Adagrad step sizes."""
    order = np.argsort(at, kind="stable")
    own, starts = np.unique(at[order], return_index=True)
    total = np.add.reduceat(change[order], starts, axis=0)
    seen[own] += np.square(total).mean(axis=1)
    rows[own] += rate * total / np.sqrt(seen[own])[:, None]


def train_step(model: list[np.ndarray], seen: list[np.ndarray], before: np.ndarray, last: np.ndarray,
               target: np.ndarray, shares: np.ndarray, noise: np.ndarray, rate: float = 0.05) -> None:
    """One step of noise-contrastive estimation. ``model`` holds the vectors of the
    unit two back, of the last unit, of the target, and the target's bias, as the
    target's last number."""
    first, second, out = model
    context = np.column_stack([first[before] + second[last], np.ones(len(target), np.float32)])
    odds = np.log(NOISE * shares).astype(np.float32)
    true = 1 / (1 + np.exp(-np.clip(np.einsum("ij,ij->i", context, out[target]) - odds[target], -20, 20)))
    false = 1 / (1 + np.exp(-np.clip(context @ out[noise].T - odds[noise], -20, 20)))
    pull = (1 - true)[:, None]
    to_context = (pull * out[target] - false @ out[noise])[:, :-1]
    to_noise = -false.T @ context
    _add(first, before, to_context, seen[0], rate)
    _add(second, last, to_context, seen[1], rate)
    _add(out, np.r_[target, noise], np.concatenate([pull * context, to_noise]), seen[2], rate)


def start_model(shares: np.ndarray) -> list[np.ndarray]:
    """Small random vectors, and biases that give each unit its share."""
    random = np.random.default_rng(0)
    first, second, out = (
        (random.standard_normal((len(shares), WIDTH)) * 0.1).astype(np.float32) for _ in range(3)
    )
    return [first, second, np.column_stack([out, np.log(shares)]).astype(np.float32)]


def train(documents: DataFrame, words: Vocabulary) -> list[np.ndarray]:
    """Train on all ``documents`` (text): each task on its own, then the mean of
    every unit's numbers, weighted by the positions that a task saw."""
    shares, width = words.unit_shares(), 3 * WIDTH + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        model = start_model(shares)
        seen = [np.full(len(shares), 1e-2, np.float32) for _ in model]
        random = np.random.default_rng(1)
        held: list[np.ndarray] = []
        waiting = steps = positions = 0

        def learn(units: np.ndarray) -> None:
            nonlocal steps
            order = random.permutation(len(units) - 2)
            for part in np.array_split(order, max(1, round(len(order) / BATCH))):
                noise = random.choice(len(shares), NOISE, p=shares)
                train_step(model, seen, units[part], units[part + 1], units[part + 2], shares, noise)
                steps += 1

        units = np.zeros(2, np.int64)
        for batch in in_slices(batches):
            for text in batch.column(0).to_pylist():
                held.append(words.units_of(words_of(text))[0])
                waiting += len(held[-1])
            if waiting > 256 * BATCH:
                units = np.concatenate([[0, 0], *held])
                learn(units)
                positions, held, waiting = positions + waiting, [], 0
        if held:
            units = np.concatenate([[0, 0], *held])
            learn(units)
            positions += waiting
        while positions and steps < LEAST_STEPS:
            learn(units)
        if positions:
            rows = np.concatenate(model, axis=1).astype(float) * positions
            frame = pd.DataFrame(rows, columns=[f"v{i}" for i in range(width)])
            yield pa.RecordBatch.from_pandas(
                frame.assign(unit=np.arange(len(rows)), positions=float(positions)), preserve_index=False
            )

    names = [f"v{i}" for i in range(width)]
    schema = ", ".join(f"{n} double" for n in names) + ", unit long, positions double"
    rows = (
        documents.select("text").mapInArrow(run, schema)
        .groupBy("unit").agg(*[(F.sum(n) / F.sum("positions")).alias(n) for n in names])
        .orderBy("unit").collect()
    )
    if not rows:
        return start_model(shares)
    found = np.array([r[1:] for r in rows], dtype=np.float32)
    return [found[:, :WIDTH], found[:, WIDTH : 2 * WIDTH], found[:, 2 * WIDTH :]]


class Scorer:
    """Look-up tables of log10 probabilities of units."""

    def __init__(self, model: list[np.ndarray], words: Vocabulary):
        first, second, out = model
        self.words, vectors, bias = words, out[:, :-1], out[:, -1]
        self.first, self.second = first @ vectors.T, second @ vectors.T + bias
        self.total = np.log(np.exp(self.first) @ np.exp(self.second).T)
        self.log_counts = np.log10(words.counts + 1)
        self.log_ending = np.log10(words.ending_tokens + words.ending_words + 1)

    def unit_scores(self, units: np.ndarray) -> np.ndarray:
        """log10 probability of each unit after the two before it; END, unit 0, is
        what stands before a text."""
        before, last = np.r_[0, 0, units[:-2]][: len(units)], np.r_[0, units[:-1]]
        scores = self.first[before, units] + self.second[last, units] - self.total[before, last]
        return scores.astype(float) / np.log(10)

    def score(self, text: str | None) -> tuple[int, int, float, float, list[int]]:
        """(tokens, held tokens, base score, score, keys of words that are not held).
        Both scores lack the log10 of count + 1 of those words."""
        tokens = words_of(text)
        units, at = self.words.units_of(tokens)
        held = at[at >= 0]
        counts = self.log_counts[held]
        base = counts.sum() - len(tokens) * np.log10(self.words.tokens + self.words.distinct + 1)
        rare = units >= WORD_UNITS
        score = (
            self.unit_scores(units).sum()
            + counts[self.words.units[held] >= WORD_UNITS].sum()
            - self.log_ending[units[rare] - WORD_UNITS].sum()
        )
        known = int((self.words.counts[held] > 0).sum())
        return len(tokens), known, base, score, [_key(tokens[i]) for i in np.flatnonzero(at < 0)]


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row
    of ``documents`` (doc_id, text), learning from the rows for which ``training``
    holds.

    Scores are log10 probabilities of the whole text and its end; the base is the
    word's add-one share. Null and empty texts are the end alone. Repeated rows
    count as often as they are there. Words that a task doesn't hold are known by
    a 64-bit hash.
    """
    kind = dict(documents.dtypes)["doc_id"]
    learnt = documents.where(training)
    counts = materialized(word_counts(learnt), "word-counts")
    words = vocabulary(counts)
    model = train(learnt, words)
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((model, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        row = TaskContext.get().partitionId() << 40
        for batch in in_slices(batches):
            found = [scorer.score(text) for text in batch.column(1).to_pylist()]
            tokens, known, base, score, rare = map(list, zip(*found))
            yield pa.record_batch(
                [
                    batch.column(0), pa.array(range(row, row + len(found)), pa.int64()),
                    pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                    pa.array(base, pa.float64()), pa.array(score, pa.float64()),
                    pa.array(rare, pa.list_(pa.int64())),
                ],
                names=["doc_id", "row", "n_tokens", "held", "base", "score", "rare"],
            )
            row += len(found)

    scored = materialized(
        documents.select("doc_id", "text").mapInArrow(
            run,
            f"doc_id {kind}, row long, n_tokens long, held long, base double, score double, rare array<long>",
        ),
        "scores",
    )

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 65536):
            found = [_key(w) for w in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(found, pa.int64()), batch.column(1)], names=["key", "count"])

    rest = counts.select("word", "count").mapInArrow(keys, "key long, count long")
    more = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(rest, "key")
        .groupBy("row")
        .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("more"))
    )
    return scored.join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("held") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )
