"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on ordinary text, one on what
toxic text has over it. A window of text that the second compresses better than
the first holds toxic wording. How often that happens in a document, at several
thresholds, becomes a probability by a calibration on labelled documents that
neither dictionary has seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import in_slices

#: Labelled documents of each class that are learnt from, at most, and the
#: characters up to which a text is taken into that sample.
TOXIC_SAMPLE, ORDINARY_SAMPLE, SAMPLE_CHARS = 2500, 7500, 20_000
#: Bytes of the ordinary dictionary, and of a piece of a word that can tell.
DICTIONARY_BYTES, PIECE = 32_768, 5
#: Bytes by which the toxic dictionary must win for a window to count.
THRESHOLDS = (2, 3, 4, 5)

_WINDOW = re.compile(rb"[\s\S]{1,40}\S{0,40}")
_WORD = re.compile(rb"[^\s.,!?;:|#*%$&]+")


def windows(text: str | None) -> list[bytes]:
    """The whole text in windows of about 45 bytes that end with a word."""
    return _WINDOW.findall((text or "").lower().encode())


def _pieces(word: bytes) -> set[bytes]:
    return {word[i : i + PIECE] for i in range(len(word) - PIECE + 1)}


def toxic_wording(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """The telling parts of words, the most frequent first. A piece of a word tells
    if at least one toxic text in 50 has it, and toxic texts have it at least 20
    times as often as ordinary ones. A part is what the telling pieces of a word
    cover; one is taken for all words that share its most frequent piece."""

    def spread(texts: list[str]) -> Counter:
        found: Counter = Counter()
        for text in texts:
            found.update(set().union(*map(_pieces, set(_WORD.findall(text.lower().encode())))))
        return found

    there, elsewhere = spread(toxic), spread(ordinary)
    telling = {
        p
        for p, n in there.items()
        if n >= max(3, 0.02 * len(toxic))
        and n * len(ordinary) >= 20 * len(toxic) * (elsewhere[p] + 1)
    }
    words = Counter(
        w for text in toxic for w in set(_WORD.findall(text.lower().encode())) if _pieces(w) & telling
    )
    chosen = []
    while words:
        counts: Counter = Counter()
        for word, n in words.items():
            for piece in _pieces(word) & telling:
                counts[piece] += n
        piece, n = max(counts.items(), key=lambda x: (x[1], x[0]))
        if n < max(3, 0.02 * len(toxic)):
            break
        own = {w for w in words if piece in w}
        word = max(own, key=lambda w: (words[w], w))
        at = [i for i in range(len(word)) if word[i : i + PIECE] in telling]
        chosen.append(word[at[0] : at[-1] + PIECE])
        words = Counter({w: k for w, k in words.items() if w not in own})
    return chosen


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of the calibration."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=16, search_log=6, min_match=5,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
        )

        def over(content: bytes) -> zstandard.ZstdCompressor:
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(compression_params=settings, dict_data=held)

        return over(self.ordinary), over(self.toxic)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        if not self.ordinary:
            return np.full(len(texts), self.weights[0])
        values = _features(texts, *self.compressors()) @ np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _features(texts: list[str | None], ordinary, toxic) -> np.ndarray:
    rows = np.zeros((len(texts), 2 + 2 * len(THRESHOLDS)))
    rows[:, 0] = 1
    for row, text in zip(rows, texts):
        parts = windows(text)
        if parts:
            won = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in parts])
            counts = (won[:, None] >= THRESHOLDS).sum(axis=0)
            row[1] = np.log1p(len(parts)) / 5
            row[2:] = np.r_[np.sqrt(counts / len(parts)), np.log1p(counts)]
    return rows


def learn(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train on two lists of texts. Two thirds of each make the dictionaries, the
    rest the calibration. Without texts of both classes every score is the share
    of toxic ones, zero where there are none."""
    if min(len(toxic), len(ordinary)) < 3:
        return ToxicityModel(b"", b"", (float(bool(toxic) and not ordinary),))
    parts = [(x[: 2 * len(x) // 3], x[2 * len(x) // 3 :]) for x in (toxic, ordinary)]
    wording = b" ".join(reversed(toxic_wording(parts[0][0], parts[1][0])))
    samples = [w for text in parts[1][0] for w in windows(text)]
    samples = samples[:: len(samples) // 80_000 + 1]
    try:
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES + len(wording) + 1024, samples, k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        trained = b"".join(samples)[: DICTIONARY_BYTES + len(wording)] or b" "
    # Dictionaries of one size, the best of the ordinary text at their ends: the
    # second gives up the least useful part for the toxic wording.
    plain = trained[-DICTIONARY_BYTES - len(wording) :]
    both = plain[len(wording) :] + wording
    model = ToxicityModel(plain, both, ())
    x = _features([*parts[0][1], *parts[1][1]], *model.compressors())
    y = np.repeat([1.0, 0.0], [len(parts[0][1]), len(parts[1][1])])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-6, *[0.1] * (x.shape[1] - 1)])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        weights = weights + np.linalg.solve(curve, x.T @ (y - p) - ridge @ weights)
    return ToxicityModel(plain, both, tuple(weights.tolist()))


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Learn from rows of ``labels`` (doc_id, toxic) for which ``usable`` holds (None:
    all) and their text in ``documents``: at most TOXIC_SAMPLE and ORDINARY_SAMPLE
    documents, chosen by a hash of doc_id. Null labels teach nothing."""
    known = labels.where(F.lit(True) if usable is None else usable).select("doc_id", "toxic")
    ids = [
        known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for toxic, most in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))
    ]
    rows = (
        documents.select("doc_id", "text")
        .where(F.length("text") <= SAMPLE_CHARS)
        .join(F.broadcast(ids[0].union(ids[1])), "doc_id")
        .collect()
    )
    rows.sort(key=lambda r: r["doc_id"])
    texts = [[r["text"] for r in rows if r["toxic"] == toxic] for toxic in (1, 0)]
    return learn(*texts)


def toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text). Null and
    empty texts get the score of a text in which nothing was found."""
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = model.score(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
