"""Mine hard negatives: rows of another label that score nearly as high as an
anchor's positives.

Anchors are clustered by direction. No member can score more with a candidate than
the angle between the candidate and the cluster's centre allows, less the widest
angle of a member. So the candidates are sorted by that bound once for a whole
cluster, and every member walks the same list until the bound is below the worst
score it keeps. What it has not seen by then can't be among its best.

Anchors are sent to all tasks a bounded batch at a time, and every task walks its
own candidates. A first search over a sixty-fourth of the rows gives scores that
the best must reach, so that a task returns little besides them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.text import in_slices
from tickwright.session import materialized

#: Size of the anchor vectors that are searched for at once.
BATCH_BYTES = 32 << 20
#: Anchors of a cluster, about.
MEMBERS = 128
#: Candidates that the members of a cluster take from their list at a time.
STEP = 256
#: One row in so many takes part in the first search.
FIRST_SHARE = 64
#: Below any score.
LOWEST = -(2**62)


def clusters(vectors: np.ndarray, rounds: int = 4) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(members, direction of the centre, widest angle of a member) of clusters of
    ``vectors``, by k-means on their directions."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    count = -(-len(units) // MEMBERS)
    centres = units[np.random.default_rng(0).permutation(len(units))[:count]]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
    nearest = np.argmax(units @ centres.T, axis=1)
    found = []
    for cluster in np.unique(nearest):
        members = np.flatnonzero(nearest == cluster)
        angles = np.arccos(np.clip(units[members] @ centres[cluster], -1, 1))
        found.append((members, centres[cluster], float(angles.max())))
    return found


class Walk:
    """The best candidates so far of a cluster's members.

    Each member has a row of wishes in ``low`` and ``high``: the scores it takes.
    ``same`` tells whether candidates have the member's label or another one."""

    def __init__(self, cluster: tuple, batch: dict, low: np.ndarray, high: np.ndarray, same: bool, best: int):
        self.members, self.centre, self.widest = cluster
        self.ids, self.labels, self.vectors = (batch[c][self.members] for c in ("ids", "labels", "vectors"))
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.low, self.high, self.same, self.best = low[self.members], high[self.members], same, best
        self.found = np.zeros((3, 0), np.int64)  # wish, score, id

    def take(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        """Walk a block of candidates."""
        cosines = vectors @ self.centre / np.maximum(norms, 1e-300)
        bounds = norms * np.cos(np.maximum(0, np.arccos(np.clip(cosines, -1, 1)) - self.widest))
        order = np.argsort(-bounds, kind="stable")
        bounds = bounds[order] + 1e-6 * norms.max()  # more than rounding can take away
        # Sums of whole numbers below 2 ** 53 are exact.
        exact = np.float64 if self.norms.max() * norms.max() < 2**53 else np.int64
        active = np.arange(len(self.ids))
        for start in range(0, len(ids), STEP):
            least = self.low[active].min(axis=1)
            going = self.norms[active] * bounds[start] >= least
            active, least = active[going], least[going]
            if not len(active):
                return
            at = order[start : start + STEP]
            scores = self.vectors[active].astype(exact) @ vectors[at].astype(exact).T
            fits = (scores >= least[:, None]) & ((self.labels[active][:, None] == labels[at]) == self.same)
            fits &= self.ids[active][:, None] != ids[at]
            member, candidate = np.nonzero(fits)
            score, member = scores[member, candidate].astype(np.int64)[:, None], active[member]
            hit, wish = np.nonzero((score >= self.low[member]) & (score <= self.high[member]))
            if len(hit):
                wishes = member[hit] * self.low.shape[1] + wish
                self.keep(np.stack([wishes, score[hit, 0], ids[at][candidate[hit]]]))

    def keep(self, new: np.ndarray) -> None:
        """Add finds and keep the best of each wish: high scores, then small ids."""
        found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        starts = np.flatnonzero(np.diff(found[0], prepend=-1))
        rank = np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1]))
        last = found[:, rank == self.best - 1]
        self.low.reshape(-1)[last[0]] = last[1]
        self.found = found[:, rank < self.best]

    def results(self) -> np.ndarray:
        """(place of the member in its batch, wish, score, id) of the finds."""
        member, wish = np.divmod(self.found[0], self.low.shape[1])
        return np.stack([self.members[member], wish, *self.found[1:]])


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows. Short ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _search(rows: DataFrame, batch: dict, low: np.ndarray, high: np.ndarray, same: bool, best: int) -> DataFrame:
    """The ``best`` candidates of every wish: anchor (place in the batch), wish, score, id, rank."""
    width = batch["vectors"].shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((batch, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, least, most = shared.value
        walks = [Walk(cluster, anchors, least, most, same, best) for cluster in anchors["clusters"]]
        for part in in_slices(batches, 4096):
            ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            vectors = _matrix(part.column("vector"), width)
            norms = np.linalg.norm(vectors, axis=1)
            for walk in walks:
                walk.take(ids, labels, vectors, norms)
        for walk in walks:
            columns = map(pa.array, walk.results())
            yield pa.record_batch(list(columns), names=["anchor", "wish", "score", "id"])

    found = rows.mapInArrow(run, "anchor long, wish long, score long, id long")
    order = Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _best(rows: DataFrame, batch: dict, low: np.ndarray, high: np.ndarray, same: bool, best: int) -> DataFrame:
    """As ``_search``, after a search of few rows has raised the scores that count."""
    few = rows.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0)
    reached = _search(few, batch, low, high, same, best).where(F.col("rank") == best).toArrow()
    low = low.copy()
    low[reached["anchor"].to_numpy(), reached["wish"].to_numpy()] = reached["score"].to_numpy()
    return _search(rows, batch, low, high, same, best)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of the rows that ``anchor`` holds for, out of all ``rows``
    (vec_id and label, whole numbers; embedding, an array of numbers).

    The score of two rows is the inner product of their embeddings, each number
    times ``scale`` and rounded down, so that it is a whole number. It must be
    below 2 ** 56. Higher scores come first, ties by smaller vec_id. The positives of an anchor
    are its first ``positives`` other rows with its label. The negatives of a
    positive are the first ``negatives`` rows with another label that score at
    least ``percent[0]`` and at most ``percent[1]`` of what the positive does.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Anchors without positives and positives without negatives
    give no row. Rows without vec_id, label or embedding, or with a null, infinite
    or NaN number in it, take no part. Of rows that share a vec_id the one with the
    greatest label, then embedding, counts. Short embeddings are filled with zeros.
    """
    usable = rows.where("vec_id is not null and label is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    one = usable.withColumn("is_anchor", F.coalesce(anchor, F.lit(False))).groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.max(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), "is_anchor")).alias("r")
    )
    rows = materialized(one.select("id", "r.*"), "vectors")
    asked = materialized(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")
    count, width = asked.count(), rows.agg(F.max(F.size("vector"))).first()[0] or 0
    batches = -(-count * width * 8 // BATCH_BYTES) or 1
    results = []
    for number in range(batches):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        batch = {"ids": own["id"].to_numpy(), "labels": own["label"].to_numpy()}
        batch["vectors"] = _matrix(pa.concat_arrays(own["vector"].chunks), width)
        batch["clusters"] = clusters(batch["vectors"])
        anyone = np.full((own.num_rows, 1), LOWEST)
        near = _best(rows, batch, anyone, -anyone, True, positives).toArrow()
        place, wish = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        low, high = np.full((own.num_rows, positives), -LOWEST), np.full((own.num_rows, positives), LOWEST)
        score = near["score"].to_numpy()
        low[place, wish], high[place, wish] = -(-percent[0] * score // 100), percent[1] * score // 100
        names = pa.table(
            {
                "anchor": near["anchor"], "wish": pa.array(wish.astype(np.int64)),
                "anchor_id": pa.array(batch["ids"][place]), "positive_id": near["id"], "positive_score": near["score"],
            }
        )
        found = _best(rows, batch, low, high, False, negatives)
        results.append(
            materialized(found.join(rows.sparkSession.createDataFrame(names), ["anchor", "wish"]), "negatives").select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"),
            )
        )
    if not results:
        kinds = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], kinds)
    for more in results[1:]:
        results[0] = results[0].union(more)
    return results[0]
