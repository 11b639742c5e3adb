"""Hard negatives against comparing all rows, on rows made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwright.llm import negatives

COLUMNS = "vec_id long, embedding array<float>, label int, id string, rank string, vector string"


def plain(rows, positives=5, count=10):
    """The result for ``rows``, which have one row for each vec_id."""
    usable = {}
    for number, vector, label, *_ in rows:
        if None not in (number, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[number] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scores = sorted(
            (-sum(x * y for x, y in zip(vector, other)), number, own) for number, (own, other) in usable.items() if number != anchor
        )
        for high, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and -30 * high <= -100 * s[0] <= -90 * high][:count]
            found |= {(anchor, positive, i + 1, n, -high, -s) for i, (s, n, _) in enumerate(fits)}
    return found


@pytest.fixture
def small(monkeypatch):
    monkeypatch.setattr(negatives, "MEMBERS", 4)
    monkeypatch.setattr(negatives, "STEP", 16)
    monkeypatch.setattr(negatives, "FIRST_SHARE", 4)
    monkeypatch.setattr(negatives, "BATCH_BYTES", 1500)


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_negatives_equal_comparing_all_rows(spark, small, spread):
    """Clusters, copies, ties, zeros, short vectors and rows that can't take part."""
    random = np.random.default_rng(2)
    centres = random.normal(size=(5, 8))
    rows = [
        (i, (centres[i % 5] + spread * random.normal(size=8)).tolist(), int(random.integers(3)), "x", None, "y") for i in range(400)
    ]
    rows += [(400 + i, rows[0][1], i % 3, None, None, None) for i in range(60)]
    rows += [(500 + i, [float(i % 3), 1.0], i % 2, None, None, None) for i in range(30)]
    rows += [(600, [0.0] * 8, 1, None, None, None), (610, [], 1, None, None, None), (620, [1e6] * 8, 2, None, None, None)]
    rows += [
        (630, None, 1, None, None, None), (640, [1.0, None], 1, None, None, None), (650, [float("nan")], 1, None, None, None),
        (660, [float("inf")], 1, None, None, None), (670, [1.0], None, None, None, None), (None, [1.0], 1, None, None, None),
    ]
    frame = spark.createDataFrame([*rows, rows[0], rows[405]], COLUMNS).repartition(5)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows)


def test_walks_end_early_where_clusters_lie_apart():
    """The members' candidates come first, so few of the others are looked at."""
    random = np.random.default_rng(3)
    vectors = np.repeat(np.eye(8) * 100, 50, axis=0) + random.integers(-3, 4, size=(400, 8))
    batch = {"ids": np.arange(400), "labels": np.zeros(400, np.int64), "vectors": vectors}
    seen = []

    class Counted(negatives.Walk):
        def keep(self, new):
            seen.append(new.shape[1])
            super().keep(new)

    limits = np.full((400, 1), negatives.LOWEST)
    for cluster in negatives.clusters(vectors):
        walk = Counted(cluster, batch, limits, -limits, True, 5)
        walk.take(batch["ids"], batch["labels"], vectors, np.linalg.norm(vectors, axis=1))
        for place, _, score, other in walk.results().T:
            assert place // 50 == other // 50 and score == vectors[place] @ vectors[other]
    assert sum(seen) < 400 * 400


def test_tables_without_anchors_give_no_rows(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert negatives.hard_negatives(nothing, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, None, None, None)], COLUMNS)
    assert negatives.hard_negatives(one, F.lit(False)).count() == 0
    assert negatives.hard_negatives(one, F.lit(True)).count() == 0
