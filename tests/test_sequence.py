"""The chunked order-dependent helpers equal a plain per-key scan, also when
keys span many chunks and chunks are empty or hold one row."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tickwright.functions.sequence import previous_in_order, running_max_before

from .compare import normalize


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    keys = ["hot"] * (n // 2) + [rng.choice(["a", "b", "c"]) for _ in range(n - n // 2)]
    orders = rng.sample(range(-2 * n, 3 * n), n)
    values = [rng.choice([None, *range(-20, 50)]) for _ in range(n)]
    return [(k, o, v) for k, o, v in zip(keys, orders, values)]


def _plain_previous(rows):
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"])
    pdf["prev_v"] = pdf.groupby("k")["v"].shift(1)
    pdf["prev_o"] = pdf.groupby("k")["o"].shift(1)
    return [
        (r.k, r.o, None if pd.isna(r.v) else int(r.v), None if pd.isna(r.prev_v) else int(r.prev_v),
         None if pd.isna(r.prev_o) else int(r.prev_o))
        for r in pdf.itertuples()
    ]


def _plain_running_max(rows):
    out = []
    for k in {r[0] for r in rows}:
        best = None
        for _, o, v in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            out.append((k, o, v, best))
            if v is not None:
                best = v if best is None else max(best, v)
    return out


@pytest.mark.parametrize("seed,chunk", [(1, 1), (2, 3), (3, 7), (4, 1000)])
def test_previous_in_order_matches_a_plain_scan(spark, seed, chunk):
    rows = _rows(seed, 200)
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = previous_in_order(df, ["k"], "o", ["v", "o"], chunk_size=chunk)
    assert normalize(got.select("k", "o", "v", "prev_v", "prev_o").collect()) == normalize(_plain_previous(rows))


@pytest.mark.parametrize("seed,chunk", [(5, 1), (6, 4), (7, 9), (8, 1000)])
def test_running_max_before_matches_a_plain_scan(spark, seed, chunk):
    rows = _rows(seed, 200)
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = running_max_before(df, ["k"], "o", "v", "m", chunk_size=chunk)
    assert normalize(got.select("k", "o", "v", "m").collect()) == normalize(_plain_running_max(rows))
