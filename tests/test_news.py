"""Streams that pass on news, bar versions and spellings. The bars, ticks and symbols that
are not read from the test tables are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwright.operators import bars
from tickwright.plans import batch
from tickwright.sources.landed import read_table
from tickwright.streaming import news

from .compare import normalize


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def test_versions_of_all_bars_end_in_the_latest(spark, sf):
    current = batch.bar_version_history(spark, sf).where("valid_to is null")
    latest = batch.bar_latest(spark, sf)
    columns = [c for c in latest.columns if c != "seq"]
    assert normalize(current.select(*columns).collect()) == normalize(latest.select(*columns).collect())
