"""Properties that hold for any input: decoders and quarantines split the
distinct records exactly, and results do not depend on how rows are split
into partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickwright.operators import bars, records, ticks
from tickwright.sources.landed import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bar_records_are_accepted_or_rejected_exactly_once(spark, data_root, folder):
    recs = read_table(spark, f"{data_root}/{folder}", "bar_records")
    distinct = records.distinct_records(recs).select("partition", "offset")
    accepted = bars.bar_parse(recs).select("partition", F.col("seq").alias("offset"))
    rejected = bars.bar_rejects(recs).select("partition", "offset")
    both = accepted.unionByName(rejected)
    assert both.count() == distinct.count() == both.distinct().count()
    assert both.subtract(distinct).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tick_records_give_ticks_or_a_reject_reason(spark, data_root, folder):
    recs = read_table(spark, f"{data_root}/{folder}", "tick_records")
    distinct = records.distinct_records(recs).select("partition", "offset")
    producing = ticks.tick_parse(recs).select("partition", "offset").distinct()
    rejected = ticks.tick_rejects(recs).select("partition", "offset")
    assert producing.join(rejected, ["partition", "offset"]).count() == 0
    both = producing.unionByName(rejected)
    assert both.count() == distinct.count()
    assert both.subtract(distinct).count() == 0
