"""Backfill of the bar history from the bar topic, one trade date at a time.

The accepted bars are decoded once and staged partitioned by trade date; then
each date is merged on its own, in ascending order, and recorded in a progress
folder afterwards. A stopped backfill resumes at the
first date without a progress marker, and running a date again changes
nothing because the merge keeps the greatest seq per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import files
from ..functions.time import utc_date
from ..operators import bars, history, records


def _done_dates(spark: SparkSession, progress_path: str) -> set:
    if not files.exists(spark, progress_path):
        return set()
    return {r[0] for r in spark.read.parquet(progress_path).select("trade_date").collect()}


def history_daily_backfill(
    spark: SparkSession,
    bar_records: DataFrame,
    table_path: str,
    quarantine_path: str,
    work_path: str,
    seed: DataFrame | None = None,
) -> str:
    """Merge the accepted bars of ``bar_records`` into the history table at
    ``table_path`` date by date; rejects go to ``quarantine_path``. Staged bars and
    progress markers live under ``work_path``; rerunning with the same
    ``work_path`` resumes. Returns the table path."""
    history.bar_table_create(spark, table_path, seed)
    table = history.history_table(spark, table_path)
    work_path = work_path.rstrip("/")
    staged_path = f"{work_path}/staged"
    progress_path = f"{work_path}/progress"
    if not files.exists(spark, f"{staged_path}/_SUCCESS"):
        distinct = records.distinct_records(bar_records)
        bars.bar_rejects(distinct).write.mode("overwrite").parquet(quarantine_path)
        accepted = bars.decode_bars(distinct).withColumn("trade_date", utc_date(F.col("trade_time")))
        accepted.write.mode("overwrite").partitionBy("trade_date").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    dates = sorted(r[0] for r in staged.select("trade_date").distinct().collect())
    done = _done_dates(spark, progress_path)
    for date in dates:
        if date in done:
            continue
        day = staged.where(F.col("trade_date") == F.lit(date)).drop("trade_date")
        history.bar_upsert(table, day, f"{work_path}#{date.isoformat()}")
        marker = spark.createDataFrame([(date,)], "trade_date date")
        marker.write.mode("append").parquet(progress_path)
    return table_path
