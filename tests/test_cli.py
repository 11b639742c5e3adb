"""The streaming entry point runs a job from the command line with source,
sink and checkpoint locations, and a second run from the same checkpoint adds
nothing."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from tickwright import cli

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(args):
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run(
        [sys.executable, "-m", "tickwright.cli", *args], env=env, capture_output=True, text=True, timeout=600
    )


def test_watchlist_service_entry_point(data_root, tmp_path):
    src = tmp_path / "commands"
    src.mkdir()
    shutil.copy(os.path.join(data_root, "sf0.001", "watch_commands.parquet"), src / "part-0.parquet")
    args = [
        "watchlist-service", "--source", str(src), "--sink", str(tmp_path / "watchlist"),
        "--checkpoint", str(tmp_path / "ckpt"), "--log", str(tmp_path / "log"), "--once",
    ]
    first = _run(args)
    assert first.returncode == 0, first.stderr[-2000:]
    rows = pq.read_table(tmp_path / "watchlist").to_pylist()
    assert rows and all(r["symbol"] for r in rows)
    second = _run(args)
    assert second.returncode == 0, second.stderr[-2000:]
    assert sorted(map(str, pq.read_table(tmp_path / "watchlist").to_pylist())) == sorted(map(str, rows))


JOBS = {
    "live-average-feed": ("tick_records", []),
    "watched-average-feed": ("tick_records", ["--commands", "{commands}", "--work", "{out}/kept"]),
    "trailing-points": ("channel_messages", []),
    "bar-history-load": ("bar_records", ["--quarantine", "{out}/rejects"]),
    "bar-topic-fanout": ("bar_records", ["--quarantine", "{out}/rejects", "--channel-sink", "{out}/channel"]),
    "channel-relay": ("tick_records", ["--publisher", "tests.test_cli:counting_publisher"]),
    "record-dedup": ("bar_records", []),
    "tick-landing": ("tick_records", []),
    "quote-landing": ("quote_responses", ["--quarantine", "{out}/rejects"]),
    "console-preview": ("tick_records", []),
    "intraday-bar-publish": ("intraday_responses", []),
    "quote-tick-publish": ("quote_responses", []),
    "bar-corrections": ("bar_records", []),
    "bar-route": ("intraday_responses", ["--topic-folder", "{out}/topic", "--quarantine", "{out}/rejects"]),
    "quote-route": ("quote_responses", ["--topic-folder", "{out}/topic", "--channel-sink", "{out}/channel", "--commands", "{commands}"]),
    "market-feed": ("tick_records", ["--topics", "stock-analyzer"]),
    "average-levels": ("tick_records", []),
    "chart-series": ("channel_messages", ["--commands", "{commands}"]),
    "changed-bar-publish": ("intraday_responses", ["--topic-folder", "{out}/topic", "--work", "{out}/known"]),
    "price-alerts": ("tick_records", ["--work", "{out}/points", "--channel", "alerts"]),
}


def counting_publisher():
    """Stands in for a publish/subscribe service."""
    from tickwright.sources.sinks import Publisher

    class Counting(Publisher):
        def publish(self, channel, message):
            assert channel and message

    return Counting()


@pytest.mark.parametrize("job", sorted(JOBS))
def test_every_job_leaves_rows_in_its_sink(spark, data_root, tmp_path, job):
    """Each job runs from its own arguments, in this process."""
    table, more = JOBS[job]
    for name in (table, "watch_commands"):
        (tmp_path / name).mkdir()
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path / name / "part-0.parquet")
    places = {"out": tmp_path, "commands": tmp_path / "watch_commands"}
    args = [job, "--source", str(tmp_path / table), "--sink", str(tmp_path / "sink"), "--checkpoint", str(tmp_path / "ckpt")]
    cli.main([*args, "--once", *[a.format(**places) for a in more]])
    assert sum(pq.read_metadata(f).num_rows for f in (tmp_path / "sink").rglob("*.parquet")) > 0
