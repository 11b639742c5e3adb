"""Folders and small notes on any file system that Spark reaches.

A folder that batches are written to keeps numbered notes beside its data, in
``_notes``. The newest note says what counts; it appears whole or not at all, so
a batch takes effect in one step and a reader never sees half of it.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = _place(spark, path)
    return system.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, place = _place(spark, path)
    return system.exists(place) and system.getFileStatus(place).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    system, place = _place(spark, path)
    system.mkdirs(place)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written itself."""
    system, place = _place(spark, path)
    system.delete(place, True)


def names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder; none if there is no such folder."""
    system, place = _place(spark, path)
    return sorted(s.getPath().getName() for s in system.listStatus(place)) if system.exists(place) else []


def newest_note(spark: SparkSession, folder: str) -> tuple[int, dict[str, Any]]:
    """Number and content of a folder's newest note; -1 and nothing if it has none."""
    notes = [n for n in names(spark, f"{folder}/_notes") if n.endswith(".json")]
    if not notes:
        return -1, {}
    system, place = _place(spark, f"{folder}/_notes/{notes[-1]}")
    stream = system.open(place)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(notes[-1].removesuffix(".json")), json.loads(text)


def write_note(spark: SparkSession, folder: str, number: int, content: dict[str, Any]) -> None:
    """Add a note under ``number``, which must be new. It is written under another name
    first, then renamed."""
    system, draft = _place(spark, f"{folder}/_notes/.{uuid.uuid4().hex}")
    stream = system.create(draft)
    try:
        stream.write(bytearray(json.dumps(content), "utf-8"))
    finally:
        stream.close()
    _, note = _place(spark, f"{folder}/_notes/{number:012d}.json")
    if system.exists(note) or not system.rename(draft, note):
        raise RuntimeError(f"{note} exists: another job writes to {folder}")
