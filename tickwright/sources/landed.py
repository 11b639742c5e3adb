"""Readers for landed topics and vendor responses, in batch and as streams.

Landed data is Parquet with a fixed schema, one folder per table or one file per
table in a shared folder. Batch reads go through ``spark.read`` so Catalyst can
prune columns and push filters into the scan; streams use the file source with
the same schema. A live deployment reads a topic with ``topic_scan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..files import is_folder
from ..schemas import RECORD, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """One landed table read in batch with its declared schema.

    ``min_partitions`` shuffles the rows into that many tasks before they are
    decoded, topic records by their identity. It helps where a table is a few
    files that can't be split and is off by default."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if not min_partitions:
        return df
    return df.repartition(min_partitions, *(["topic", "partition", "offset"] if schema is RECORD else []))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One landed table read as a stream.

    ``data_dir/name.parquet`` may be a folder that receives new files, or a
    single file in ``data_dir``; the file source cannot watch a lone file, so
    then the folder is watched with a glob that admits only that file."""
    schema = schema or TABLE_SCHEMAS[name]
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of a topic folder and the folders inside it."""
    return spark.read.schema(RECORD).option("recursiveFileLookup", "true").parquet(path)


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic folder and the folders inside it, as a stream."""
    reader = spark.readStream.schema(RECORD).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_scan(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a comma-separated set of topics on a Kafka cluster and
    return records in the landed schema (key and value as strings).

    ``min_partitions`` splits each micro-batch's offset ranges over more tasks
    than the topic has partitions, so decoding uses the whole cluster without
    a shuffle. Needs the Spark Kafka connector on the class path."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.selectExpr(
        "CAST(key AS STRING) AS key",
        "CAST(value AS STRING) AS value",
        "topic",
        "partition",
        "offset",
        "timestamp",
    )
