"""Shared pieces of the streaming jobs: sources, per-batch outputs and final results.

Every micro-batch writes its outputs under ``<name>/batch_id=<n>`` with overwrite, so
a batch that is replayed after a failure rewrites the same rows instead of adding
them twice; the outcome folder is written last and marks the batch as done.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from policybook.session import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet stream with a declared schema from a folder of files, or from one file."""
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def batch_path(out_dir: str, name: str, batch_id: int) -> str:
    return f"{out_dir}/{name}/batch_id={batch_id}"


def all_batches(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """Everything written under ``name`` by all batches (empty with ``schema`` if none ran)."""
    root = f"{out_dir}/{name}"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
