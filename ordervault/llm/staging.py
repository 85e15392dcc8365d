"""Intermediate tables of the corpus jobs, and texts that travel compressed.

A table that several later steps read is written once as Parquet under the
session's shared folder. It cuts the lineage like a checkpoint, at a fraction
of the size, and a lost executor costs no more than its own tasks. Spark
removes the folder when the session ends.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordervault.session import new_run_dir


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder path in shared storage, removed when the session ends."""
    path = new_run_dir(spark, purpose)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to shared storage and read it back."""
    path = f"{fresh_folder(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document table of a folder of tables."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def pack(text: bytes) -> bytes:
    """Compress one text for a shuffle; :func:`unpack` restores it."""
    return len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return pa.decompress(packed[8:], decompressed_size=size, codec="zstd", asbytes=True) if size else b""
