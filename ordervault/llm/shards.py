"""Sharding by extendible hashing: a bucket splits on one more hash bit until it fits.

A record's address is the hash of its key, followed by the hash of its row
number. The directory starts with one bucket for everything; every bucket over
the byte limit is split on the next bit of the address, and the others stay as
they are. Rows with one and the same key are split only once the bits of the
key's hash are used up, so even a key that holds a third of all rows ends up in
shards within the limit. Only a single record larger than the limit exceeds it.

Buckets are decided on sums per address prefix, STEP bits at a time, which are
combined in the map tasks; records themselves are not moved to find their shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.staging import documents, staged

#: Address bits that one pass over the sizes decides.
STEP = 12
#: Text bytes of a shard at most.
SHARD_BYTES = 16_000_000


def assign_shards(records: DataFrame, key: str, size: Column, limit: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Give every record a shard of at most ``limit`` bytes.

    Returns one row per record: ``key`` and the columns of ``carry``, then
    ``bytes``, ``shard`` (the address bits of its bucket, empty if everything
    fits one shard), ``shard_bytes`` and ``shard_records``. A null size counts as
    0 bytes; null keys are a key like any other. An empty table gives an empty
    result.
    """
    bits = lambda number: F.lpad(F.bin(number), 64, "0")
    named = dict.fromkeys((key, *carry))
    addressed = staged(records.select(
        *[F.col(f"`{c}`").alias(f"record_{i}") for i, c in enumerate(named)], F.coalesce(size.cast("long"), F.lit(0)).alias("bytes"),
        F.concat(bits(F.xxhash64(F.col(f"`{key}`"))), bits(F.xxhash64(F.monotonically_increasing_id()))).alias("address")), "shard-sizes")

    rows, done, depth = addressed, [], 0
    while True:
        upto = depth + STEP
        rows = rows.withColumn("cell", F.substring("address", 1, upto))
        cells = rows.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        nested = staged(cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(upto)))).withColumn(
            "bucket", F.expr("substring(cell, 1, depth)")), "shard-cells")
        buckets = nested.groupBy("depth", "bucket").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_records"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_records") == 1)
        # Of the buckets around a cell that fit, the widest is its shard.
        shard = nested.join(buckets.where(fits), ["depth", "bucket"]).groupBy("cell").agg(
            F.min(F.struct("depth", "bucket", "shard_bytes", "shard_records")).alias("shard"))
        shard = staged(cells.select("cell").join(shard, "cell", "left"), "shard-directory")
        found = rows.join(shard, "cell")
        done.append(found.where("shard IS NOT NULL").select(
            *[F.col(f"record_{i}").alias(c) for i, c in enumerate(named)], "bytes", F.col("shard.bucket").alias("shard"), "shard.shard_bytes", "shard.shard_records"))
        if shard.where("shard IS NULL").isEmpty():
            return reduce(DataFrame.unionAll, done)
        rows, depth = found.where("shard IS NULL").drop("shard", "cell"), upto


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, by its id and the bytes of its text."""
    return assign_shards(documents(spark, sf_dir), "doc_id", F.octet_length("text"), SHARD_BYTES)
