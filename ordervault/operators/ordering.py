"""Rank and successor within groups, without putting a whole group in one task.

A window ``partitionBy(key).orderBy(o)`` sends every row of a key to one
task; a key holding a third of the rows would stall the job on one executor.
Here the rows are range-partitioned on ``(key, o)`` instead, so a hot key is
spread over many consecutive partitions:

1. range-partition on (key, o) and checkpoint, which fixes which rows each
   partition holds;
2. rank rows and find their successor inside each (partition, key) slice;
   a slice is at most one partition's worth of rows;
3. summarise every slice as one row (partition, key, rows, first o); a key
   has one slice per partition it spans, so this table's groups are bounded
   by the number of partitions, and a running sum over it gives each slice's
   offset while ``lead`` gives the first value of the key's next slice;
4. join the slice summary back: rank = offset + local rank, successor =
   local successor or, for a slice's last row, the next slice's first value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordervault.operators.graph import checkpointed


def rank_and_next(df: DataFrame, key: str, order: str, num_partitions: int | None = None,
                  rank_col: str = "rank", next_col: str = "next") -> DataFrame:
    """Add the 1-based rank of each row by ``order`` within ``key`` and the next ``order`` value.

    ``order`` must be unique within a key. The last row of a key has a NULL successor.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n, key, order)).withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", key).orderBy(order)
    ranked = (ranged.withColumn("_local_rank", F.row_number().over(local))
              .withColumn("_local_next", F.lead(order).over(local)))
    slices = (ranged.groupBy("_pid", key)
              .agg(F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_first")))
    across = Window.partitionBy(key).orderBy("_pid")
    slices = (slices
              .withColumn("_offset", F.coalesce(F.sum("_rows").over(
                  across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_next_first", F.lead("_first").over(across))
              .select("_pid", key, "_offset", "_next_first"))
    return (ranked.join(slices, ["_pid", key])
            .withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("int"))
            .withColumn(next_col, F.coalesce(F.col("_local_next"), F.col("_next_first")))
            .drop("_pid", "_local_rank", "_local_next", "_offset", "_next_first"))
