"""An exactly-once batch log for ``foreachBatch`` sinks, read back by merging.

Plain Parquet cannot be updated in place, so a continuous job does not
rewrite its target table on every micro-batch (that would cost the whole
table per batch). Instead each micro-batch appends its changed rows to a
log folder named by the batch id, then marks the batch committed with one
atomic file creation. Readers see only committed batches and merge them:
``latest`` (newest row per key, for upserts) or ``summed`` (additive
partial aggregates, for running totals).

Exactly once: when a query restarts, Structured Streaming re-runs the last
uncommitted batch with the same id and the same input. A batch whose marker
already exists is skipped; one that stopped part-way is overwritten.

The log grows by one small folder per batch; ``compact`` folds it into a
single published base version (see :class:`TableStore`), after which reads
touch only the base and the batches written since. A log built with a
``merge`` (how its rows combine: :func:`summing` or :func:`newest`) and
``compact_every`` compacts itself after a commit leaves that many batches
above the base, so a long-running job's reads stay bounded by the base plus
at most ``compact_every`` batches. Compaction rewrites the merged table, so
``compact_every`` trades that rewrite against the number of small folders
each read opens. A crash during compaction leaves the old base published;
the next commit compacts again. Every batch up to the base is committed, so its
marker and folder are no longer needed; a compaction removes those that the one
before it had folded, if this log wrote them in this run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordervault.sources.store import TableStore

BATCH_COLUMN = "_batch"
COMMITTED = "_committed"


def newest_rows(rows: DataFrame, keys: list[str], order: str = BATCH_COLUMN) -> DataFrame:
    """Newest logged row per key (highest ``order``, then highest batch), without the batch column."""
    others = [c for c in rows.columns if c not in keys]
    # max_by is decomposable: a key logged in many batches is reduced map-side
    best = (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.struct(order, BATCH_COLUMN)).alias("_w")))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others]).drop(BATCH_COLUMN)


def summed_rows(rows: DataFrame, keys: list[str], measures: list[str], schema: T.StructType) -> DataFrame:
    """Sum of logged partial aggregates per key, each measure kept at its logged type."""
    types = {f.name: f.dataType for f in schema.fields}
    return rows.groupBy(*keys).agg(*[F.sum(m).cast(types[m]).alias(m) for m in measures])


def newest(keys: list[str], order: str = BATCH_COLUMN) -> Callable[[DataFrame], DataFrame]:
    """Merge for logs read as the newest row per key."""
    return lambda rows: newest_rows(rows, keys, order)


def summing(keys: list[str], measures: list[str], schema: T.StructType) -> Callable[[DataFrame], DataFrame]:
    """Merge for logs read as sums of partial aggregates."""
    return lambda rows: summed_rows(rows, keys, measures, schema)


def appended(rows: DataFrame) -> DataFrame:
    """Merge for logs read as every logged row: the rows themselves."""
    return rows.drop(BATCH_COLUMN)


class BatchLog:
    """Committed micro-batch outputs under ``root``, one folder per batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame] | None = None,
                 compact_every: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.compact_every = compact_every
        self._fs = TableStore(spark, self.root)      # file-system helpers and base versions

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"{batch_id:020d}"

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch-{self._name(batch_id)}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/{COMMITTED}/{self._name(batch_id)}"

    def _marked(self) -> list[int]:
        return sorted(int(n) for n in self._fs._list(f"{self.root}/{COMMITTED}"))

    def committed(self) -> list[int]:
        """Ids of all committed batches; they count up from 0."""
        base = self._base_batch()
        return [*range(base + 1), *(b for b in self._marked() if b > base)]

    def last_committed(self) -> int:
        """The newest committed batch, or -1."""
        return max([self._base_batch(), *self._marked()])

    def is_committed(self, batch_id: int) -> bool:
        return batch_id <= self._base_batch() or self._fs._exists(self._marker(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Append one batch's rows; a batch already committed is skipped. Returns True if written."""
        if self.is_committed(batch_id):
            return False
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                          F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
        self._fs.write_folder(self.batch_path(batch_id), out)
        self._fs._touch(self._marker(batch_id))
        self._compact_if_due()
        return True

    def pending(self) -> list[int]:
        """Committed batches not yet folded into the base."""
        base = self._base_batch()
        return [b for b in self._marked() if b > base]

    def _compact_if_due(self) -> None:
        if self.merge is not None and self.compact_every and len(self.pending()) >= self.compact_every:
            self.compact(self.merge)

    def sink(self, transform: Callable[[DataFrame, int], DataFrame]):
        """A ``foreachBatch`` function: transform the micro-batch, then append it."""
        def handle(batch: DataFrame, batch_id: int) -> None:
            if not self.is_committed(batch_id):
                self.write(transform(batch, batch_id), batch_id)
        return handle

    # ---------------------------------------------------------------- reading
    def _base_batch(self) -> int:
        versions = self._fs.published_versions("base")
        return int(versions[-1].split("-")[0]) if versions else -1

    def rows(self, upto: int | None = None) -> DataFrame:
        """Committed rows not yet folded into the base (up to batch ``upto``), plus the base."""
        base_batch = self._base_batch()
        paths = [self.batch_path(b) for b in self._marked()
                 if b > base_batch and (upto is None or b <= upto)]
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        parts = []
        if base_batch >= 0:
            parts.append(self._fs.read("base"))
        if paths:
            parts.append(self.spark.read.schema(full).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], full)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def latest(self, keys: list[str], order: str = BATCH_COLUMN) -> DataFrame:
        """Newest row per key (highest ``order``, then highest batch)."""
        return newest_rows(self.rows(), keys, order)

    def summed(self, keys: list[str], measures: list[str]) -> DataFrame:
        """Sum of the logged partial aggregates per key."""
        return summed_rows(self.rows(), keys, measures, self.schema)

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Fold every committed batch into a new base: ``merge`` maps log rows to merged rows.

        The batches are fixed first, so a batch committed meanwhile stays in
        the log and is read on top of the new base.
        """
        last, folded = self.last_committed(), self._base_batch()
        if last <= folded:
            return
        merged = merge(self.rows(upto=last))
        version = f"{last:020d}-base"
        self._fs.write_named("base", version, merged.withColumn(BATCH_COLUMN, F.lit(last).cast("bigint")))
        self._fs.publish("base", version)
        for batch_id in self._marked():
            if batch_id <= folded and self._fs._remove(self._marker(batch_id)):
                self._fs._remove(self.batch_path(batch_id))
