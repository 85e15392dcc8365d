"""Continuous jobs: split input, out-of-order arrival, restarts and replays."""

import os

import pytest
from pyspark.sql import functions as F

from ordervault.operators.aggregates import order_item_agg
from ordervault.plans.reports import daily_order_status_counts
from ordervault.sources.catalog import LandedTables
from ordervault.streaming import continuous as c
from ordervault.streaming.log import BatchLog, newest, summing
from tests.compare import normalize


def write_parts(df, folder, parts, key):
    """Write ``df`` as several files in ``folder`` by a hash of ``key`` (the arrival batches)."""
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        df.where(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1) \
          .write.parquet(os.path.join(folder, f"part{i:03d}"))


def move_parts(src, dst, names):
    for n in names:
        for f in os.listdir(os.path.join(src, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, n, f), os.path.join(dst, f"{n}-{f}"))


@pytest.mark.parametrize("compact_every", [c.COMPACT_EVERY, 1])
def test_order_line_totals_survive_restart(spark, odd, tmp_path, compact_every):
    items = LandedTables(spark, odd).order_items
    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    write_parts(items, staged, 4, "order_item_id")
    os.makedirs(live)
    log_root, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    move_parts(staged, live, ["part000", "part001"])
    c.order_line_totals(spark, c.file_stream(spark, live, items.schema, max_files_per_trigger=1),
                        log_root, ckpt, compact_every)
    move_parts(staged, live, ["part002", "part003"])        # the stopped job starts again
    log = c.order_line_totals(spark, c.file_stream(spark, live, items.schema, max_files_per_trigger=1),
                              log_root, ckpt, compact_every)
    assert len(log.committed()) == 4
    got = c.current_order_line_totals(log).collect()
    assert normalize(got) == normalize(order_item_agg(items).collect())


@pytest.mark.parametrize("compact_every", [c.COMPACT_EVERY, 2])
def test_daily_counts_count_repeated_rows_once(spark, odd, tmp_path, compact_every):
    orders = LandedTables(spark, odd).orders
    staged = str(tmp_path / "staged")
    # every row twice, in different files, so copies arrive in different batches
    write_parts(orders.unionByName(orders), staged, 3, "customer_id")
    log = c.daily_order_counts(spark, c.file_stream(spark, staged + "/part*", orders.schema,
                                                    max_files_per_trigger=1),
                               str(tmp_path / "log"), str(tmp_path / "ckpt"), compact_every)
    got = c.current_daily_order_counts(log).collect()
    assert normalize(got) == normalize(daily_order_status_counts(orders).collect())


def test_replayed_batch_is_not_applied_twice(spark, tmp_path):
    schema = c.DAILY_SCHEMA
    log = BatchLog(spark, str(tmp_path / "log"), schema)
    rows = spark.createDataFrame([(None, "pending", 2)], schema)   # made-up partial counts
    assert log.write(rows, 0) is True
    assert log.write(rows, 0) is False
    log.write(rows, 1)
    assert log.summed(["order_day", "status"], ["n_orders"]).collect()[0]["n_orders"] == 4
    log.compact(lambda r: r.groupBy("order_day", "status").agg(F.sum("n_orders").alias("n_orders")))
    log.write(rows, 2)
    assert log.summed(["order_day", "status"], ["n_orders"]).collect()[0]["n_orders"] == 6


def test_log_compacts_itself_every_few_batches(spark, tmp_path):
    schema = c.DAILY_SCHEMA
    log = BatchLog(spark, str(tmp_path / "log"), schema,
                   summing(["order_day", "status"], ["n_orders"], schema), compact_every=2)
    rows = spark.createDataFrame([(None, "pending", 2)], schema)   # made-up partial counts
    left = []
    for batch_id in range(5):
        log.write(rows, batch_id)
        left.append(log.pending())
    assert left == [[0], [], [2], [], [4]]
    assert log.write(rows, 3) is False                # a replayed batch stays applied once
    assert log.summed(["order_day", "status"], ["n_orders"]).collect()[0]["n_orders"] == 10


def test_newest_survives_compaction_between_versions(spark, tmp_path):
    schema = c.RECALC_SCHEMA
    log = BatchLog(spark, str(tmp_path / "log"), schema, newest(["order_id"]), compact_every=1)
    log.write(spark.createDataFrame([(1, 5), (2, 7)], "order_id bigint, total int"), 0)
    log.write(spark.createDataFrame([(1, 6)], "order_id bigint, total int"), 1)
    log.write(spark.createDataFrame([(2, 8)], "order_id bigint, total int"), 2)
    got = {r["order_id"]: int(r["total"]) for r in log.latest(["order_id"]).collect()}
    assert got == {1: 6, 2: 8}


def test_folded_batches_leave_no_markers_or_folders(spark, tmp_path):
    schema = c.RECALC_SCHEMA
    log = BatchLog(spark, str(tmp_path / "log"), schema, newest(["order_id"]), compact_every=2)
    for batch_id in range(9):
        log.write(spark.createDataFrame([(batch_id % 4, batch_id)], "order_id bigint, total int"), batch_id)
    assert log.committed() == list(range(9)) and log.last_committed() == 8 and log.is_committed(0)
    assert len([n for n in os.listdir(tmp_path / "log") if n.startswith("batch-")]) <= 3
    assert {r["order_id"]: int(r["total"]) for r in log.latest(["order_id"]).collect()} == {0: 8, 1: 5, 2: 6, 3: 7}
