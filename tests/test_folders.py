"""Streams read a table that is a folder of part files like one that is a single file."""

import os

import pytest

from ordervault.functions.scalar import fits_decimal
from ordervault.plans import streams
from tests.compare import normalize


@pytest.mark.parametrize("job, tables", [
    (streams.stream_order_item_agg_job, ["shop_order_items"]),
    (streams.stream_status_changes_job, ["shop_orders", "status_changes"]),
])
def test_folder_gives_what_a_file_gives(spark, tiny, tmp_path, job, tables):
    for table in tables:
        spark.read.parquet(os.path.join(tiny, f"{table}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    whole = normalize(job(spark, tiny).collect())
    assert whole and normalize(job(spark, str(tmp_path)).collect()) == whole


def test_fits_decimal_takes_doubles(spark):
    rows = spark.createDataFrame([(19.99, True), (29.99, True), (19.999, False), (1e9, False), (None, True)], "v double, fits boolean")
    assert all(r.fits == r.got for r in rows.withColumn("got", fits_decimal("v", 10, 2)).collect())
