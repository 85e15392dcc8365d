"""Warehouse behaviour: model selection, table creation, conformance, replication reruns, storage."""

from datetime import datetime

import pytest

from ordervault.contracts import CONTRACTS
from ordervault.plans import warehouse
from ordervault.plans.catalog import census, namespace, table_census_job
from ordervault.sources.catalog import PROJECT_TABLES, LandedTables, UnknownSourceError, source_scan


def test_unknown_source_name_is_an_error(spark, odd):
    assert source_scan(spark, odd, "oms.orders").count() == LandedTables(spark, odd).orders.count()
    with pytest.raises(UnknownSourceError):
        source_scan(spark, odd, "oms.refunds")


def test_seeding_rejects_rows_that_break_the_contract(spark, odd, tmp_path):
    db = "seedtest"
    warehouse.create_tables(spark, db, str(tmp_path / "db"))
    source = warehouse.landed_source(spark, odd)
    rejected = warehouse.seed_table(spark, db, CONTRACTS["customers"], source("customers"))
    rows = source("customers").count()
    assert spark.table(f"{db}.customers").count() + rejected.count() == rows
    assert rejected.count() > 0      # names and phones beyond their widths, NULL e-mails
    described = {(r["table_name"], r["column_name"]): r
                 for r in warehouse.describe_columns(spark, db, ["orders"]).collect()}
    assert described[("orders", "status")]["max_length"] == 50
    assert described[("orders", "status")]["default_value"] == "pending"
    assert described[("orders", "customer_id")]["nullable"] is False


def test_census_lists_tables_in_name_order_and_leaves_no_database(spark, odd, tmp_path):
    t = LandedTables(spark, odd)
    before = {d.name for d in spark.catalog.listDatabases()}
    with namespace(spark, "censustest", str(tmp_path / "census"), {name: t.path(name) for name in PROJECT_TABLES}):
        rows = census(spark, "censustest").collect()
    assert [r["table_name"] for r in rows] == sorted(PROJECT_TABLES)
    assert rows[0]["row_count"] == t.read(sorted(PROJECT_TABLES)[0]).count()
    assert table_census_job(spark, odd).collect() == rows
    assert {d.name for d in spark.catalog.listDatabases()} == before
    assert t.orders.count() > 0
