"""ordervault: an order-management warehouse built as Spark DataFrame jobs.

Tables of customers, products, orders and order lines are copied from a source
system into a warehouse, shaped into staging models and an order mart, changed
in bulk (status changes, total recalculation, merges), checked against their
declared constraints and data tests before publishing, and described by a
model-lineage graph that can be queried. Every job is a lazy DataFrame plan
that Spark optimises and runs across the cluster.

Sub-packages:

- ``sources``    reading landed tables, replication, versioned table storage
- ``functions``  column expressions shared by the jobs
- ``operators``  joins, aggregates, updates, checks and graph traversal
- ``plans``      the models, reports, catalog and lineage jobs
- ``streaming``  continuous versions of the update and aggregate jobs
"""

__all__ = ["contracts", "session"]
