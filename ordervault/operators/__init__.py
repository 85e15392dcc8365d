"""Relational building blocks: joins, aggregates, updates, checks, graph walks."""
