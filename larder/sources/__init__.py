"""Readers for the raw exports: document collections, the outbox, relational tables and the courier API."""

from larder.sources.tables import read_table

__all__ = ["read_table"]
