"""Sinks: the stored usage table, its rejects and the ledger of processed files."""

from usagelens.sinks.store import UsageStore

__all__ = ["UsageStore"]
