"""Structured Streaming jobs: continuous ingest, windowed counts, outcomes, alerts, de-duplication."""
