"""Structured Streaming jobs over delivered files: ingest, daily summary, alerts, hourly windows."""
