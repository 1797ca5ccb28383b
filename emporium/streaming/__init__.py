"""Structured Streaming jobs: snapshot ingestion, latest-reading upserts and daily sales."""

from emporium.streaming.weather import ingest_snapshots, snapshot_stream, upsert_latest
from emporium.streaming.sales import daily_sales_stream

__all__ = ["ingest_snapshots", "snapshot_stream", "upsert_latest", "daily_sales_stream"]
