"""Readers for the snapshot feed and the correction batches."""

from snaptally.sources.feed import (
    read_feed,
    read_requests,
    stream_feed, stream_table,
    table_path,
)

__all__ = ["read_feed", "read_requests", "stream_feed", "stream_table", "table_path"]
