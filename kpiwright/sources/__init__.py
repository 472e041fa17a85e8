"""Readers for the raw feeds and the versioned table store."""

from kpiwright.sources.feeds import Feeds, import_csv_feeds, read_csv_feed, read_feed
from kpiwright.sources.store import TableStore

__all__ = ["Feeds", "TableStore", "read_csv_feed", "read_feed"]
