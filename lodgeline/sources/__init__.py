"""Readers with declared schemas, the page snapshot, live fetching and table sinks."""
