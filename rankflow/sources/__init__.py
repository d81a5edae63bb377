"""Readers and writers: typed table scans, ingestion of raw text, report sinks."""
