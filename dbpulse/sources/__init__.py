"""Scans, declared schemas, curation and the capture-log sink."""
