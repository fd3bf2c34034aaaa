"""Structured Streaming versions of the live-activity and change-rate reports."""
