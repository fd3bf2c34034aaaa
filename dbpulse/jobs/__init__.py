"""Scheduled jobs built from the reports."""
