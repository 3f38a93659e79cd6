"""Readers and writers: stored tables, CSV exports, reports and models."""
