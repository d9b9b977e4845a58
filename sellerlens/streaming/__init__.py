"""Structured Streaming ingest of uploaded reports into clean tables."""
