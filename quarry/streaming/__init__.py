"""Structured Streaming jobs: incremental file ingest, streaming silver, streaming word count."""
