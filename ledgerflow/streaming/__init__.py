"""Structured Streaming jobs: incremental cleaning of postings and a live loan report."""
