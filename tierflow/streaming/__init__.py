"""Structured Streaming jobs: publishing, parsing, lookup enrichment, dead letters, file arrival."""
