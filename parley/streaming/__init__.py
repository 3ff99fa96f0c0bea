"""Structured Streaming jobs over landed payloads and the archive."""
