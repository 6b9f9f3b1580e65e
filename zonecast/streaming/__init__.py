"""Structured Streaming jobs: keyed upserts of landed data, feed counts, the forecast listener, report refresh."""
