"""Structured Streaming jobs: first-record dedup, running bucket, batter and daily figures, feed lines."""
