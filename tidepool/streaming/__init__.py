"""Incremental jobs: file streams, offset-tracking consumers, current-state merges."""
