"""Structured Streaming jobs: dispense rows and fetched pages as they arrive."""
