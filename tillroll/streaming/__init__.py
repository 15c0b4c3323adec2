"""Structured Streaming jobs: feed files to RAW, RAW batches to staging, running monthly revenue."""
