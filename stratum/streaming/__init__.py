"""Structured Streaming jobs: watermarked, checkpointed, with idempotent upsert sinks."""
