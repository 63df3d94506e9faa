"""Structured Streaming forms of the jobs: checkpointed, replay-safe, no watermark drops."""
