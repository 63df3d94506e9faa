"""Operators for preparing training text: identification, deduplication, search, extraction and encoding."""
