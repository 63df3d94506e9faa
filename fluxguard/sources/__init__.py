"""Readers and writers at the edges: topic tables and streams, dimensions, series storage."""
