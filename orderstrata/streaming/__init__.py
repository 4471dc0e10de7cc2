"""Structured Streaming jobs that incrementally update the medallion layers and live reports."""
