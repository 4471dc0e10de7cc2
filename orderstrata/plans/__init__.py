"""Batch jobs that process orders through the Bronze, Silver and Gold layers."""
