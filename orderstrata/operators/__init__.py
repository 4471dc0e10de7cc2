"""Reusable DataFrame transformations: cleaning, revenue, Gold and skew-safe primitives."""
