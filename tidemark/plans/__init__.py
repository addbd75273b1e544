"""Reusable plan shapes: two-level running aggregates over an order column."""
