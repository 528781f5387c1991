"""Reusable table operations: corrections, checks, top-N per key, graph clustering, writes."""
