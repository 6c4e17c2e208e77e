"""Batch DataFrame transformations for auditing sources, copies, offset logs and payloads."""
