"""Streaming table copy jobs covering static tables, restarts and growing tables."""
