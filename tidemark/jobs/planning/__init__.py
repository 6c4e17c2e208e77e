"""Jobs that size and plan reads before any stream runs."""
