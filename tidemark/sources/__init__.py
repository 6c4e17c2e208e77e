"""Source tables and the Structured Streaming sources that read them incrementally."""
