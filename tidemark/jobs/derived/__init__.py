"""Jobs that incrementally maintain a derived table from a table stream."""
