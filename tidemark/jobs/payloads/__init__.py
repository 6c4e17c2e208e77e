"""Jobs that parse, validate and serialize JSON."""
