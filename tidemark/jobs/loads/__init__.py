"""Jobs that load a target in bulk or on a schedule."""
