"""Read planning along an offset axis: bounds, windows and split points for a whole table."""
