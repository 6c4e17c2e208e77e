"""Run table streams and incrementally maintain the tables derived from them."""
