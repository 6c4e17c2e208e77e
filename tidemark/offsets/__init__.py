"""Offset types, offset ranges and batch planning for streams."""
