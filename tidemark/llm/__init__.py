"""Text corpus preparation for language model training: filter, deduplicate, score, mix, shard.

Nothing else in the library depends on this subpackage. Its `README.md` describes each operator.

All operators process texts of any length without truncation, return an empty result for empty
input, and accept extra columns with arbitrary names.
"""
