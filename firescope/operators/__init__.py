"""Operators Spark lacks: first-match zone lookup, skew-safe row numbering, first-delivery dedup,
keyed merge and connected components."""
