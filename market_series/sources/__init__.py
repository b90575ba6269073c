"""Readers for input tables, and writers for results, exports and incrementally updated tables."""
