"""Shared corpus utilities: input rules, staging, skew-safe grouping and connected components."""
