"""DataFrame transformations that perform no file I/O.

Unless documented otherwise, operators on daily bars expect one row per symbol and date with null
for missing values, as produced by `bars.clean_history`. A deduplicated series has at most 366 rows
a year, so it fits in a single task. Ticks, requests and holdings have no such bound; their
operators split hot keys with `skew` and `slices`.
"""
