"""Analyses implemented as DataFrame transformations.

They assume the data may be heavily skewed towards any one donor, place or feed. Before a window or array
collects rows per key, the data is aggregated to a grain whose cardinality is bounded by the date range.
"""
