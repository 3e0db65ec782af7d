"""Operators for processing many time series in parallel.

Long format has one row per series and timestamp. Packed format has one row per series, with a `times` array and
one array per measure. Aggregate to one point per period first: series length is then bounded by the number of
periods rather than the raw row count per key, which keeps window partitions and packed rows small.
"""
