"""Reusable DataFrame operators.

- ``ranking``: global and per-group top-k.
- ``cohorts``: several labelled, possibly overlapping cohorts compared in one pass.
- ``timeseries``: skew-safe rolling mean, period-on-period growth, first/last endpoints.
- ``graph``: connected components, stationary random-walk rank, triangle counts.
"""
