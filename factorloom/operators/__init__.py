"""Reusable DataFrame transformations.

All operators share the same size assumptions. The number of dates is bounded by the calendar, so a
table with a few rows per date can be broadcast or sorted in a single task, as can the history of
one ticker or book once it has one row per date. Everything else is unbounded: tickers per date,
holdings per book and duplicate records per bar. Those are aggregated, or sorted using
``groups``.
"""
