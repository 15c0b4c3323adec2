"""Reusable DataFrame operators: deduplication, merges, surrogate keys, calendars, ranking."""

from tillroll.operators import calendar, dedup, keys, merge, ranking

__all__ = ["calendar", "dedup", "keys", "merge", "ranking"]
