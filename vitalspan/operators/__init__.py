"""Reusable DataFrame operators: cohort linkage, label mapping, value
cleaning, time windows, as-of lookups, extremes, ordering and the store."""
