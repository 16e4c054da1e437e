"""vitalspan: first-day intensive-care features on Apache Spark.

The library links a study cohort to hospital stays, anchors each record at
its first intensive-care transfer, cleans the vital signs and lab results of
the following 24 hours, aligns the oxygen series with as-of lookups, and
merges the resulting extremes and gradients into a keyed record store.

Every step is a DataFrame transformation; nothing is collected except the
bounded label vocabulary.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
