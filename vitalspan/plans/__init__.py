"""Named jobs: each takes (spark, tables_dir) and returns a DataFrame.

`FirstDayPipeline` holds the shared intermediate plans (cohort, anchors,
windowed readings, gas series) so that jobs built from one instance share
scans and exchanges.
"""

from vitalspan.plans.pipeline import FirstDayPipeline

__all__ = ["FirstDayPipeline"]
