"""tableprep: profile, clean and feature-encode large tables on Spark.

Every operator takes and returns Spark DataFrames and is built from native
Spark SQL expressions, so Catalyst can prune columns, push filters into the
scan and fuse projections. Statistics that a later step needs (quantile
fences, fills, vocabularies) are computed by distributed aggregates; only
results sized by the number of columns reach the Python driver.
"""

from tableprep.session import workspace_dir, new_run_dir

__all__ = ["workspace_dir", "new_run_dir"]
