"""Where jobs keep their intermediate and output tables.

Jobs that cut lineage or write tables use the shared folder named by the
cluster in ``spark.checkpoint.dir``. Only a local session without that
setting (as in tests) gets a private folder; on a cluster it must be set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def workspace_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a local one if unset."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        path = tempfile.mkdtemp(prefix="tableprep-")
        spark.conf.set(_CHECKPOINT_KEY, path)
        spark.sparkContext.setCheckpointDir(path)
        return path
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the workspace for one run of a job."""
    base = workspace_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write df as Parquet to a fresh folder of the shared workspace and read
    it back: the lineage is cut and the rows are computed once (a reliable
    ``checkpoint()`` of an uncached DataFrame computes them twice)."""
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
