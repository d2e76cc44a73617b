"""Ready-to-run jobs over the service's tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir`` (``<tables_dir>/<table>.parquet``) and returns a
DataFrame. Where a job's result can be stated in SQL, the SQL sits beside
it as a module constant ending in ``_SQL``; the test suite runs it in DuckDB
over the same tables and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one table of the service from ``<tables_dir>/<name>.parquet``.

    With ``spread`` a table whose scan has fewer splits than the cluster has
    cores (a small file, or one large row group) is redistributed round-robin
    so the aggregates after it run on every core. Large inputs already scan
    in many splits and are left as they are.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin repartition to the default parallelism when the input has
    fewer partitions than that."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
