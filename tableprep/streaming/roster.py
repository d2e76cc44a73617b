"""One current record per employee, kept up to date as staff lines arrive.

The line loader stores each new line once. From the new lines of a micro-batch
one row per employee is written: per column the last present cell with its
place in the order of uploads, and the number of lines. The roster is the merge
of these rows, a maximum and a sum, so neither the order of arrival nor repeated
delivery matters, and a replayed micro-batch replaces its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.missing import text_present
from tableprep.streaming.staff_lines import STAFF_DATA, StaffLineLoader

CELLS = [c for c in STAFF_DATA if c != "employee_id"]


class RosterLoader(StaffLineLoader):
    """Line loader that also keeps the roster. ``uploads`` (batch_id, uploaded_at)
    dates the batches; lines of a batch it lacks are older than all others."""

    def __init__(self, out_dir: str, uploads: DataFrame):
        super().__init__(out_dir)
        self.uploads = uploads.groupBy("batch_id").agg(F.max("uploaded_at").alias("uploaded_at"))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        super().__call__(batch, epoch)
        lines = batch.sparkSession.read.parquet(f"{self.path('lines')}/epoch={epoch}").join(self.uploads, "batch_id", "left")
        lines = lines.withColumn("employee_id", text_present(F.col("employee_id"))).where("employee_id is not null")
        place = [F.col("uploaded_at"), F.col("batch_id"), F.col("line_no")]
        last = [F.max(F.when(text_present(F.col(c)).isNotNull(), F.struct(*place, F.col(c).alias("cell")))).alias(c) for c in CELLS]
        newest = lines.groupBy("employee_id").agg(*last, F.max(F.struct(*place)).alias("last"), F.count(F.lit(1)).alias("line_count"))
        newest.write.mode("overwrite").parquet(f"{self.path('roster')}/epoch={epoch}")


def roster(spark: SparkSession, out_dir: str) -> DataFrame:
    """employee_id, the last present cell of every other data column, last_batch_id, line_count."""
    newest = spark.read.parquet(f"{out_dir.rstrip('/')}/roster")
    merged = newest.groupBy("employee_id").agg(
        *[F.max(c)["cell"].alias(c) for c in CELLS], F.max("last")["batch_id"].alias("last_batch_id"),
        F.sum("line_count").alias("line_count"))
    return merged.select("employee_id", *CELLS, "last_batch_id", "line_count")
