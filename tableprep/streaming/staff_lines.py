"""Incremental loading of arriving staff lines with Structured Streaming.

Lines arrive as a stream; a line (batch_id, line_no) may be delivered more
than once, and arbitrarily late, so no watermark can bound the set of keys
already seen. The table of loaded lines is therefore itself the
de-duplication state: each micro-batch (``foreachBatch``)

1. drops copies inside the micro-batch,
2. anti-joins the new keys with the lines loaded by earlier epochs (the
   micro-batch's keys, when few, are broadcast so the store is scanned
   without a shuffle),
3. writes the new lines to ``lines/epoch=<id>``,
4. writes the new distinct data tuples (anti-joined with earlier ones) to
   ``tuples/epoch=<id>``, and
5. writes per-batch partial statistics of the new lines to
   ``stats/epoch=<id>``: lines, missing cells per column, new distinct
   tuples, first and last arrival.

Every write replaces its own epoch folder, and step 2 reads only earlier
epochs, so a micro-batch replayed after a failure (Spark re-runs the same
epoch id with the same offsets from its checkpoint) produces exactly the
same output: restarts neither lose nor double lines. Final per-batch
figures are sums, minima and maxima over the small statistics table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableprep.functions.missing import col_ref, text_missing

# A micro-batch with at most this many distinct keys is broadcast to find its
# keys among earlier epochs, so the stored table is scanned without a shuffle.
BROADCAST_KEYS = 2_000_000

STAFF_DATA = ["employee_id", "age", "salary", "department", "country", "join_date", "is_remote",
              "performance_score", "tenure_years", "office", "notes"]
KEYS = ["batch_id", "line_no"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def earlier_epochs(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """What the micro-batches before this one stored, None if there is nothing."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("epoch") < epoch)


def _unseen(new: DataFrame, earlier: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose keys are not in ``earlier``.

    When the new keys are few (counted, at most BROADCAST_KEYS) they are
    broadcast into a semi-join over the stored keys, which then scans the
    store map-side; only the few matches meet ``new`` in the anti-join.
    """
    if earlier is None:
        return new
    keys = list(keys)
    new_keys = new.select(*keys)
    if new_keys.count() <= BROADCAST_KEYS:
        seen = earlier.select(*keys).join(F.broadcast(new_keys), keys, "left_semi")
        return new.join(seen, keys, "left_anti")
    return new.join(earlier.select(*keys), keys, "left_anti")


def tuple_key(columns: Sequence[str] = STAFF_DATA):
    """A collision-safe key of the raw data cells; NULL differs from any text."""
    return F.sha2(F.to_json(F.array(*[col_ref(c) for c in columns])), 256)


class StaffLineLoader:
    """foreachBatch handler that maintains the line store under ``out_dir``."""

    def __init__(self, out_dir: str, data_columns: Sequence[str] = STAFF_DATA):
        self.out_dir = out_dir.rstrip("/")
        self.data_columns = list(data_columns)

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(KEYS).persist()
        target = f"{self.path('lines')}/epoch={epoch}"
        try:
            _unseen(fresh, earlier_epochs(spark, self.path("lines"), epoch), KEYS).write.mode("overwrite").parquet(target)
        finally:
            fresh.unpersist()
        lines = spark.read.parquet(target)

        distinct_tuples = lines.select("batch_id", tuple_key(self.data_columns).alias("tuple_key")).distinct().persist()
        t_target = f"{self.path('tuples')}/epoch={epoch}"
        try:
            tuples = _unseen(distinct_tuples, earlier_epochs(spark, self.path("tuples"), epoch), ["batch_id", "tuple_key"])
            tuples.write.mode("overwrite").parquet(t_target)
        finally:
            distinct_tuples.unpersist()
        new_tuples = spark.read.parquet(t_target).groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_tuples"))

        missing = [F.count_if(text_missing(col_ref(c))).alias(f"missing__{c}") for c in self.data_columns]
        stats = lines.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("lines"), *missing,
            F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
        stats = stats.join(new_tuples, "batch_id", "left").fillna(0, ["new_tuples"])
        stats.write.mode("overwrite").parquet(f"{self.path('stats')}/epoch={epoch}")


def run_stream(source: DataFrame, out_dir: str, checkpoint: str | None = None, trigger_once: bool = True,
               loader: StaffLineLoader | None = None):
    """Start the loader on a streaming DataFrame of staff rows.

    With ``trigger_once`` the query processes everything available and
    stops (returns after it finished); otherwise the running query is
    returned. Restarting with the same ``out_dir`` resumes from its
    checkpoint. ``loader`` may be one that keeps more than the lines.
    """
    loader = loader or StaffLineLoader(out_dir)
    writer = (source.writeStream.foreachBatch(loader)
                    .option("checkpointLocation", checkpoint or f"{out_dir.rstrip('/')}/_checkpoint"))
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def staff_stream_source(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                        files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of staff rows: Parquet files under source_dir matching pattern."""
    reader = spark.readStream.schema(schema).option("basePath", source_dir)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not any(ch in pattern for ch in "*?[{"):
        # A file stream needs a glob; a one-character class keeps the exact name.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def loaded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated line table: one row per (batch_id, line_no)."""
    path = f"{out_dir.rstrip('/')}/lines"
    return spark.read.parquet(path).drop("epoch")


def batch_overview(spark: SparkSession, out_dir: str) -> DataFrame:
    """batch_id, lines, missing_cells, duplicate_lines, first_received, last_received."""
    stats = spark.read.parquet(f"{out_dir.rstrip('/')}/stats")
    missing = None
    for c in STAFF_DATA:
        term = F.col(f"missing__{c}")
        missing = term if missing is None else missing + term
    agg = stats.groupBy("batch_id").agg(
        F.sum("lines").alias("lines"), F.sum(missing).alias("missing_cells"),
        F.sum("new_tuples").alias("tuples"),
        F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"))
    return agg.select("batch_id", F.col("lines").cast("long"), F.col("missing_cells").cast("long"),
                      (F.col("lines") - F.col("tuples")).cast("long").alias("duplicate_lines"),
                      "first_received", "last_received")


def missing_by_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """batch_id, column_name, missing_count, missing_pct for every data column."""
    stats = spark.read.parquet(f"{out_dir.rstrip('/')}/stats")
    agg = stats.groupBy("batch_id").agg(F.sum("lines").alias("lines"),
                                         *[F.sum(f"missing__{c}").alias(c) for c in STAFF_DATA])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing_count"))
                      for c in STAFF_DATA])
    return (agg.select("batch_id", "lines", F.inline(cells))
               .select("batch_id", "column_name", "missing_count",
                       (100.0 * F.col("missing_count") / F.col("lines")).alias("missing_pct")))
