"""Check arriving payroll entries against the history before them.

Fences and known categories are learned from the history once and stored. Each
micro-batch drops entries that earlier ones have checked and writes the others,
with their faults, to its own folder: ``passed`` or ``quarantined``. A replayed
micro-batch replaces its folders, so entries are neither lost nor doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.missing import col_ref
from tableprep.operators.profile import iqr_fences, outlier_test
from tableprep.streaming.staff_lines import earlier_epochs, path_exists

FAULTS = ["outlier_columns", "unseen_columns"]


class EntryChecker:
    """foreachBatch handler that checks entries, one per ``key``, under ``out_dir``."""

    def __init__(self, out_dir: str, key: str, numbers: Sequence[str], categories: Sequence[str]):
        self.out_dir, self.key = out_dir.rstrip("/"), key
        self.numbers, self.categories = list(numbers), list(categories)

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def learn(self, history: DataFrame) -> None:
        """Store the fences and known values of the history, unless an earlier run did.
        Columns without present values have neither and are not checked."""
        spark = history.sparkSession
        if not path_exists(spark, f"{self.path('known')}/_SUCCESS"):
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col_ref(c).alias("value")) for c in self.categories])
            known = history.select(F.inline(cells)).where("value is not null").distinct()
            known.write.mode("overwrite").parquet(self.path("known"))
        if not path_exists(spark, f"{self.path('fences')}/_SUCCESS"):
            fences = [(c, float(f[2]), float(f[3])) for c, f in iqr_fences(history, self.numbers).items() if f and f[2] is not None]
            spark.createDataFrame(fences, "column_name string, lower double, upper double").write.mode("overwrite").parquet(
                self.path("fences"))

    def faults(self, entries: DataFrame) -> DataFrame:
        """entries with the names of their outlying numbers and of their unseen categories."""
        spark = entries.sparkSession
        fences = {r["column_name"]: r for r in spark.read.parquet(self.path("fences")).collect()}
        types = {f.name: f.dataType for f in entries.schema.fields}
        outlying = [F.when(outlier_test(c, types[c], fences[c]["lower"], fences[c]["upper"]), F.lit(c))
                    for c in self.numbers if c in fences]
        known = spark.read.parquet(self.path("known"))
        checked = {r["column_name"] for r in known.select("column_name").distinct().collect()}
        cells = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(c).alias("column_name"), col_ref(c).alias("value"))
                          for i, c in enumerate(self.categories)])
        cells = entries.select(self.key, F.inline(cells)).where(F.col("value").isNotNull() & F.col("column_name").isin(*checked))
        # Values are looked up once each, however many entries have them.
        new = cells.select("column_name", "value").distinct().join(known, ["column_name", "value"], "left_anti")
        unseen = cells.join(new, ["column_name", "value"]).groupBy(self.key).agg(
            F.sort_array(F.collect_list(F.struct("at", "column_name")))["column_name"].alias("unseen_columns"))
        none = F.array().cast("array<string>")
        return (entries.withColumn("outlier_columns", F.array_compact(F.array(*outlying)) if outlying else none)
                .join(unseen, self.key, "left").withColumn("unseen_columns", F.coalesce("unseen_columns", none)))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        new = batch.dropDuplicates([self.key])
        for name in ("passed", "quarantined"):
            if (earlier := earlier_epochs(batch.sparkSession, self.path(name), epoch)) is not None:
                new = new.join(earlier.select(self.key), self.key, "left_anti")
        judged = self.faults(new).persist()
        sound = (F.size("outlier_columns") == 0) & (F.size("unseen_columns") == 0)
        try:
            judged.where(sound).drop(*FAULTS).write.mode("overwrite").parquet(f"{self.path('passed')}/epoch={epoch}")
            judged.where(~sound).write.mode("overwrite").parquet(f"{self.path('quarantined')}/epoch={epoch}")
        finally:
            judged.unpersist()

    def run(self, source: DataFrame) -> None:
        """Check all that has arrived since the last run."""
        writer = source.writeStream.foreachBatch(self).option("checkpointLocation", self.path("_checkpoint"))
        writer.trigger(availableNow=True).start().awaitTermination()

    def results(self, entries: DataFrame) -> DataFrame:
        """key, passed and both lists of faults of all entries checked so far, which
        have the columns of ``entries``."""
        spark, schema, none = entries.sparkSession, entries.schema, F.array().cast("array<string>")
        if not path_exists(spark, self.path("passed")):
            return entries.limit(0).select(self.key, F.lit(True).alias("passed"), *[none.alias(c) for c in FAULTS])
        passed = spark.read.schema(schema).parquet(self.path("passed")).select(
            self.key, F.lit(True).alias("passed"), *[none.alias(c) for c in FAULTS])
        return passed.unionByName(spark.read.parquet(self.path("quarantined")).select(self.key, F.lit(False).alias("passed"), *FAULTS))
