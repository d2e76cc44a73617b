"""The whole service run, from uploaded CSV files to exports.

1. ingest the uploaded files (typed rows, quarantine, manifest);
2. read the files' records into one table with the staff columns, whatever
   their header spellings, with the upload's batch;
3. run every valid staff recipe on it (typing, cleaning, features), each
   step audited and checkpointed;
4. write per recipe the cleaned table as CSV, the feature table as Parquet
   and the JSON quality report, and return an index of what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableprep.plans import recipes, reports
from tableprep.session import materialize
from tableprep.sources import csv_export, csv_files
from tableprep.sources.staff_records import staff_records

def run_service(spark: SparkSession, files: DataFrame, batches: DataFrame, recipe_table: DataFrame,
                out_dir: str, inputs: Sequence[str] | None = None) -> DataFrame:
    """Run the service end to end into ``out_dir``; returns the index of outputs
    (artifact, recipe_id, path, rows)."""
    outcomes = csv_files.ingest_csv_files(files, f"{out_dir}/ingest")
    table = staff_records(files).join(batches.select("batch_id", "uploaded_at"), "batch_id", "left")
    table = materialize(table, "upload-records")
    index = [("ingest_report", None, f"{out_dir}/ingest/log", outcomes.count()),
             ("uploads_table", None, None, table.count())]

    checks = {(r["recipe_id"], r["step_no"]): r["valid"] for r in recipes.validate_recipes(recipe_table).collect()}
    runs = []
    for recipe_id, steps in sorted(recipes.load_recipes(recipe_table).items()):
        if steps[0].target_table != "staff_rows" or not all(checks[(recipe_id, s.step_no)] for s in steps):
            continue
        run = recipes.run_recipe(table, steps, ["file_id", "record_no"], inputs, keys=["file_id", "record_no"])
        runs.append(run)
        base = f"{out_dir}/recipe={recipe_id}"
        csv_export.export_csv(run.cleaned, f"{base}/cleaned_csv")
        index.append(("cleaned_csv", recipe_id, f"{base}/cleaned_csv", run.cleaned.count()))
        if run.features is not None:
            run.features.write.mode("overwrite").parquet(f"{base}/features")
            index.append(("feature_table", recipe_id, f"{base}/features",
                          spark.read.parquet(f"{base}/features").count()))
    if runs:
        reports.write_reports(spark, runs, f"{out_dir}/reports")
        index.append(("quality_reports", None, f"{out_dir}/reports", len(runs)))
    return spark.createDataFrame(index, "artifact string, recipe_id bigint, path string, rows bigint")
