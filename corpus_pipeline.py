"""From raw documents to token files in five stages.

``STAGES`` lists them; each takes the documents that the one before it kept and
all but the last return the same columns. ``run`` writes every stage's result to
shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import decontamination, line_cleaning, mixing, near_duplicates, token_files
from tableprep.llm.common import table
from tableprep.session import materialize, new_run_dir


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that aren't running text and documents with little else."""
    return line_cleaning.clean_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin documents until the sources have their target weights."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files; the result lists each document's place in them."""
    path = new_run_dir(spark, "token-files")
    return token_files.read_token_files(token_files.write_token_files(docs, path), path).withColumnRenamed("id", "doc_id")


STAGES = [("quality rules", clean), ("near duplicates", deduplicate), ("benchmark decontamination", decontaminate),
          ("source mix", mix), ("token files", tokenize)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
