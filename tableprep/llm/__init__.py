"""Operators that turn raw text and web pages into training data for language
models: clean, deduplicate, decontaminate, mix, shard, tokenize and scan.

Every module holds one operator with its own general interface and a job
``(spark, tables_dir)`` that applies it to a whole table. Nothing else in the
library imports this package.
"""
