"""The spelling jobs over the service's tables."""

import os

from tableprep.jobs import spellings


def test_tables_keep_their_rows_and_use_canonical_spellings_only(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    found = {(r.column_name, r.value): r.canonical for r in spellings.category_spelling_map(spark, tables).collect()}
    for job, table, columns in ((spellings.staff_with_canonical_categories, "staff_rows", spellings.STAFF_CATEGORIES),
                                (spellings.payroll_with_canonical_categories, "payroll_metrics", spellings.PAYROLL_CATEGORIES)):
        raw = spark.read.parquet(f"{tables}/{table}.parquet")
        want = sorted(repr([found.get((c, r[c]), r[c]) for c in columns]) for r in raw.select(columns).collect())
        done = job(spark, tables)
        assert done.columns == raw.columns
        assert sorted(repr(list(r)) for r in done.select(columns).collect()) == want
