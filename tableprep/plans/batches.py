"""Per-upload typing, profiling and scoring of staff lines.

Every upload batch is its own table: its text columns are typed from its
own parse counts, and its profile and score use only its own lines. All
batches are handled together by grouping on ``batch_id`` (and the column
name, after unpivoting the data cells), never by a loop over batches, so
the work spreads over the cluster however many batches there are. One
batch may hold a large share of all lines: aggregates combine in each task
before they shuffle, and joins with per-batch figures deal a batch's rows over
``SHARES`` keys (``join_figures``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.copies import without_copies
from tableprep.functions.missing import col_ref, text_present
from tableprep.functions.parsing import is_number, parse_with_named_pattern, to_number
from tableprep.functions.parsing import DATE_PATTERNS
from tableprep.functions.stats import adjusted_skewness, pearson, quantiles_long
from tableprep.operators.coerce import (
    NUMERIC_THRESHOLD, DATETIME_THRESHOLD, TO_BIGINT, TO_BOOLEAN, TO_DOUBLE, TO_STRING, TO_TIMESTAMP,
    decide, parse_count_aggs, typed_value, with_parse_flags,
)
from tableprep.operators.quality import MIXED_HIGH, MIXED_LOW, WEIGHTS
from tableprep.session import materialize

# Data cells of a staff line, in table order.
STAFF_DATA = ["employee_id", "age", "salary", "department", "country", "join_date", "is_remote",
              "performance_score", "tenure_years", "office", "notes"]
BATCH, LINE = "batch_id", "line_no"
# Keys over which a join with per-batch figures deals the rows of one batch.
SHARES = 16
# Joins with figures take the lines of a batch in parts of at most so many line numbers.
PART, PART_LINES = "_part", 50_000
# What typing can do with a column: result type, method and date pattern.
RULES = [(TO_STRING, None, None), *[(t, m, None) for t in (TO_BIGINT, TO_DOUBLE) for m in ("strict", "to_numeric")],
         (TO_BOOLEAN, "strict", None), (TO_BOOLEAN, "boolean_map", None), *[(TO_TIMESTAMP, "to_datetime", name) for name, _, _ in DATE_PATTERNS]]


def join_figures(rows: DataFrame, figures: DataFrame, keys: Sequence[str], deal: str, how: str = "inner") -> DataFrame:
    """Join rows with figures that have one row per ``keys``. Rows of one key are
    dealt by a hash of ``deal``, and the figures are repeated for each share."""
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(col_ref(deal)), F.lit(SHARES)).cast("int"))
    repeated = figures.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return dealt.join(repeated, [*keys, "_share"], how).drop("_share")


def distinct_lines(staff: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (batch_id, line_no) with the given data columns.

    Re-delivered copies are identical in every column, so a hash distinct
    over the keys and the needed columns keeps exactly one row per line and
    shuffles only those columns.
    """
    cols = STAFF_DATA if columns is None else list(columns)
    return staff.select(BATCH, LINE, *[col_ref(c) for c in cols if c not in (BATCH, LINE)]).distinct()


def upload_lines(staff: DataFrame, columns: Sequence[str] = STAFF_DATA) -> DataFrame:
    """``distinct_lines`` with the part of its batch that each line is in.

    Lines stay where the upload put them, so those of a batch mostly lie together:
    aggregates per batch combine nearly all of their rows in the task that reads
    them, and joins with figures need not move lines.
    """
    return without_copies(staff.select(BATCH, batch_part(), LINE, *[col_ref(c) for c in columns]))


def batch_part() -> Column:
    """The part of its batch that a line is in, by its number."""
    return F.coalesce(F.floor(F.col(LINE) / PART_LINES), F.lit(0)).alias(PART)


def join_batches(lines: DataFrame, figures: DataFrame) -> DataFrame:
    """Join ``upload_lines`` with figures that have one row per batch. The figures
    are repeated for each part of a batch, so no task gets all lines of a large one."""
    parts = lines.select(BATCH, PART).distinct().join(figures, BATCH)
    # Spark knows the size of a written table, and moves no lines if it is small.
    return lines.join(materialize(parts, "batch-figures"), [BATCH, PART])


def data_cells(lines: DataFrame, columns: Sequence[str] = STAFF_DATA) -> DataFrame:
    """batch_id, line_no, column_name, raw, value (NULL when missing)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col_ref(c).alias("raw")) for c in columns])
    return (lines.select(BATCH, LINE, F.inline(cells))
                 .withColumn("value", text_present(F.col("raw"))))


def batch_decisions(cells: DataFrame) -> DataFrame:
    """Per (batch_id, column_name): parse counts and the typing decision."""
    stats = with_parse_flags(cells).groupBy(BATCH, "column_name").agg(*parse_count_aggs(F.col("value"), F.col(LINE)))
    return decide(stats)


def batch_rules(decisions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per batch: for the i-th column ``_rule{i}``, the place in ``RULES`` of what typing does with it."""
    rule = F.lit(None).cast("tinyint")
    for i, (to_type, method, pattern) in enumerate(RULES):
        same = (F.col("to_type") == to_type) & F.col("method").eqNullSafe(F.lit(method)) & F.col("pattern").eqNullSafe(F.lit(pattern))
        rule = F.when(same, F.lit(i).cast("tinyint")).otherwise(rule)
    # One small row per batch, so that the rules of many batches still fit a broadcast.
    return decisions.groupBy(BATCH).agg(*[F.max(F.when(F.col("column_name") == c, rule)).alias(f"_rule{i}") for i, c in enumerate(columns)])


def _with_rules(lines: DataFrame, decisions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``upload_lines`` with an array ``cells`` of column_name, raw and rule, the place in
    ``RULES`` of what typing does with the column in the line's batch."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col_ref(c).alias("raw"), F.col(f"_rule{i}").alias("rule"))
                      for i, c in enumerate(columns)])
    return join_batches(lines, batch_rules(decisions, columns)).select(BATCH, PART, LINE, cells.alias("cells"))


def _typed(raw: Column, rule: Column) -> tuple[Column, ...]:
    """(to_type, text, number, flag, ts) of a cell under a rule."""
    to_type, method, pattern = [F.array(*[F.lit(r[i]).cast("string") for r in RULES])[rule] for i in range(3)]
    return to_type, *typed_value(text_present(raw), to_type, pattern, method)


def typed_cells(lines: DataFrame, decisions: DataFrame, columns: Sequence[str] = STAFF_DATA) -> DataFrame:
    """Cells of ``upload_lines`` with their batch's decision applied:
    batch_id, line_no, column_name, to_type, raw, text, number, flag, ts."""
    cells = _with_rules(lines, decisions, columns).select(BATCH, LINE, F.inline("cells"))
    to_type, text, number, flag, ts = _typed(F.col("raw"), F.col("rule"))
    return cells.select(BATCH, LINE, "column_name", to_type.alias("to_type"), "raw", text.alias("text"), number.alias("number"),
                        flag.alias("flag"), ts.alias("ts"))


def typed_lines(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per line: batch_id, _part, line_no, and for the data columns in table
    order ``reprs``, their typed values as text, and ``numbers``."""
    def typed(cell: Column) -> Column:
        _, text, number, flag, ts = _typed(cell["raw"], cell["rule"])
        return F.struct(_typed_repr(text, number, flag, ts).alias("repr"), number.alias("number"))

    typed_ = _with_rules(lines, decisions, STAFF_DATA).select(BATCH, PART, LINE, F.transform("cells", typed).alias("typed"))
    return typed_.select(BATCH, PART, LINE, F.col("typed.repr").alias("reprs"), F.col("typed.number").alias("numbers"))


def auto_convert_by_batch(staff: DataFrame) -> DataFrame:
    """The typed staff table in long form, one row per line and data column."""
    lines = upload_lines(staff)
    return typed_cells(lines, batch_decisions(data_cells(lines)))


def conversion_report_by_batch(staff: DataFrame) -> DataFrame:
    """batch_id, column_name, to_type, method, parse_ratio for each converted column."""
    d = batch_decisions(data_cells(distinct_lines(staff)))
    return (d.where("listed")
             .select(BATCH, "column_name", "to_type", "method", F.col("parse_ratio").cast("double")))


def conversion_losses(staff: DataFrame) -> DataFrame:
    """column_name, raw_value, cells, batches: the texts that typing turns into
    missing values, how many cells are lost and in how many batches.

    Equal texts of a batch's column are counted before they meet its decision.
    """
    cells = data_cells(distinct_lines(staff))
    decided = batch_decisions(cells).where("listed").select(BATCH, "column_name", "to_type", "method", "pattern")
    counted = cells.where(F.col("value").isNotNull()).groupBy(BATCH, "column_name", "value").agg(F.count(F.lit(1)).alias("cells"))
    _, number, flag, ts = typed_value(F.col("value"), F.col("to_type"), F.col("pattern"), F.col("method"))
    lost = join_figures(counted, decided, [BATCH, "column_name"], "value").where(number.isNull() & flag.isNull() & ts.isNull())
    return lost.groupBy("column_name", F.col("value").alias("raw_value")).agg(
        F.sum("cells").alias("cells"), F.count(F.lit(1)).alias("batches"))


def upload_drift(staff: DataFrame, uploads: DataFrame) -> DataFrame:
    """Each upload's columns beside those of the previous upload from the same
    source system: share of missing cells and detected type."""
    cells = data_cells(distinct_lines(staff))
    columns = batch_decisions(cells).select(
        BATCH, "column_name", (100.0 * (F.col("lines") - F.col("present")) / F.col("lines")).alias("missing_pct"),
        F.when(F.col("present") > 0, F.col("to_type")).alias("detected_type"))
    columns = materialize(columns, "upload-columns")
    # An upload is one narrow row here, whatever its size.
    before = Window.partitionBy("source_system").orderBy("uploaded_at", BATCH)
    order = uploads.join(columns.select(BATCH).distinct(), BATCH).select(BATCH, "source_system", F.lag(BATCH).over(before).alias("previous_batch_id"))
    previous = columns.select(F.col(BATCH).alias("previous_batch_id"), "column_name", F.col("missing_pct").alias("previous_missing_pct"),
                              F.col("detected_type").alias("previous_type"))
    return order.join(columns, BATCH).join(previous, ["previous_batch_id", "column_name"], "left").select(
        BATCH, "column_name", "source_system", "previous_batch_id", "missing_pct", "previous_missing_pct", "detected_type", "previous_type",
        (F.col("detected_type") != F.col("previous_type")).alias("type_changed"))


def numeric_by_batch(lines: DataFrame, column: str) -> DataFrame:
    """Per batch: present, parsing, converted (ratio >= 0.90) for one text column."""
    v = text_present(col_ref(column))
    return (lines.groupBy(BATCH)
                 .agg(F.count(v).alias("present"), F.count_if(is_number(v)).alias("parsing"))
                 .withColumn("converted", (F.col("present") > 0) &
                             (F.col("parsing") / F.col("present") >= NUMERIC_THRESHOLD)))


def salary_outliers_by_batch(staff: DataFrame, column: str = "salary", k: float = 1.5) -> DataFrame:
    """batch_id, converted, parsed, q1, q3, lower, upper, outliers per batch."""
    lines = distinct_lines(staff, [column])
    conv = numeric_by_batch(lines, column)
    values = (join_figures(lines, conv.where("converted").select(BATCH), [BATCH], LINE)
                   .select(BATCH, LINE, F.lit(column).alias("column_name"), to_number(text_present(col_ref(column))).alias("v"))
                   .where(F.col("v").isNotNull()))
    qs = quantiles_long(values, [BATCH], [0.25, 0.75], ["q1", "q3"])
    fences = qs.select(BATCH, "n", "q1", "q3", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
                       (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"))
    outs = (join_figures(values, fences, [BATCH], LINE)
                  .groupBy(BATCH).agg(F.count_if((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))).alias("outliers")))
    return (conv.join(fences, BATCH, "left").join(outs, BATCH, "left")
                .select(BATCH, "converted",
                        F.when(F.col("converted"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("parsed"),
                        "q1", "q3", "lower", "upper", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers")))


def correlation_by_batch(staff: DataFrame, x: str = "age", y: str = "tenure_years") -> DataFrame:
    """batch_id, pairs, correlation of two text columns after per-batch numeric coercion."""
    lines = distinct_lines(staff, [x, y])
    cx = numeric_by_batch(lines, x).select(BATCH, F.col("converted").alias("_cx"))
    cy = numeric_by_batch(lines, y).select(BATCH, F.col("converted").alias("_cy"))
    both = cx.join(cy, BATCH)
    xv = F.when(F.col("_cx"), to_number(text_present(col_ref(x))))
    yv = F.when(F.col("_cy"), to_number(text_present(col_ref(y))))
    j = join_figures(lines, both, [BATCH], LINE).select(BATCH, xv.alias("_x"), yv.alias("_y"))
    return j.groupBy(BATCH).agg(
        F.count_if(F.col("_x").isNotNull() & F.col("_y").isNotNull()).alias("pairs"),
        pearson(F.col("_x"), F.col("_y")).alias("correlation"))


def dedupe_by_batch(staff: DataFrame, columns: Sequence[str] = STAFF_DATA) -> DataFrame:
    """batch_id, line_no (the first of each set of equal lines), dropped_copies.

    Grouping on the batch and every data cell, with map-side combining, so a
    data tuple repeated across a third of a batch costs one row per task.
    """
    lines = distinct_lines(staff)
    return (lines.groupBy(BATCH, *[col_ref(c) for c in columns])
                 .agg(F.min(LINE).alias(LINE), (F.count(F.lit(1)) - 1).alias("dropped_copies"))
                 .select(BATCH, LINE, "dropped_copies"))


def join_dates_by_batch(staff: DataFrame, column: str = "join_date") -> DataFrame:
    """Per batch: guess the date pattern from the first present value (in
    line order) and convert when at least 90% of present values fit it.

    Returns one row per staff row: batch_id, line_no, raw, value, pattern,
    ratio, converted.
    """
    lines = distinct_lines(staff, [column]).select(BATCH, LINE, text_present(col_ref(column)).alias("value"))
    v = F.col("value")
    stats = with_parse_flags(lines).groupBy(BATCH).agg(
        F.count(v).alias("present"),
        F.min_by("_pidx", F.when(v.isNotNull(), F.col(LINE))).alias("first_pattern"),
        *[F.count_if(f"_d{i}").alias(f"d{i}") for i in range(len(DATE_PATTERNS))])
    pattern = F.lit(None).cast("string")
    hits = F.lit(0)
    for i, (name, _, _) in enumerate(DATE_PATTERNS):
        pattern = F.when(F.col("first_pattern") == i, F.lit(name)).otherwise(pattern)
        hits = F.when(F.col("first_pattern") == i, F.col(f"d{i}")).otherwise(hits)
    ratio = F.when(F.col("present") > 0, hits / F.col("present")).otherwise(F.lit(0.0))
    decided = stats.select(BATCH, pattern.alias("pattern"), ratio.alias("ratio"))
    decided = decided.withColumn("converted", F.col("pattern").isNotNull() & (F.col("ratio") >= DATETIME_THRESHOLD))
    j = join_figures(staff, decided, [BATCH], LINE, "left")
    raw = col_ref(column)
    value = F.when(F.col("converted"), parse_with_named_pattern(text_present(raw), F.col("pattern")))
    return j.select(BATCH, LINE, raw.alias("raw"), value.alias("value"), "pattern",
                    F.coalesce("ratio", F.lit(0.0)).alias("ratio"), F.coalesce("converted", F.lit(False)).alias("converted"))


def _typed_repr(text: Column, number: Column, flag: Column, ts: Column) -> Column:
    return F.coalesce(F.concat(F.lit("s"), text), F.concat(F.lit("n"), number.cast("string")),
                      F.concat(F.lit("b"), flag.cast("string")), F.concat(F.lit("t"), ts.cast("string")))


def batch_profile_parts(staff: DataFrame, k: float = 1.5, columns: bool = True):
    """(per-batch score table, per-column profile table or None without ``columns``).

    Lines are typed once and written; everything else is an aggregate of them. A score
    needs only a line's numbers, its count of gaps and a digest of its typed values,
    so the values themselves are written for column profiles alone."""
    lines = upload_lines(staff)
    decisions = materialize(batch_decisions(data_cells(lines)), "upload-types")
    # 16 bytes of the digest tell lines apart, and are half as much to write and move.
    digest = F.substring(F.unhex(F.sha2(F.to_json("reprs"), 256)), 1, 16)
    gaps = F.size(F.filter("reprs", lambda r: r.isNull())).cast("tinyint")
    typed = materialize(typed_lines(lines, decisions).select(
        BATCH, PART, "numbers", gaps.alias("gaps"), digest.alias("digest"), *(["reprs"] if columns else [])), "typed-lines")

    # Exact quartiles of numeric cells per (batch, column): bracketed, skew-safe.
    nums = typed.select(BATCH, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("numbers")[i].alias("v")) for i, c in enumerate(STAFF_DATA)]))).where("v is not null")
    qs = quantiles_long(nums, [BATCH, "column_name"], [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = materialize(qs.select(BATCH, "column_name", "q1", "median", "q3",
                                   (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
                                   (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper")), "upload-fences")
    limits = fences.groupBy(BATCH).agg(*[F.max(F.when(F.col("column_name") == c, F.col(side))).alias(f"_{side}{i}")
                                         for i, c in enumerate(STAFF_DATA) for side in ("lower", "upper")])
    is_out = [F.coalesce((F.col("numbers")[i] < F.col(f"_lower{i}")) | (F.col("numbers")[i] > F.col(f"_upper{i}")), F.lit(False))
              for i in range(len(STAFF_DATA))]
    flagged = join_batches(typed.select(BATCH, PART, "numbers"), limits).select(BATCH, F.array(*is_out).alias("out"))
    outliers = flagged.groupBy(BATCH).agg(F.count_if(F.array_contains("out", True)).alias("outlier_rows"),
                                          *[F.count_if(F.col("out")[i]).alias(f"_out{i}") for i in range(len(STAFF_DATA))])
    line_outliers = outliers.select(BATCH, "outlier_rows")
    col_outliers = outliers.select(BATCH, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_out{i}").alias("outliers")) for i, c in enumerate(STAFF_DATA)])))

    # Lines with equal typed values are duplicates; only a digest of them moves.
    copies = typed.groupBy(BATCH, "digest").agg(F.count(F.lit(1)).alias("n"))
    dups = copies.groupBy(BATCH).agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))

    missing = typed.groupBy(BATCH).agg(F.sum("gaps").alias("missing_cells"))
    dtype = (decisions.where(F.col("to_type") == TO_STRING)
                      .groupBy(BATCH).agg(F.count(F.lit(1)).alias("string_cols"),
                                          F.count_if((F.col("numeric_ratio") >= MIXED_LOW) &
                                                     (F.col("numeric_ratio") < MIXED_HIGH)).alias("mixed_cols")))
    ncols = len(STAFF_DATA)
    score_tbl = (dups.join(missing, BATCH).join(line_outliers, BATCH, "left").join(dtype, BATCH, "left")
                     .fillna(0, ["outlier_rows", "string_cols", "mixed_cols"]))
    n = F.col("lines")
    mp = F.lit(WEIGHTS["missing"]) * F.col("missing_cells") / (n * ncols)
    dp = F.lit(WEIGHTS["duplicate"]) * (n - F.col("distinct_lines")) / n
    op = F.lit(WEIGHTS["outlier"]) * F.col("outlier_rows") / n
    tp = F.lit(WEIGHTS["dtype"]) * F.when(F.col("string_cols") > 0, F.col("mixed_cols") / F.col("string_cols")).otherwise(F.lit(0.0))
    raw_score = F.lit(100.0) - mp - dp - op - tp
    score = F.greatest(F.lit(0), F.least(F.lit(100), F.bround(raw_score, 0).cast("int")))
    scores = score_tbl.select(BATCH, n.alias("lines"), score.alias("score"), mp.alias("missing_penalty"),
                              dp.alias("duplicate_penalty"), op.alias("outlier_penalty"), tp.alias("dtype_penalty"),
                              F.col("missing_cells").cast("long").alias("missing_cells"),
                              (n - F.col("distinct_lines")).cast("long").alias("duplicate_lines"),
                              F.col("outlier_rows").cast("long").alias("outlier_rows"))

    if not columns:
        return scores, None

    # Per-column profile.
    cells = typed.select(BATCH, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("reprs")[i].alias("repr"), F.col("numbers")[i].alias("number")) for i, c in enumerate(STAFF_DATA)])))
    per_col = cells.groupBy(BATCH, "column_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("repr").alias("present"),
        F.avg("number").alias("mean"), F.min("number").alias("min"), F.max("number").alias("max"),
        F.skewness("number").alias("_g1"), F.count("number").alias("_n"))
    values = cells.where(F.col("repr").isNotNull()).select(BATCH, "column_name", "repr").distinct()
    unique = values.groupBy(BATCH, "column_name").agg(F.count(F.lit(1)).alias("unique_values"))
    per_col = (per_col.join(decisions.select(BATCH, "column_name", "to_type", "method", "parse_ratio", "numeric_ratio"),
                            [BATCH, "column_name"])
                      .join(unique, [BATCH, "column_name"], "left").fillna(0, ["unique_values"])
                      .join(fences, [BATCH, "column_name"], "left")
                      .join(col_outliers, [BATCH, "column_name"], "left"))
    role = (F.when(F.col("to_type").isin(TO_BIGINT, TO_DOUBLE), F.lit("numerical"))
             .when(F.col("to_type") == TO_BOOLEAN, F.lit("boolean"))
             .when(F.col("to_type") == TO_TIMESTAMP, F.lit("datetime")).otherwise(F.lit("categorical")))
    profile_tbl = per_col.select(
        BATCH, "column_name", "to_type", role.alias("role"), "method", "parse_ratio",
        F.col("present").cast("long").alias("present"),
        (F.col("lines") - F.col("present")).cast("long").alias("missing"),
        (100.0 * (F.col("lines") - F.col("present")) / F.col("lines")).alias("missing_pct"),
        F.col("unique_values").cast("long").alias("unique_values"),
        "mean", "min", "max", "q1", "median", "q3",
        adjusted_skewness(F.col("_n"), F.col("_g1"), F.col("min"), F.col("max")).alias("skewness"),
        F.when(F.col("to_type").isin(TO_BIGINT, TO_DOUBLE), F.coalesce("outliers", F.lit(0))).cast("long").alias("outliers"),
        F.col("numeric_ratio").alias("numeric_ratio"))
    return scores, profile_tbl


def batch_quality_scores(staff: DataFrame) -> DataFrame:
    """Per batch after its own typing: lines, score and the four penalties."""
    scores, _ = batch_profile_parts(staff, columns=False)
    return scores


def upload_profile_by_batch(staff: DataFrame) -> DataFrame:
    """Per batch and data column: type decision and profile, with the
    batch's score and penalties repeated on each of its rows."""
    scores, profile_tbl = batch_profile_parts(staff)
    return profile_tbl.join(scores.select(BATCH, "score", "missing_penalty", "duplicate_penalty",
                                          "outlier_penalty", "dtype_penalty"), BATCH)


__all__ = ["distinct_lines", "upload_lines", "join_batches", "data_cells", "batch_decisions", "typed_lines", "typed_cells", "auto_convert_by_batch",
           "conversion_report_by_batch", "conversion_losses", "upload_drift", "join_figures", "numeric_by_batch", "salary_outliers_by_batch", "correlation_by_batch",
           "dedupe_by_batch", "join_dates_by_batch", "batch_profile_parts", "batch_quality_scores",
           "upload_profile_by_batch", "STAFF_DATA"]
