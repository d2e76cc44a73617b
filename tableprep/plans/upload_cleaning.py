"""Clean every upload by the advice that its own profile gives.

Each upload is typed by its own cells. A column with at least 5% gaps is filled:
numbers with the median when they are skewed and with the mean otherwise, text
and flags with the most frequent value, dates with the nearest value before the
gap or else after it. Repeated records are then left out. Every filled cell is
listed, so that a user can see what is measured and what is made up.

All uploads are handled together. Lines are typed once and written with their typed
cells side by side; later steps read only the columns that they need. Lines stay where
the upload put them, but for repeated ones and those that wait for a neighbour's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.copies import with_firsts
from tableprep.functions.missing import text_present
from tableprep.functions.parsing import DATE_PATTERNS, FALSE_TOKENS, NUMBER_PATTERN, STRICT_FALSE, STRICT_TRUE, TRUE_TOKENS, strip_space
from tableprep.functions.stats import adjusted_skewness, quantiles_long
from tableprep.operators.coerce import TO_BIGINT, TO_BOOLEAN, TO_DOUBLE, TO_STRING, TO_TIMESTAMP
from tableprep.plans.batches import BATCH, LINE, PART, RULES, STAFF_DATA, batch_decisions, batch_part, batch_rules, data_cells, join_batches
from tableprep.session import materialize

#: Columns that are typed and filled; employee numbers and notes can't be guessed.
FILLED = [c for c in STAFF_DATA if c not in ("employee_id", "notes")]
#: Share of gaps, in percent, from which a column is filled.
GAPS = 5
SKEWED = 1.0
COLUMN = [BATCH, "column_name"]


def _places(*types: str, method: str | None = None) -> list[int]:
    """Places in RULES of the rules with these result types (and this method)."""
    return [i for i, rule in enumerate(RULES) if rule[0] in types and method in (None, rule[1])]


def _date_text(cell: Column, rule: Column) -> Column:
    """A date cell as yyyy-MM-dd HH:mm:ss, or NULL if it doesn't have the rule's pattern or is no real date."""
    text = F.lit(None).cast("string")
    for name, regex, (year, month, day, *time) in DATE_PATTERNS:
        date = F.concat_ws("-", *[F.substring(cell, *at) for at in (year, month, day)])
        clock = F.concat_ws(":", *[F.substring(cell, *at) for at in time]) if time[0] else F.lit("00:00:00")
        [place] = [i for i in _places(TO_TIMESTAMP) if RULES[i][2] == name]
        text = F.when(rule == place, F.when(cell.rlike(regex), F.concat_ws(" ", date, clock))).otherwise(text)
    return text


NUMBERS, DATES = _places(TO_BIGINT, TO_DOUBLE), _places(TO_TIMESTAMP)
STRICT_FLAGS, FLAGS = _places(TO_BOOLEAN, method="strict"), _places(TO_BOOLEAN, method="boolean_map")


def _usable(cell: Column, rule: Column) -> Column:
    """A cell as its rule reads it: trimmed, or a date in the usual form."""
    # Most texts begin and end with a visible ASCII character, which is far cheaper to see than to trim.
    bare = cell.between("!", "~") & F.substring(cell, -1, 1).between("!", "~")
    return F.when(rule.isin(DATES), _date_text(cell, rule)).when(rule.isin(NUMBERS + FLAGS) & ~bare, strip_space(cell)).otherwise(cell)


def _number(cell: Column, rule: Column) -> Column:
    return F.when(rule.isin(NUMBERS) & cell.rlike(NUMBER_PATTERN), cell.try_cast("double"))


def _text(cell: Column, rule: Column) -> Column:
    def flag(token: Column, true: list[str], false: list[str]) -> Column:
        return F.when(token.isin(true), F.lit("true")).when(token.isin(false), F.lit("false"))

    return (F.when(rule.isin(_places(TO_STRING)), cell)
             .when(rule.isin(DATES), F.when((cell >= "0001") & cell.try_cast("timestamp_ntz").isNotNull(), cell))
             .when(rule.isin(STRICT_FLAGS), flag(cell, STRICT_TRUE, STRICT_FALSE))
             .when(rule.isin(FLAGS), flag(F.lower(cell), TRUE_TOKENS, FALSE_TOKENS)))


def typed_lines(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Lines with the i-th column of FILLED as ``number{i}`` or, if it isn't numeric, as
    ``text{i}`` (true, false; dates as yyyy-MM-dd HH:mm:ss); both are NULL for a gap."""
    n, kept = range(len(FILLED)), [BATCH, PART, LINE, "first"]
    rules = [F.col(f"_rule{i}") for i in n]
    ruled = join_batches(lines, batch_rules(decisions, FILLED)).select(
        *kept, F.array("employee_id").alias("ids"), F.array("notes").alias("notes"), *rules, *[text_present(F.col(c)).alias(f"cell{i}") for i, c in enumerate(FILLED)])
    # Spark splits a projection with a higher-order function into short methods, which run
    # compiled. Without one the cells of a line would be typed by one method that is too long for that.
    ruled = ruled.select(*kept, F.transform("ids", text_present)[0].alias("employee_id"), "notes", *rules,
                         *[_usable(F.col(f"cell{i}"), rules[i]).alias(f"cell{i}") for i in n])
    return ruled.select(*kept, "employee_id", F.transform("notes", text_present)[0].alias("notes"),
                        *[_number(F.col(f"cell{i}"), rules[i]).alias(f"number{i}") for i in n],
                        *[_text(F.col(f"cell{i}"), rules[i]).alias(f"text{i}") for i in n])


def _cells(lines: DataFrame, columns: list[str], *names: str) -> DataFrame:
    """One row per line and column with the columns ``{name}{i}`` of each name."""
    # Without a column there are no rows, but the same fields.
    cells = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{name}{FILLED.index(c)}").alias(name) for name in names]) for c in columns or FILLED[:1]]
    return lines.where(F.lit(bool(columns))).select(BATCH, PART, LINE, F.inline(F.array(*cells)))


def _by_batch(columns: DataFrame, *names: str) -> DataFrame:
    """The reverse: one row per batch, from one per batch and column."""
    return columns.groupBy(BATCH).agg(*[F.max(F.when(F.col("column_name") == c, F.col(name))).alias(f"{name}{i}")
                                        for i, c in enumerate(FILLED) for name in names])


def gappy_columns(typed: DataFrame, decisions: DataFrame) -> DataFrame:
    """(batch_id, column_name, action, mean, n) of each column to fill."""
    figures = _cells(typed, FILLED, "number", "text").groupBy(*COLUMN).agg(
        F.count(F.lit(1)).alias("lines"), F.count("text").alias("texts"), F.avg("number").alias("mean"), F.count("number").alias("n"),
        F.skewness("number").alias("g1"), F.min("number").alias("low"), F.max("number").alias("high"))
    present = F.col("texts") + F.col("n")
    skewed = F.abs(adjusted_skewness(F.col("n"), F.col("g1"), F.col("low"), F.col("high"))) >= SKEWED
    action = (F.when(F.col("to_type").isin(TO_BIGINT, TO_DOUBLE), F.when(skewed, "median").otherwise("mean"))
               .when(F.col("to_type") == TO_TIMESTAMP, "directional").otherwise("mode"))
    gappy = figures.where((present > 0) & ((F.col("lines") - present) * 100 >= GAPS * F.col("lines")))
    return gappy.join(decisions.select(*COLUMN, "to_type"), COLUMN).select(*COLUMN, action.alias("action"), "mean", "n")


def column_fills(acted: DataFrame, gappy: DataFrame, acts: dict[str, list[str]]) -> DataFrame:
    """(batch_id, column_name, action, fill, cell) of each column to fill: the fill if it is a
    number, and as text. Both are NULL for dates, which take their neighbours' values. ``acted`` are typed lines with ``action{i}``,
    and ``acts`` names the columns that an action fills in any batch."""
    values = _cells(acted, acts["median"], "action", "number").where("action = 'median' and number is not null")
    medians = quantiles_long(values.select(*COLUMN, F.col("number").alias("v")), COLUMN, [0.5], ["median"],
                             counts=gappy.where("action = 'median'").select(*COLUMN, "n")).drop("n")
    texts = _cells(acted, acts["mode"], "action", "text").where("action = 'mode' and text is not null")
    counted = texts.groupBy(*COLUMN, "text").agg(F.count(F.lit(1)).alias("times"))
    modes = counted.groupBy(*COLUMN).agg(F.min(F.struct(-F.col("times"), "text"))["text"].alias("mode"))
    fill = F.when(F.col("action") == "mean", F.col("mean")).otherwise(F.col("median"))
    return gappy.join(medians, COLUMN, "left").join(modes, COLUMN, "left").select(*COLUMN, "action", fill.alias("fill"), F.coalesce("mode", _plain(fill)).alias("cell"))


def nearest_dates(acted: DataFrame, columns: list[str]) -> DataFrame:
    """(batch_id, line_no, column_name, text) for each gap of the date columns to fill:
    the value of the nearest earlier line that has one, else of the nearest later line.

    Lines are put in order within parts of a batch. What a part lacks comes from the
    last value of the parts before it, or the first of those after it."""
    # Spark aggregates values of fixed width, such as timestamps, without sorting them.
    cells = _cells(acted, columns, "action", "text").where("action = 'directional'").withColumn("ts", F.col("text").cast("timestamp_ntz")).drop("action", "text")
    part = [*COLUMN, PART]

    def running(line: Column) -> Window:
        return Window.partitionBy(*part).orderBy(line, F.col("ts").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    near = cells.select(*part, LINE, "ts", *[F.last("ts", ignorenulls=True).over(running(line)).alias(name) for name, line in
                                             (("before", F.col(LINE).asc()), ("after", F.col(LINE).desc()))]).where("ts is null")
    known = F.when(F.col("ts").isNotNull(), F.col(LINE))
    ends = cells.groupBy(*part).agg(F.min_by("ts", known).alias("head"), F.max_by("ts", known).alias("tail"))
    # One row per part of a batch here, whatever its lines.
    others = [F.last(end, ignorenulls=True).over(Window.partitionBy(*COLUMN).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{end}")
              for end, order in (("tail", F.col(PART).asc()), ("head", F.col(PART).desc()))]
    return near.join(ends.select(*part, *others), part).select(
        BATCH, LINE, "column_name", F.coalesce("before", "_tail", "after", "_head").cast("string").alias("text"))


def _plain(number: Column) -> Column:
    """A number as a CSV cell: whole numbers without a point."""
    whole = F.floor(number)
    return F.when((whole == number) & (F.abs(number) < 1e15), whole.cast("string")).otherwise(number.cast("string"))


def cleaned_lines(filled: DataFrame, dates: DataFrame) -> DataFrame:
    """The first of each set of equal lines with its typed cells and their fills as text.
    ``filled`` are typed lines with ``action{i}`` and the fill as text, ``cell{i}``."""
    n = range(len(FILLED))
    waits = [(F.col(f"action{i}") == "directional") & F.col(f"text{i}").isNull() for i in n]
    lines = filled.where("first").select(BATCH, LINE, "employee_id", "notes", F.coalesce(F.greatest(*waits), F.lit(False)).alias("waits"), *[
        F.coalesce(F.col(f"text{i}"), _plain(F.col(f"number{i}")), F.col(f"cell{i}")).alias(c) for i, c in enumerate(FILLED)])
    near = dates.groupBy(BATCH, LINE).agg(*[F.max(F.when(F.col("column_name") == c, F.col("text"))).alias(f"date{i}") for i, c in enumerate(FILLED)])
    waiting = lines.where("waits").join(near, [BATCH, LINE], "left").select(
        BATCH, LINE, "employee_id", "notes", *[F.coalesce(c, f"date{i}").alias(c) for i, c in enumerate(FILLED)])
    columns = [BATCH, LINE, *STAFF_DATA]
    return lines.where("not waits").select(*columns).unionByName(waiting.select(*columns))


def clean_uploads(staff: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned uploads to ``out_dir`` and return their filled cells:
    batch_id, line_no, column_name, action, number, text. Cells of repeated
    records are listed too, although the written uploads leave those out."""
    lines = with_firsts(staff.select(BATCH, LINE, *STAFF_DATA), LINE, [BATCH, *STAFF_DATA]).withColumn(PART, batch_part())
    decisions = materialize(batch_decisions(data_cells(lines, FILLED)).select(*COLUMN, "to_type", "method", "pattern"), "upload-types")
    typed = materialize(typed_lines(lines, decisions), "typed-lines")
    gappy = materialize(gappy_columns(typed, decisions), "gappy-columns")
    acts = {action: [] for action in ("mean", "median", "mode", "directional")}
    for action, column in gappy.select("action", "column_name").distinct().collect():
        acts[action].append(column)
    acted = join_batches(typed, _by_batch(gappy, "action"))
    fills = column_fills(acted, gappy, acts)
    dates = materialize(nearest_dates(acted, acts["directional"]), "date-fills")
    filled = join_batches(typed, typed.select(BATCH).distinct().join(_by_batch(fills, "action", "fill", "cell"), BATCH, "left"))
    cleaned_lines(filled, dates).write.parquet(out_dir)

    known = sorted({*acts["mean"], *acts["median"], *acts["mode"]})
    gaps = _cells(filled, known, "action", "number", "text", "fill", "cell").where("action <> 'directional' and number is null and text is null")
    columns = [BATCH, LINE, "column_name", "action", "number", "text"]
    return gaps.select(BATCH, LINE, "column_name", "action", F.col("fill").alias("number"), F.when(F.col("fill").isNull(), F.col("cell")).alias("text")).unionByName(
        dates.withColumn("action", F.lit("directional")).withColumn("number", F.lit(None).cast("double")).select(*columns))
