"""Find staff lines that describe the same person.

Two lines match when all but one of their compared cells are equal. So each line
gets one key per cell left out, made of the others, and two lines match exactly
when they share a key. Lines link to the first line of each of their keys, never
to each other, and chains of links make the groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.links import components
from tableprep.functions.missing import text_present
from tableprep.functions.parsing import DATE_PATTERNS, parse_with_pattern, strip_space, to_number
from tableprep.plans.batches import BATCH, LINE, distinct_lines, join_figures
from tableprep.session import materialize

COMPARED = ["employee_id", "age", "salary", "department", "country", "join_date", "is_remote", "performance_score", "tenure_years"]
MANY_LINES = 100_000


def comparable(name: str) -> Column:
    """The cell in a form that is equal for equal values; NULL when missing. Dates
    compare as days, numbers by value, other text without case and outer white space."""
    value = text_present(F.col(name))
    if name == "join_date":
        return F.coalesce(*[parse_with_pattern(value, i) for i in range(len(DATE_PATTERNS))]).cast("date").cast("string")
    # Adding zero makes -0 and 0 one value.
    return F.coalesce((to_number(value) + F.lit(0.0)).cast("string"), F.lower(strip_space(value)))


def repeated_people(staff: DataFrame) -> DataFrame:
    """(batch_id, line_no, group_batch_id, group_line_no, group_size) for each line that
    matches another one, over all uploads. A group is named by its first line."""
    lines = distinct_lines(staff, COMPARED).select(F.struct(BATCH, LINE).alias("line"), *[comparable(c).alias(c) for c in COMPARED])

    def key(left_out: int) -> Column:
        rest = [F.col(c) for i, c in enumerate(COMPARED) if i != left_out]
        # Two hashes with different seeds, as one of 64 bits would collide among billions of lines.
        hashes = F.struct(F.lit(left_out).alias("left_out"), F.xxhash64(*rest).alias("one"), F.xxhash64(F.lit("second"), *rest).alias("two"))
        return F.when(reduce(Column.__and__, [c.isNotNull() for c in rest]), hashes)

    keys = lines.select("line", F.explode(F.array(*[key(i) for i in range(len(COMPARED))])).alias("key")).where("key is not null")
    keys = materialize(keys.select("line", "key.*"), "person-keys")
    names = ["left_out", "one", "two"]
    firsts = keys.groupBy(*names).agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = materialize(firsts, "first-lines")
    # Keys of very many lines are few and meet their lines where those are, so that no task gets them all.
    large, small = F.broadcast(firsts.where(F.col("n") > MANY_LINES)), firsts.where(F.col("n") <= MANY_LINES)
    shared = keys.join(large, names).unionByName(keys.join(large, names, "left_anti").join(small, names))
    links = shared.where("line <> first").select(F.col("first").alias("a"), F.col("line").alias("b"))
    groups = materialize(components(links), "person-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return join_figures(groups, sizes, ["component"], "id").select(
        F.col("id")[BATCH].alias(BATCH), F.col("id")[LINE].alias(LINE), F.col("component")[BATCH].alias("group_batch_id"),
        F.col("component")[LINE].alias("group_line_no"), "group_size")
