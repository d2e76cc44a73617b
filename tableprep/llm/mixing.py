"""Mix text sources to target weights by repeating or thinning documents.

Words are summed per source, each source gets a share of the word budget by
its weight (never more than ``max_repeats`` times what it has), and its rate is
target / size. A document is emitted floor(rate) times, plus once more when a
coin seeded by its content falls below the rate's fraction, so reruns agree and
no source is shuffled as a whole.

Odd rows: a null or empty text has no words and takes none; a null source is a
source of its own, ranked last; rows equal in id and text share one coin; an
empty table gives an empty mix. Extra columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.common import free_name, table, word_count
from tableprep.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``,
    ``source_size``).

    Sources in code point order, null last, take the weights in turn. Sharing
    the budget by weight with a ceiling per source is a water filling: with
    sources ordered by ceiling / weight, the common level is the largest of
    (budget left after the earlier ceilings) / (weights from here on).
    """
    ceiling = max_repeats * F.col("source_size")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    by_level = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = budget * F.sum("source_size").over(whole) - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(ceiling, F.col("weight") * F.max("level").over(whole))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_copies(docs: DataFrame, size: Column, source: str = "source", key: Sequence[str] = ("doc_id", "text"),
               seed: int = 0, **targets) -> DataFrame:
    """docs with a struct column ``mix`` (size, source_size, target, copies).
    ``key`` columns seed the coin; ``targets`` go to :func:`source_targets`."""
    sums = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    # Written, so that Spark knows the table's bytes when it picks the join.
    plan = materialize(source_targets(sums, **targets), "mix-targets").select(
        F.struct("source", "source_size", "target").alias(free_name(docs, "mix_plan")))
    to = plan[plan.columns[0]]
    rate = F.when(to["source_size"] > 0, to["target"] / to["source_size"]).otherwise(0.0)
    coin = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) * F.lit(2.0**-53)
    copies = (F.floor(rate) + (coin < rate - F.floor(rate)).cast("long")).cast("long")
    mixed = docs.join(plan, docs[source].eqNullSafe(to["source"]))
    return mixed.select(*(docs[c] for c in docs.columns), F.struct(
        size.alias("size"), to["source_size"].alias("source_size"), to["target"].alias("target"),
        copies.alias("copies")).alias(free_name(docs, "mix")))


def mix_sources(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: each row of docs as often as the mix takes it."""
    mixed = mix_copies(docs, word_count(F.col(text)), **options)
    copies = F.col(mixed.columns[-1])["copies"].cast("int")
    return mixed.withColumn(mixed.columns[-1], F.explode(F.array_repeat(F.lit(0), copies))).drop(mixed.columns[-1])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_copies(docs, word_count(F.col("text")))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
