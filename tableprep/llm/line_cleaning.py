"""Clean documents line by line, then judge what is left of them.

Each line is tested for its punctuation (does it end like a sentence, is it
free of symbol runs and shouting), for navigation (lists of short entries
between bars or arrows) and for boilerplate phrases that make up much of it. Lines that fail are
removed, and a document that loses more than half of its characters is
rejected, as are documents that are too short or keep repeating themselves.
Everything is a column expression on the document's own row: nothing is
shuffled.

Odd rows: a null or empty text has no words and is rejected; blank lines are
removed without counting as a loss; repeated rows get the same verdict. Extra
columns pass through untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.common import SPACES, WORD, free_name, table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A document that loses a larger share of its characters is rejected.
MAX_LOSS = 0.5
#: Largest share of symbols among a line's characters.
MAX_LINE_SYMBOLS = 0.1

# Running text has sentence ends, at a word's end and before closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*(?:\s|$)"""
# Marks in a row, as in shouting.
SHOUTING = r"[!?]{2,}"
# Bars, arrows and bullets that stand alone between entries.
SEPARATORS = "|>»•"
# Phrases of page furniture, in lower case.
BOILERPLATE = ["all rights reserved", "click here", "cookies", "enable javascript", "lorem ipsum", "privacy policy", "terms of use"]


def _count(text: Column, chars: str) -> Column:
    """How many characters of the text are among chars (byte searches, far faster than a translation)."""
    left = text
    for c in chars:
        left = F.replace(left, F.lit(c), F.lit(""))
    return F.char_length(text) - F.char_length(left)


def _phrase_words(text: Column) -> Column:
    """How many words of the text, in lower case, belong to boilerplate phrases."""
    return sum((F.regexp_count(text, F.lit(x)) * len(x.split()) for x in BOILERPLATE), F.lit(0))


def _any(tests: list[Column]) -> Column:
    return reduce(Column.__or__, tests)


def _traits(text: Column) -> dict[str, Column]:
    """What a text holds at all: cheap tests that spare most lines the exact ones."""
    symbols = _count(text, SYMBOLS)
    return {"n_symbols": symbols.cast("long"), "shouts": text.contains("!!") | text.contains("??"),
            "separators": (symbols > 0) | _any([text.contains(f" {c}") for c in SEPARATORS if c not in SYMBOLS]),
            "phrases": _any([F.lower(text).contains(x) for x in BOILERPLATE])}


def line_fails(line: Column, traits: Column) -> Column:
    """True for a line that isn't running text. ``traits`` are those of the whole text."""
    few = lambda pattern: F.regexp_count(line, F.lit(pattern)) * 5 > _count(line, " ") + 1
    return (~(line.endswith(".") | line.rlike(SENTENCE_END))
            | ((traits["n_symbols"] > 0) & (_count(line, SYMBOLS) > MAX_LINE_SYMBOLS * F.char_length(line)))
            | (traits["shouts"] & few(SHOUTING))
            | (traits["separators"] & few(rf"(?<!\S)[{SEPARATORS}](?!\S)"))
            | (traits["phrases"] & (_phrase_words(F.lower(line)) * 5 > _count(line, " ") + 1)))


def _with_repeats(docs: DataFrame, words: str, found: str) -> DataFrame:
    """docs with ``found``: how many of the words lie in a window of three that
    the text holds twice or more."""
    at, twice = F.col(found), F.size(F.array_distinct(found)) < F.size(found)
    step = docs.withColumn(found, F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    # As (hash, position) in order of the hash, equal windows are neighbours. Most texts repeat none and skip this.
    step = step.withColumn(found, F.when(twice, F.sort_array(F.transform(
        at, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, j: (F.get(at, j - 1)["h"] == x["h"]) | (F.get(at, j + 1)["h"] == x["h"])
    step = step.withColumn(found, F.sort_array(F.transform(F.filter(at, same), lambda x: x["i"])))
    # Windows overlap: each adds the words since the one before it, three at most.
    covered = F.aggregate(at, F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n")), lambda a, i: F.struct(
        i.alias("at"), (a["n"] + F.least(F.lit(3), i - a["at"])).alias("n")), lambda a: a["n"])
    return step.withColumn(found, F.coalesce(covered, F.lit(0)))


def line_cleaned(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with a struct column ``lines``: the cleaned text, the counts behind
    the verdict, ``base_failed`` and ``kept``."""
    out, words, found, good, stats = (free_name(docs, n) for n in ("lines", "words", "found", "good", "stats"))
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SPACES[1:], whole)
    step = docs.withColumn(words, F.split(spaced, " ", -1))
    step = step.withColumn(stats, F.struct(
        (F.char_length(whole) - F.size(words) + 1).cast("long").alias("word_chars"),
        *(c.alias(n) for n, c in _traits(whole).items())))
    step = _with_repeats(step.withColumn(words, F.array_remove(words, "")), words, found).withColumn(words, F.size(words).cast("long"))
    stat = F.col(stats)
    step = step.withColumn(out, F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(WORD)))
    step = step.withColumn(good, F.filter(out, lambda x: ~line_fails(x, stat)))
    chars = lambda lines: F.aggregate(lines, F.lit(0), lambda n, x: n + F.char_length(x))
    bad = (F.col(words) < MIN_WORDS) | (F.col(found) > MAX_REPEATED * F.col(words))
    return step.select(*docs.columns, F.struct(
        F.array_join(good, "\n").alias("text"), F.col(words).alias("n_words"), stat["word_chars"].alias("word_chars"),
        stat["n_symbols"].alias("n_symbols"), (F.size(out) - F.size(F.array_distinct(out))).cast("long").alias("n_dup_lines"),
        F.col(found).cast("long").alias("n_repeat_words"), bad.alias("base_failed"),
        (~bad & (chars(good) >= (1 - MAX_LOSS) * chars(out))).alias("kept")).alias(out))


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines removed."""
    judged = line_cleaned(docs, text)
    row = F.col(judged.columns[-1])
    # The row number keeps the optimizer from copying the verdict's whole expression into the scan's filter.
    number = free_name(judged, "number")
    judged = judged.withColumn(number, F.monotonically_increasing_id()).where(row["kept"] & (F.col(number) >= 0))
    return judged.withColumn(text, row["text"]).select(*docs.columns)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of line-first cleaning for each document."""
    judged = line_cleaned(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"lines.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
