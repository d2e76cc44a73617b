"""Rules for reading typed values out of text cells.

All rules are native Spark expressions (regular expressions, ``try_cast``,
``try_make_timestamp_ntz``), so they run inside whole-stage code generation
and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), trimmed from both ends of a cell.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# A plain decimal number: optional sign, digits with at most one point (a
# digit on at least one side), optional exponent. No separators, currency
# signs, words or infinities.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Tolerant boolean tokens, compared after trimming and lower-casing.
TRUE_TOKENS = ["true", "yes", "y", "t", "1"]
FALSE_TOKENS = ["false", "no", "n", "f", "0"]

# Cells a strict CSV reader types as boolean, compared exactly.
STRICT_TRUE = ["True", "TRUE", "true"]
STRICT_FALSE = ["False", "FALSE", "false"]

# Date patterns tried against the first present value, in this order: the
# name, the regular expression the text must match in full (digits
# zero-padded, so every field sits at a fixed position), and the 1-based
# (start, length) of year, month, day, hour, minute and second (None when the
# pattern has no such field).
DATE_PATTERNS = [
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
     ((1, 4), (6, 2), (9, 2), None, None, None)),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z",
     ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
     ((1, 4), (6, 2), (9, 2), None, None, None)),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
     ((7, 4), (1, 2), (4, 2), None, None, None)),
    ("dd.MM.yyyy", r"^[0-9]{2}[.][0-9]{2}[.][0-9]{4}\z",
     ((7, 4), (4, 2), (1, 2), None, None, None)),
]


def strip_space(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_number(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number (NULL stays NULL)."""
    return strip_space(c).rlike(NUMBER_PATTERN)


def is_integer_literal(c: Column) -> Column:
    """True when the trimmed text is an integer that fits in a bigint."""
    t = strip_space(c)
    return t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()


def to_number(c: Column) -> Column:
    """The number as double, or NULL when the text does not parse."""
    t = strip_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def bool_token(c: Column) -> Column:
    """True or false for a recognised yes/no token, else NULL."""
    t = F.lower(strip_space(c))
    return F.when(t.isin(TRUE_TOKENS), F.lit(True)).when(t.isin(FALSE_TOKENS), F.lit(False))


def strict_bool(c: Column) -> Column:
    """True or false for the exact spellings a strict reader accepts, else NULL."""
    return F.when(c.isin(STRICT_TRUE), F.lit(True)).when(c.isin(STRICT_FALSE), F.lit(False))


def parse_with_pattern(c: Column, index: int) -> Column:
    """Timestamp of the text under DATE_PATTERNS[index]; NULL unless a real date."""
    _, regex, fields = DATE_PATTERNS[index]

    def part(i: int) -> Column:
        if fields[i] is None:
            return F.lit(0)
        start, length = fields[i]
        return F.substring(c, start, length).try_cast("int")

    year, sec = part(0), part(5)
    ts = F.try_make_timestamp_ntz(year, part(1), part(2), part(3), part(4), sec.cast("decimal(8,6)"))
    # Fields are read only for text that already has the pattern's shape, and the
    # shape is looked at only in text of its length, as most cells are no dates.
    # A date has one byte per character; bytes need no counting.
    width = max(f[0] + f[1] - 1 for f in fields if f)
    return F.when((F.octet_length(c) == width) & c.rlike(regex), F.when((year >= 1) & (sec < 60), ts))


def matching_pattern(c: Column) -> Column:
    """Name of the first pattern the text matches as a real date, else NULL."""
    expr = None
    for i in reversed(range(len(DATE_PATTERNS))):
        name = DATE_PATTERNS[i][0]
        cond = parse_with_pattern(c, i).isNotNull()
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def parse_with_named_pattern(c: Column, pattern: Column) -> Column:
    """Timestamp of the text under the pattern named by another column."""
    expr = F.lit(None).cast("timestamp_ntz")
    for i, (name, _, _) in enumerate(DATE_PATTERNS):
        expr = F.when(pattern == name, parse_with_pattern(c, i)).otherwise(expr)
    return expr
