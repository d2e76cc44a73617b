"""Find secrets in text: known credential shapes, and strings that a tokenizer
cannot compress.

A BPE vocabulary covers ordinary words with few tokens; random keys fall apart
into tokens of one or two characters. Every long run of credential characters
that mixes letters and digits is encoded, and a low number of characters per
token marks it as a secret. Digests and identifiers look just as random but are
public, so those are left out first.

Odd rows: a null or empty text has no spans; repeated rows get the same spans;
an empty table gives an empty result. Texts are scanned whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tableprep.llm.common import ship_package, small_batches, table
from tableprep.llm.spans import span_report

VOCABULARY = "byte_bpe_50k.tiktoken"
# How that vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Random strings stay under this many characters per token.
MAX_CHARS_PER_TOKEN = 2.2

KINDS = ("assign", "access", "hex", "random")
# A key's name, an equals sign or colon, and a value of at least 12 characters.
ASSIGN = re.compile(r"""(?ia:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
# Runs of 16 or more credential characters.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Digests (32 to 128 hexadecimal digits) and UUIDs, in either case, plain numbers and dates, and slugs or paths made of words.
PUBLIC = re.compile(r"(?i)[0-9a-f]{32}(?:[0-9a-f]{8}){0,12}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+|[a-z]+(?:[-_/=+][a-z]+|[-_/=+][0-9]+)*")
# Every text with any of the above matches this.
MAYBE = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[A-Za-z0-9+/_=-]{16}"


@lru_cache(maxsize=2)
def _encoding(path: str):
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str, vocabulary: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret in a text, in order."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = list(spans)
    for m in RUN.finditer(text):
        run = m[0].strip("=-_/+")
        mixed = any(c.isdigit() for c in run) and any(c.isalpha() for c in run)
        if len(run) < 16 or not mixed or PUBLIC.fullmatch(run) or any(a < m.end() and m.start() < b for a, b, _ in known):
            continue
        if len(run) <= MAX_CHARS_PER_TOKEN * len(_encoding(vocabulary).encode_ordinary(run)):
            spans.append((*m.span(), "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, end, kind)
    in code points. ``vocabulary`` is the path of a .tiktoken file that every
    executor can read (default: the byte-level one in $TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spans = "array<struct<start:int,end:int,kind:string>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            maybe = pc.fill_null(pc.match_substring_regex(batch.column(1), MAYBE), False)
            found: list = [[]] * len(batch)
            for i in pc.indices_nonzero(maybe).to_pylist():
                found[i] = [dict(zip(("start", "end", "kind"), s)) for s in find_secrets(batch.column(1)[i].as_py(), path)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=["id", "spans"])

    ship_package(docs.sparkSession)
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, spans {spans}").withColumnRenamed("id", id)


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of each known shape, a digest of those spans, and all spans."""
    return span_report(scan_secrets(table(spark, tables_dir, "documents")), KINDS[:3])
