"""Find personal data: e-mail and IP addresses, card and phone numbers.

Plain patterns find the usual forms. A character tagger (bidirectional LSTM with
a conditional random field) finds the rest: numbers without a country prefix,
with dots or other separators, "name [at] host". It is trained from labelled
spans: the patterns label a bounded sample of every kind from the whole table, and
the job rewrites the spans into such forms. A kind that the table holds too few
of is filled up with made-up spans, so small tables and rare kinds are tagged too.
What the tagger finds must still hold the right digits, so it adds forms and not noise.

Odd rows: a null or empty text has no spans; repeated rows get the same spans; a
table without examples gets a tagger trained on made-up ones; an empty table gives
an empty result. Texts are scanned whole; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.char_tagger import STRIDE, WINDOW, CharTagger, Span
from tableprep.llm.common import ship_package, small_batches, table
from tableprep.llm.spans import span_report
from tableprep.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Snippets per kind that the tagger is trained from, and as many around other numbers: those with the lowest hashes.
SAMPLE = 200

NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# No span of any kind, in any form, lacks all of these.
MAYBE = r"[0-9@]|[\[(]at[\])]"
LONG_NUMBER = re.compile(r"[0-9](?:[^0-9A-Za-z]{0,3}[0-9]){6}")
AT = re.compile(r"\s?(?:@|[\[(]at[\])])\s?")
FORM = re.compile(r"[A-Za-z0-9._%+-]+\s?(?:@|[\[(]at[\])])\s?[A-Za-z0-9-]+(?:\s?(?:\.|[\[(]dot[\])])\s?[A-Za-z0-9-]+)+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _holds(kind: str, text: str) -> bool:
    """Whether a span's content fits its kind, whatever its form."""
    if kind == "email":
        return FORM.fullmatch(text) is not None
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """The spans that plain patterns find, leftmost first and without overlap within a kind."""
    spans: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        # From each @ outwards: linear also in long texts without spaces.
        start, host = last + len(text[last:at].rstrip(NAME)), HOST.match(text, at + 1)
        if start < at and host:
            spans.append((start, host.end(), "email"))
        last = host.end() if start < at and host else at + 1
        at = text.find("@", last)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if len(m[0]) > 13 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            spans.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _rewritten(kind: str, span: str, rng: np.random.Generator) -> str:
    """The same data as other people write it."""
    digits = re.sub("[^0-9]", "", span)
    if kind == "email":
        return AT.sub(rng.choice([" @ ", " [at] ", "(at)"]), span, count=1)
    if kind == "ip":
        return span.replace(".", rng.choice(["[.]", " . "]))
    if kind == "card":
        return rng.choice([".", "/", " "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"00{digits}"])


def _made_up(kind: str, rng: np.random.Generator) -> str:
    """A span of the kind in its usual form."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 10)))
    if kind == "email":
        return f"{word()}{rng.choice(['', '.', '_'])}{word()}@{word()}.{rng.choice(['com', 'org', 'net', 'example'])}"
    if kind == "ip":
        return ".".join(map(str, rng.integers(0, 256, 4)))
    if kind == "card":
        number = digits(15)
        number += next(d for d in "0123456789" if _luhn(number + d))
        return rng.choice(["", " ", "-"]).join(number[i:i + 4] for i in range(0, 16, 4))
    return f"+{rng.integers(1, 100)} ({digits(3)}) {digits(3)}-{digits(4)}"


def _fill_up(examples: list[tuple[str, list[Span]]], least: int, rng: np.random.Generator) -> None:
    """Add made-up spans, most of them rewritten, until each kind has ``least``
    examples. They stand where other examples have a span or a space."""
    # Numbers as long as a span may be one in a rare form: such texts aren't repeated.
    places = [e for e in examples if e[1] or not LONG_NUMBER.search(e[0])] or [("", [])]
    for kind in KINDS:
        for turn in range(least - sum(any(s[2] == kind for s in spans) for _, spans in examples)):
            text, spans = places[rng.integers(len(places))]
            gaps = [(a, b) for a, b, _ in spans[:1]] or [m.span() for m in re.finditer(r"\s", text)] or [(0, 0)]
            a, b = gaps[rng.integers(len(gaps))]
            new = _made_up(kind, rng)
            new = _rewritten(kind, new, rng) if turn % 4 else new
            before = text[:a][-(WINDOW - len(new)) // 2:] + " " * (not spans)
            # What follows ends before the next span.
            after = " " * (not spans) + text[b:spans[1][0] if len(spans) > 1 else None]
            examples.append(((before + new + after)[:WINDOW], [(len(before), len(before) + len(new), kind)]))


def training_examples(texts: Sequence[str], seed: int = 0, least: int = 0) -> list[tuple[str, list[Span]]]:
    """Windows around every number and address of the texts, each twice: as it is
    and with its spans rewritten; then made-up ones up to ``least`` of each kind."""
    rng, examples = np.random.default_rng(seed), []
    for text in texts:
        spans, last = pattern_spans(text), -WINDOW
        for m in re.finditer("[0-9@]", text):
            if m.start() < last + WINDOW // 2:
                continue
            last = m.start()
            from_ = max(0, last - int(rng.integers(8, WINDOW // 2)))
            own = [s for s in spans if from_ <= s[0] and s[1] <= from_ + WINDOW]
            if any(s[0] < from_ + WINDOW and s[1] > from_ and s not in own for s in spans) or any(
                    a[1] > b[0] for a, b in zip(own, own[1:])):
                continue
            examples.append((text[from_:from_ + WINDOW], [(a - from_, b - from_, k) for a, b, k in own]))
            if own:
                part, moved, at = "", [], from_
                for a, b, k in own:
                    part += text[at:a]
                    new = _rewritten(k, text[a:b], rng)
                    moved.append((len(part), len(part) + len(new), k))
                    part, at = part + new, b
                if len(part) <= WINDOW:
                    examples.append((part + text[at:at + WINDOW - len(part)], moved))
    _fill_up(examples, least, rng)
    return examples


def snippets(text: str) -> Iterator[tuple[str, str]]:
    """(kind, surroundings) of each pattern span, up to its neighbours, and with
    kind '' those of a number or @ between two spans."""
    spans = pattern_spans(text)
    ends = [0, *np.maximum.accumulate([b for _, b, _ in spans]).tolist()] if spans else [0]
    starts = [*(a for a, _, _ in spans), len(text)]
    for i, (end, start) in enumerate(zip(ends, starts)):
        if other := re.compile("[0-9@]").search(text, end, max(end, start)):
            yield "", text[max(end, other.start() - WINDOW):min(start, other.start() + WINDOW)]
        if i < len(spans) and end <= start and spans[i][1] <= starts[i + 1]:
            yield spans[i][2], text[max(end, start - WINDOW):min(starts[i + 1], spans[i][1] + WINDOW)]


def learn_tagger(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> CharTagger:
    """A tagger trained on ``sample`` different snippets of each kind, drawn from all documents."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest: dict[str, dict[int, str]] = {kind: {} for kind in (*KINDS, "")}
        for batch in small_batches(batches):
            for value in batch.column(0).to_pylist():
                for kind, part in snippets(value):
                    own = lowest[kind]
                    own[int.from_bytes(blake2b(part.encode(), digest_size=7).digest())] = part
                    if len(own) > 8 * sample:
                        lowest[kind] = {h: own[h] for h in nsmallest(sample, own)}
        rows = [(kind, h, own[h]) for kind, own in lowest.items() for h in nsmallest(sample, own)]
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))],
                              names=["kind", "hash", "part"])

    ship_package(docs.sparkSession)
    rows = docs.select(docs[text].alias("text")).where(F.col("text").rlike("[0-9@]"))
    drawn = materialize(rows.mapInArrow(draw, "kind string, hash long, part string").distinct(), "snippets")
    parts = [r["part"] for kind in (*KINDS, "") for r in drawn.where(F.col("kind") == kind).orderBy("hash").limit(sample).collect()]
    # Smaller batches learn the rare forms in as many rounds.
    return CharTagger(KINDS).fit(training_examples(parts, least=2 * sample), batch=16)


def all_spans(texts: Sequence[str], tagger: CharTagger | None) -> list[list[dict]]:
    """Pattern spans and, where they leave room, the tagger's."""
    found = [pattern_spans(t) for t in texts]
    # Windows on a fixed grid, those that hold a trigger; each character of a text lies in two.
    starts = [sorted({max(0, (m.start() // STRIDE - back) * STRIDE) for m in re.finditer(MAYBE, t) for back in (0, 1)}) for t in texts]
    tagged = tagger.tag(texts, starts) if tagger else [[] for _ in texts]
    out = []
    for text, own, more in zip(texts, found, tagged):
        new = [s for s in more if _holds(s[2], text[s[0]:s[1]]) and not any(a < s[1] and s[0] < b for a, b, _ in own)]
        rows = [(*s, False) for s in own] + [(*s, True) for s in new]
        rows.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        out.append([dict(zip(("start", "end", "kind", "added"), s)) for s in rows])
    return out


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, end, kind,
    added) in code points; ``added`` marks what only the tagger found."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("added", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            maybe = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(batch.column(1), MAYBE), False))
            found: list = [[]] * len(batch)
            for i, spans in zip(maybe.to_pylist(), all_spans(batch.column(1).take(maybe).to_pylist(), tagger)):
                found[i] = spans
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=["id", "spans"])

    ship_package(docs.sparkSession)
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    spans = "array<struct<start:int,end:int,kind:string,added:boolean>>"
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, spans {spans}").withColumnRenamed("id", id)


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts of each kind, a digest of the pattern spans, and all spans."""
    docs = table(spark, tables_dir, "documents")
    return span_report(find_personal_data(docs, learn_tagger(docs)), KINDS)
