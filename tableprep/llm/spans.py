"""Reports on labelled spans of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def span_report(found: DataFrame, base: Sequence[str], id: str = "doc_id") -> DataFrame:
    """Per document: ``n_<kind>`` for each base kind, ``base_sha256`` over the
    base spans written as kind:start:end with commas between, and ``spans``, all
    of them written likewise. ``found.spans`` is in order of start and kind; a
    span whose ``added`` field is true never counts as a base span."""
    added = "added" in found.schema["spans"].dataType.elementType.names
    is_base = lambda s: s["kind"].isin(*base) & (~s["added"] if added else F.lit(True))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kept = F.filter("spans", is_base)
    count = lambda kind: F.size(F.filter(kept, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id, *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(write(kept), 256).alias("base_sha256"), write(F.col("spans")).alias("spans"))
