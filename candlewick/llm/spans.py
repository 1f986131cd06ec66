"""Digest columns over lists of text spans, shared by the scanners of personal data and secrets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def summarised(found: DataFrame, kinds: Sequence[str], by_kind: bool) -> DataFrame:
    """Per row of (doc_id, base, spans): the number of base spans of each kind, a SHA-256 over
    the base spans and the text form of all spans (``kind:start:end``, comma-joined).

    ``by_kind`` orders spans by kind and then start, otherwise by start and then kind.
    """
    def joined(spans: Column) -> Column:
        def key(s: Column) -> Column:
            rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"])
            rank = F.when(rank > 0, rank).otherwise(len(kinds) + 1)
            place = [rank, s["start"]] if by_kind else [s["start"], rank]
            return F.struct(*place, s["kind"], s["end"], F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("said"))
        return F.array_join(F.transform(F.array_sort(F.transform(spans, key)), lambda s: s["said"]), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
