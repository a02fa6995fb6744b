"""Places of pattern matches in texts, as Spark expressions.

A span is a struct with ``start``, ``end`` (code points, end exclusive), ``order`` and ``kind``.
Matches are the leftmost that do not overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def matches(text: Column, pattern: str) -> Column:
    """The matched strings, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, pattern: str, found: Column, kind: str, order: int, keep: Callable[[Column], Column]) -> Column:
    """Spans of those ``found`` matches of ``pattern`` for which ``keep`` holds.

    The text between two matches gives each one's place, so texts without a match are not split.
    """
    step = F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast(SPANS).alias("out"))

    def add(done: Column, one: Column) -> Column:
        first = done["at"] + one["gap"]
        end = first + F.length(one["m"])
        span = F.struct(first.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(keep(one["m"]), F.array_append(done["out"], span)).otherwise(done["out"]).alias("out"))

    spans = F.aggregate(F.filter(step, lambda s: s["m"].isNotNull()), start, add, lambda done: done["out"])
    return F.when(F.size(found) > 0, spans).otherwise(F.lit([]).cast(SPANS))


def written(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then by the order of the kinds, with commas between."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def clear_of(span: Column, others: Column) -> Column:
    """Whether a span shares no character with any of the others."""
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
