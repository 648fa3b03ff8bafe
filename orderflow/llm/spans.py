"""Character spans of regular-expression matches, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"
#: An array that grows is copied for each addition; items are gathered in chunks of so many, so that the work stays in proportion.
CHUNK = 200


def in_chunks(items: Column) -> Column:
    """The items of an array in consecutive arrays of ``CHUNK``; an empty array gives one empty chunk."""
    numbers = lambda a: F.sequence(F.lit(0), F.greatest(F.ceil(F.size(a) / CHUNK).cast("int") - 1, F.lit(0)))
    # The one-element array makes Spark compute the items once, not for each chunk.
    return F.transform(F.array(items), lambda a: F.transform(numbers(a), lambda k: F.slice(a, k * CHUNK + 1, F.lit(CHUNK))))[0]


def find_spans(text: Column, pattern: str, possible: Column, context: int = 24) -> Column:
    """Every non-overlapping match of ``pattern``, leftmost first.

    An array of (start, end, value, before): code-point offsets with an
    exclusive end, the matched text, and up to ``context`` characters between
    the match and the one before it.  A null text has no matches.

    ``possible`` is a cheaper test that holds for every text with a match;
    others are not scanned.  The pattern must not match an empty string.  Splitting at the matches
    gives the gaps between them; gap and match lengths add up to offsets.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.right(pair["gap"], F.lit(context))
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_chunk(done: Column, chunk: Column) -> Column:
        added = F.aggregate(chunk, F.struct(done["at"].alias("at"), F.array().cast(_FOUND).alias("spans")), add)
        return F.transform(F.array(added), lambda a: F.struct(a["at"].alias("at"), F.concat(done["spans"], F.array(a["spans"])).alias("spans")))[0]

    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("spans"))
    located = F.aggregate(in_chunks(pairs), first, add_chunk, lambda done: F.flatten(done["spans"]))
    return F.when(possible, located).otherwise(F.array().cast(_FOUND))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas, in the order of the array."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_spans(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
