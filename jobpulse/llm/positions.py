"""Places of pattern matches in a text, as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def match_places(text: Column, pattern: Column) -> Column:
    """Start, end (exclusive) and text of each leftmost match that doesn't overlap the one before, in characters.

    Spark returns matches without their places; these follow from the lengths of the
    matches and of the pieces between them. The pattern must not match an empty text.
    Adding to an array copies it, so lengths are summed in blocks of about the square
    root of the number of matches: a text with 100,000 of them takes seconds, not minutes.
    """
    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    both = F.filter(F.arrays_zip(pieces.alias("piece"), matches.alias("match")), lambda x: x["match"].isNotNull())

    def width(x: Column) -> Column:
        return F.length(x["piece"]) + F.length(x["match"])

    def running(values: Column, start: Column, step: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.array(start), lambda seen, x: F.concat(seen, F.array(F.element_at(seen, -1) + step(x))))

    def within(block: Column, start: Column) -> Column:
        return _with(running(block, start, width), lambda ends: F.transform(block, lambda x, i: F.struct(
            (F.get(ends, i + 1) - F.length(x["match"])).alias("start"), F.get(ends, i + 1).alias("end"), x["match"].alias("match"))))

    def gather(blocks: Column) -> Column:
        starts = running(blocks, F.lit(0), lambda block: F.aggregate(block, F.lit(0), lambda total, x: total + width(x)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), within))

    def cut(found: Column) -> Column:
        size = F.sqrt(F.size(found)).cast("int") + 1
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / size).cast("int")), lambda i: F.slice(found, i * size + 1, size))

    return _with(_with(both, cut), gather)
