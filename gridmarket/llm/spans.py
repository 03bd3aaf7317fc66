"""Places of regular-expression matches in texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _sums(values: Column, start: Column) -> Column:
    """``start`` and its sums with one more value each; quadratic, so for short arrays."""
    return F.aggregate(values, F.array(start), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))


def running_totals(values: Column) -> Column:
    """Sum of all earlier values, for each value of an array of longs.

    Values are summed by chunk first, so that long arrays take near linear time.
    """
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / _CHUNK).cast("int")),
                         lambda c: F.slice(values, c * _CHUNK + 1, F.lit(_CHUNK)))
    offsets = lambda parts: _sums(F.transform(parts, lambda p: F.aggregate(p, F.lit(0).cast("bigint"), lambda a, b: a + b)),
                                  F.lit(0).cast("bigint"))
    within = lambda parts, starts: F.flatten(F.transform(
        parts, lambda p, i: F.slice(_sums(p, F.get(starts, i)), F.lit(1), F.size(p))))
    return let(chunks, lambda parts: let(offsets(parts), lambda starts: within(parts, starts)))


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of (start, end, found) for the leftmost non-overlapping matches.

    Places are code points, the end exclusive; ``found`` is the text of
    ``group``. The pattern must not match the empty string. Null gives an empty
    array.
    """
    empty = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")
    between = F.split(text, pattern, -1)
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s).cast("bigint"))

    def placed(matches: Column) -> Column:
        widths = lengths(matches)
        # From the start of one match to the next: the match, then the text up to the next one.
        steps = F.zip_with(lengths(between), F.concat(F.array(F.lit(0).cast("bigint")), widths), lambda a, b: a + b)
        starts = F.slice(running_totals(F.concat(steps, F.array(F.lit(0).cast("bigint")))), F.lit(2), F.size(matches))
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
        return F.zip_with(starts,
                          F.zip_with(widths, found, lambda w, f: F.struct(w.alias("width"), f.alias("found"))),
                          lambda s, m: F.struct(s.alias("start"), (s + m["width"]).alias("end"), m["found"].alias("found")))

    return F.when(F.rlike(text, F.lit(pattern)), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
                  ).otherwise(empty)


def replace_matches(text: Column, pattern: str, replacement: Callable[[Column], Column]) -> Column:
    """The text with each match replaced by an expression of it; null stays null."""
    joined = F.array_join(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.concat(before, F.when(match.isNull(), "").otherwise(replacement(match)))), "")
    return F.when(F.rlike(text, F.lit(pattern)), joined).otherwise(text)
