"""Places of regular expressions in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: bigint, end: bigint, found: string>"
#: Arrays gathered before they join a larger one.
STRIDE = 64
#: Characters in each part of a text that is read at many places.
BLOCK = 1000


def given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, also where ``body`` uses it inside loops."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(text: Column) -> Column:
    """The text as an array of parts of ``BLOCK`` characters: Spark finds a place in a string by counting from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of a text given :func:`in_blocks`."""
    first = F.floor(start / BLOCK)
    some = F.slice(blocks, (first + 1).cast("int"), (F.floor(end / BLOCK) - first + 1).cast("int"))
    return F.substr(F.array_join(some, ""), (start - first * BLOCK + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))


def walk(values: Column, start: Column, add: Callable[[Column, Column], Column], at: str, item: str) -> Column:
    """Go over ``values`` from left to right with a running state: the last ``at``, and all ``items`` that are not NULL.

    ``add(at, value)`` gives a struct of the next ``at`` and an ``item``, of these SQL types.  Spark copies what
    ``aggregate`` has gathered at every step, so steps are gathered in small arrays, these in larger ones, and so on.
    """
    # one declared type throughout: where only nullability differed, Spark would also convert what is gathered
    step = f"struct<at: {at}, item: {item}>"
    first = lambda at: F.array(F.struct(at.alias("at"), F.expr(f"cast(null as {item})").alias("item"))).cast(f"array<{step}>")
    last = lambda steps: F.element_at(steps, -1)["at"]

    def gathered(values: Column, begin: Column, width: int, at: Column) -> Column:
        """The steps of up to ``width`` values from the place ``begin`` on."""
        if width == STRIDE:
            return F.aggregate(F.slice(values, begin, width), first(at), lambda steps, value: F.array_append(
                steps, add(last(steps), value).cast(step))).cast(f"array<{step}>")
        begins = F.sequence(begin, F.greatest(F.least(begin + width - 1, F.size(values)), begin), F.lit(width // STRIDE))
        return F.flatten(F.aggregate(begins, F.array(first(at)).cast(f"array<array<{step}>>"), lambda parts, b: F.array_append(
            parts, gathered(values, b, width // STRIDE, last(F.element_at(parts, -1)))))).cast(f"array<{step}>")

    parts = given(values, lambda v: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(STRIDE ** 2)), F.array(first(start)).cast(f"array<array<{step}>>"),
        lambda parts, begin: F.array_append(parts, gathered(v, begin, STRIDE ** 2, last(F.element_at(parts, -1))))))
    return given(F.flatten(parts), lambda steps: F.struct(last(steps).alias("at"), F.array_compact(
        F.transform(steps, lambda s: s["item"])).alias("items")))


def all_spans(text: Column, pattern: Column) -> Column:
    """Non-overlapping matches from left to right: ``start``, ``end`` (exclusive, in characters) and ``found``.

    What lies between two matches and the matches themselves add up to the places.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = given(found, lambda found: F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("found")))

    def add(at: Column, x: Column) -> Column:
        start = at + F.length(x["gap"])
        end = start + F.length(x["found"])
        return F.struct(end.alias("at"), F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found")).alias("item"))

    return walk(steps, F.lit(0).cast("bigint"), add, "bigint", SPAN)["items"]


def apart(spans: Column, others: Column, span: str) -> Column:
    """Those of ``spans`` (``start``, ``end`` and more, of SQL type ``span``) that share no character with any of ``others``.

    Both lie in one list by place: on the way there each span is held against the farthest end so far, on the way
    back against the nearest start.
    """
    laid = f"struct<start: bigint, end: bigint, number: int, span: {span}>"
    place = lambda x, number, span: F.struct(x["start"].alias("start"), x["end"].alias("end"), number.alias("number"), span.alias("span"))
    nothing = F.expr(f"cast(null as {span})")
    both = F.array_sort(F.concat(F.transform(spans, lambda x, i: place(x, i.cast("int"), x)),
                                 F.transform(others, lambda x: place(x, F.lit(-1), nothing))))
    other = lambda x: x["number"] < 0
    there = walk(both, F.lit(0).cast("bigint"), lambda at, x: F.struct(
        F.when(other(x), F.greatest(at, x["end"])).otherwise(at).alias("at"),
        F.when(other(x) | (at <= x["start"]), x).alias("item")), "bigint", laid)["items"]
    back = walk(F.reverse(there), F.lit(2 ** 62), lambda at, x: F.struct(
        F.when(other(x), F.least(at, x["start"])).otherwise(at).alias("at"),
        F.when(~other(x) & (at >= x["end"]), x).alias("item")), "bigint", laid)["items"]
    numbered = F.array_sort(F.transform(back, lambda x: F.struct(x["number"].alias("number"), x["span"].alias("span"))))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), F.transform(numbered, lambda x: x["span"])).otherwise(spans)
