"""Spans of pattern matches in a text column, with built-in functions only.

Positions count code points from 0; the end is exclusive. Work on a text grows in
proportion to its length and its number of matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string,context:string>"
BLOCK = 128  # items that scan() gathers elements of at once


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def scan(items: Column, state: Column, kind: str,
         step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` makes of each of ``items`` (at least one) and a running state.

    ``step`` returns the next state and an element of type ``kind``; null elements
    are left out. Spark copies what an aggregate has gathered at every item, so the
    items are taken in blocks: first the state before each block is found, then the
    elements of every block are gathered on their own.
    """
    def gathered(block: Column) -> Column:
        start = F.struct(block["state"].alias("state"),
                         F.array().cast(f"array<{kind}>").alias("found"))

        def grow(now: Column, item: Column) -> Column:
            following, element = step(now["state"], item)
            return F.struct(following.alias("state"), F.concat(
                now["found"], F.array(element.cast(kind))).alias("found"))

        return F.aggregate(block["items"], start, grow, lambda end: end["found"])

    def in_blocks(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(state), lambda states, block: F.concat(
            states, F.array(F.aggregate(block, F.element_at(states, -1),
                                        lambda now, item: step(now, item)[0]))))
        pairs = F.arrays_zip(blocks.alias("items"),
                             F.slice(before, F.lit(1), F.size(blocks)).alias("state"))
        return F.filter(F.flatten(F.transform(pairs, gathered)), lambda found: found.isNotNull())

    return let(let(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(all_items, i * BLOCK + 1, F.lit(BLOCK)))), in_blocks)


def match_spans(text: Column, kind: str, rank: int, pattern: str,
                accept: Callable[[Column], Column] | None = None, context: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` that ``accept`` passes.

    Elements are ``(start, rank, kind, end, value, context)``, so an array of spans
    of several kinds sorts by start, then by ``rank``. ``context`` is as many of the
    characters before the match. A match that fails is dropped; the search goes on
    behind it. The text between the matches gives the positions, so each text is
    scanned a fixed number of times. A null text has no spans.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def last(state: Column, more: Column) -> Column:
        return F.right(F.concat(state["before"], F.right(more, F.lit(context))), F.lit(context))

    def step(state: Column, part: Column) -> tuple[Column, Column]:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        passed = part["value"].isNotNull()
        if accept:
            passed = passed & accept(part["value"])
        before = last(state, part["before"]) if context else F.lit("")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), part["value"].alias("value"), before.alias("context"))
        behind = (last(state, F.concat(F.right(part["before"], F.lit(context)),
                                       F.coalesce(part["value"], F.lit("")))) if context else F.lit(""))
        return F.struct(end.alias("at"), behind.alias("before")), F.when(passed, span)

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"))
    return F.when(text.rlike(pattern), scan(parts, first, SPAN, step)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def without_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of the sorted ``spans``; overlapping ones share one."""
    whole = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))
    ends = F.concat(F.transform(spans, lambda s: F.struct(s["start"].alias("start"),
                                                          s["end"].alias("end"))), F.array(whole))

    def pieces(wide: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            piece = F.decode(F.substring(wide, 4 * at + 1, 4 * (span["start"] - at)), "UTF-32")
            ahead = (span["start"] >= at) | (span["start"] == span["end"])
            return F.greatest(at, span["end"]), F.when(ahead, piece)

        return F.array_join(scan(ends, F.lit(0), "string", step), mark)

    # At four bytes a character, any piece is found without counting from the start.
    return let(F.encode(text, "UTF-32"), pieces)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def characters(value: Column) -> Column:
    """The characters of a non-empty string as an array."""
    return F.filter(F.split(value, ""), lambda c: c != "")
