"""Licences mentioned in texts, found by ordered signature rules.

A few words tell the texts that can match at all; in those, only rules whose keyword occurs are
run. A match that lies within another one of the same or a higher priority is suppressed. All of
this is built-in functions on each row, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_rules import GATES, LETTER, Rule, rules

LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Priority of the plain phrases, which no other match suppresses.
PHRASE = 5
#: How sure a match of each priority makes that the text is under that licence.
CERTAINTY = {1: 1.0, 2: 0.95, 3: 0.85, 4: 0.6, 5: 0.5}
#: Matches gathered in one list before lists are joined.
PART = 64
MATCH = "struct<start:int,end:int,priority:int,label:string>"


def _with(value: Column, made: Callable[[Column], Column]) -> Column:
    """``made`` of a value that is worked out once, however often ``made`` uses it."""
    return F.element_at(F.transform(F.array(value), made), 1)


def _scanned(items: Column, state: Column, step: Callable[[Column, Column], Column]) -> Column:
    """All matches that ``step`` adds to ``found``, item by item, while it passes a ``state`` on.

    Adding to a list copies it, so matches are gathered in short lists, which are joined in the end.
    """
    none = F.array().cast(f"array<{MATCH}>")

    def part(done: Column, some: Column) -> Column:
        found = F.aggregate(some, F.struct(done["state"].alias("state"), none.alias("found")), step)
        return _with(found, lambda f: F.struct(f["state"].alias("state"), F.concat(
            done["found"], F.array(f["found"])).alias("found")))

    def parts(all_items: Column) -> Column:
        count = F.ceil(F.size(all_items) / PART).cast("int")
        cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice(all_items, i * PART + 1, F.lit(PART)))
        start = F.struct(state.alias("state"), F.array().cast(f"array<array<{MATCH}>>").alias("found"))
        return F.when(count > 0, F.aggregate(cut, start, part, lambda done: F.flatten(done["found"]))).otherwise(none)

    return _with(items, parts)


def _matches(text: Column, rule: Column) -> Column:
    """Every match of a rule: the text between matches and the matches themselves give the places."""
    def step(done: Column, part: Column) -> Column:
        begin = done["state"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        match = F.struct(begin.alias("start"), end.alias("end"), rule["priority"].alias("priority"),
                         rule["label"].alias("label"))
        return F.struct(end.alias("state"), F.concat(done["found"], F.array(match)).alias("found"))

    parts = F.filter(
        F.zip_with(F.split(text, rule["pattern"], -1),
                   F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
                   lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))),
        lambda part: part["match"].isNotNull())
    return _scanned(parts, F.lit(0), step)


def _kept(matches: Column) -> Column:
    """Matches that no other one of the same or a higher priority contains.

    In order of start, and the longest first, all that can contain a match come before it, so the
    furthest end of each priority so far is enough to know.
    """
    ordered = F.array_sort(matches, lambda a, b: F.coalesce(*[
        F.when(x < y, -1).when(x > y, 1) for x, y in (
            (a["start"], b["start"]), (b["end"], a["end"]), (a["priority"], b["priority"]),
            (a["label"], b["label"]))], F.lit(0)))
    levels = range(1, PHRASE)

    def step(done: Column, match: Column) -> Column:
        before = done["state"]
        inside = reduce(Column.__or__, [(match["priority"] >= p) & (before[f"end{p}"] >= match["end"])
                                        for p in levels])
        ends = [F.when(match["priority"] == p, F.greatest(before[f"end{p}"], match["end"]))
                .otherwise(before[f"end{p}"]).alias(f"end{p}") for p in levels]
        return F.struct(F.struct(*ends).alias("state"), F.when(inside, done["found"]).otherwise(
            F.concat(done["found"], F.array(match))).alias("found"))

    return _scanned(ordered, F.struct(*[F.lit(-1).alias(f"end{p}") for p in levels]), step)


def license_matches(documents: DataFrame, text: str = "text", kept: tuple[str, ...] = ("doc_id",),
                    table: list[Rule] | None = None) -> DataFrame:
    """The ``kept`` columns with ``lower`` (the text as it was searched), ``phrases`` and ``matches``.

    ``matches`` are those left after suppression; ``phrases`` all places of plain phrases. Places
    are code points from 0, ends exclusive. A null text counts as empty and has none.
    """
    known = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"),
                               F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"))
                      for r in table or rules()])
    lower = documents.select(*kept, F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")),
                                                *LETTERS).alias("lower"))
    possible = reduce(Column.__or__, [F.contains("lower", F.lit(word)) for word in GATES])
    none = F.array().cast(f"array<{MATCH}>")
    run = F.filter(known, lambda r: F.contains(F.col("lower"), r["keyword"]))
    found = lower.withColumn("found", F.when(possible, F.flatten(
        F.transform(run, lambda r: _matches(F.col("lower"), r)))).otherwise(none))
    return found.select(*kept, "lower",
                        F.filter("found", lambda m: m["priority"] == PHRASE).alias("phrases"),
                        F.when(F.size("found") > 0, _kept(F.col("found"))).otherwise(none)
                        .alias("matches"))


def word_count(text: Column) -> Column:
    """Number of words: runs of letters, digits and characters outside ASCII."""
    return F.regexp_count(text, F.lit(f"{LETTER}+")).cast("long")
