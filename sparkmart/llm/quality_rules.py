"""Quality rules whose thresholds keep false rejections within a stated risk.

Each rule compares one measure of a text with a cutoff of the text's stratum, such as its language.
Labelled texts tell how many good texts each candidate cutoff would reject, and an exact binomial
bound turns that count into a certified rate. A cutoff is used only when the bound stays within the
rule's share of the risk, with the error probability divided over all rules and strata, and
candidates tried from the loosest on.

All work is done by built-in functions: one pass over the texts, without a shuffle of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window; a window found twice in a text makes its words repeated.
WINDOW = 8

#: Share of a stratum's good texts that all rules together may reject.
RISK = 0.04
#: Probability that any certified rate is wrong, over all rules and strata.
ERROR = 0.05
#: Candidate cutoffs of each measure: multiples of one in so many.
STEPS = 50
#: Strata with fewer labelled texts share one set of cutoffs.
SMALLEST_STRATUM = 200
MEASURES = ("symbols", "capitals", "duplicate_lines", "repeated_words")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _paired(hashes: str, apart: int) -> Column:
    """Combined hash of each element and the one ``apart`` places after it."""
    value = F.col(hashes)
    count = F.greatest(F.size(value) - apart, F.lit(0))
    return F.zip_with(F.slice(value, F.lit(1), count), F.slice(value, F.lit(apart + 1), count),
                      lambda a, b: F.xxhash64(a, b))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur at least twice, from the hashes of all windows."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.filter(
        F.zip_with(placed, F.slice(placed, F.lit(2), F.size(placed)),
                   lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda pair: pair.isNotNull())
    starts = F.sort_array(F.array_distinct(F.flatten(again)))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts, start,
        lambda done, i: F.struct(
            (done["words"] + F.least(i - done["last"], F.lit(WINDOW))).cast("long").alias("words"),
            i.alias("last")),
        lambda done: done["words"])


def measured(documents: DataFrame, text: str = "text", kept: tuple[str, ...] = ("doc_id",),
             stratum: str | None = "lang") -> DataFrame:
    """Counts and measures of each whole text, beside the ``kept`` columns and ``stratum``.

    Words are runs without white space. A null or empty text has none, and measures of 0.
    """
    group = F.coalesce(F.col(stratum).cast("string"), F.lit("")) if stratum else F.lit("")
    source = documents.select(*kept, group.alias("stratum"),
                              F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    split = source.withColumn(
        "words", F.filter(F.split("text", "[ \t-\r]+"), lambda w: w != "")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: F.length(_without(line, BLANKS)) > 0))
    counted = split.select(
        *kept, "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), BLANKS)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long")
        .alias("n_symbols"),
        (F.length("text") - F.length(_without(F.col("text"), CAPITALS))).cast("long")
        .alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Hashes of windows of eight words: of pairs, then pairs of pairs, then pairs of those.
    for apart in (1, 2, 4):
        counted = counted.withColumn("hashes", _paired("hashes", apart))
    repeats = F.size("hashes") > F.size(F.array_distinct("hashes"))
    counted = counted.withColumn(
        "n_repeat_words", F.when(repeats, _repeated_words(F.col("hashes"))).otherwise(F.lit(0))
        .cast("long")).drop("hashes")

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return counted.withColumn("symbols", share("n_symbols", "word_chars")).withColumn(
        "capitals", share("n_capitals", "word_chars")).withColumn(
        "duplicate_lines", share("n_dup_lines", "n_lines")).withColumn(
        "repeated_words", share("n_repeat_words", "n_words"))


def _binomial_tail(most: Column, trials: Column, rate: float) -> Column:
    """Probability of ``most`` or fewer successes in ``trials`` at ``rate``, term by term.

    Terms are summed as logarithms, because the first ones are too small for a double where there
    are many trials.
    """
    first = trials * math.log1p(-rate)

    def step(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((trials - i + 1) / i * (rate / (1 - rate)))
        high, low = F.greatest(term, done["total"]), F.least(term, done["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    return F.exp(F.when(most == 0, first).otherwise(F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(most, F.lit(1))),
        F.struct(first.alias("term"), first.alias("total")), step, lambda done: done["total"])))


@dataclass(frozen=True)
class Cutoffs:
    """Cutoff of each (stratum, measure) that has one, and the strata with cutoffs of their own."""

    values: dict[tuple[str, str], float]
    strata: tuple[str, ...]


def certified_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> Cutoffs:
    """Cutoffs from measured texts with a 0/1 column ``good``.

    Of the certified candidates, the one that rejects most bad texts more than good ones is
    taken. Without a useful certified one the rule rejects nothing in that stratum. Small strata
    are pooled under the name ``*``, which also holds for strata never seen.
    """
    measure = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                  for m in MEASURES]))
    bins = checkpointed(
        labelled.select("stratum", "good", measure.alias("m"))
        .groupBy("stratum", F.col("m.measure").alias("measure"),
                 F.least(F.ceil(F.col("m.value") * STEPS), F.lit(STEPS)).alias("bin"))
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    sizes = bins.where(F.col("measure") == MEASURES[0]).groupBy("stratum").agg(
        F.sum(F.col("good") + F.col("bad")).alias("texts"))
    strata = [r["stratum"] for r in sizes.where(F.col("texts") >= SMALLEST_STRATUM).collect()]
    pooled = F.when(F.col("stratum").isin(strata), F.col("stratum")).otherwise("*")
    bins = bins.groupBy(pooled.alias("stratum"), "measure", "bin").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    # A text is rejected by every cutoff below its value, so counts run from the highest bin down.
    rule = Window.partitionBy("stratum", "measure")
    above = rule.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    share, tests = risk / len(MEASURES), len(MEASURES) * (len(strata) + 1)
    good, trials = F.col("good_above"), F.col("all_good")
    certified = F.when(good <= share * trials,
                       _binomial_tail(good, trials, share) <= error / tests).otherwise(False)
    best = (bins.withColumn("all_good", F.sum("good").over(rule))
            .withColumn("good_above", F.sum("good").over(above))
            .withColumn("bad_above", F.sum("bad").over(above))
            .where(certified & (F.col("bin") > 0) & (F.col("bad_above") > good))
            .groupBy("stratum", "measure")
            .agg(F.max_by("bin", F.struct(F.col("bad_above") - good, F.col("bin"))).alias("bin")))
    return Cutoffs({(r["stratum"], r["measure"]): (r["bin"] - 1) / STEPS for r in best.collect()},
                   tuple(strata))


def failed_rules(cutoffs: Cutoffs) -> Column:
    """Names of the rules that reject a measured text, comma-joined; empty if none does."""
    own = F.when(F.col("stratum").isin(list(cutoffs.strata)), F.col("stratum")).otherwise("*")
    failed = []
    for measure in MEASURES:
        known = [F.lit(x) for (stratum, m), value in sorted(cutoffs.values.items())
                 if m == measure for x in (stratum, value)]
        if known:
            failed.append(F.when(F.col(measure) > F.create_map(*known)[own], F.lit(measure)))
    return F.concat_ws(",", *failed)
