import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from sparkmart.llm import quality_rules, queries

BLANK = "[\x20\x09-\x0D]"


def counts(text):
    text = text or ""
    words = re.findall(BLANK.replace("[", "[^") + "+", text)
    lines = [x for x in text.split("\n") if re.search(BLANK.replace("[", "[^"), x)]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {x for found in windows.values() if len(found) > 1 for i in found
                for x in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(documents, prose):
    line = "one two three four five six seven eight"
    texts = [None, "", " \n\t ", "a", "x y 🙂 z", line, f"{line} {line}", f"{line} nine {line}\n{line}",
             "a " * 40, "a\n\na\n a\na \nb", "# * $x% & | <b>", f"{prose(1, 3000)} {line} {prose(2, 50)} {line}",
             line[:-6] + " " + line, "a b\x0bc\x0cd\re"]
    found = quality_rules.measured(documents(texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
            for r in found] == [counts(t) for t in texts]


def test_binomial_tail(spark):
    for most, trials, rate in ((0, 10, 0.1), (3, 50, 0.01), (7, 400, 0.02), (0, 0, 0.5)):
        found = spark.range(1).select(quality_rules._binomial_tail(
            F.lit(most).cast("long"), F.lit(trials).cast("long"), rate)).first()[0]
        exact = sum(math.comb(trials, i) * rate ** i * (1 - rate) ** (trials - i)
                    for i in range(most + 1))
        assert math.isclose(found, exact, rel_tol=1e-9)


def test_binomial_tail_of_many_trials(spark):
    most, trials, rate = 1_950, 200_000, 0.01
    found = spark.range(1).select(quality_rules._binomial_tail(
        F.lit(most).cast("long"), F.lit(trials).cast("long"), rate)).first()[0]
    logs = [math.lgamma(trials + 1) - math.lgamma(i + 1) - math.lgamma(trials - i + 1)
            + i * math.log(rate) + (trials - i) * math.log1p(-rate) for i in range(most + 1)]
    assert math.isclose(found, math.fsum(map(math.exp, logs)), rel_tol=1e-6)


def labelled(spark, rows):
    measures = {m: F.when(F.col("measure") == m, F.col("value")).otherwise(0.0)
                for m in quality_rules.MEASURES}
    return spark.createDataFrame(rows, "stratum string, good long, measure string, value double"
                                 ).select("stratum", "good", *[v.alias(k) for k, v in measures.items()])


def test_cutoffs_spare_good_texts(spark):
    rows = [("en", 1, "symbols", 0.05)] * 3000 + [("en", 0, "symbols", 0.4)] * 300
    rows += [("de", 1, "capitals", 0.01 * (i % 90)) for i in range(900)] + [("de", 0, "capitals", 0.3)] * 90
    rows += [("fr", 0, "symbols", 0.9)] * 5
    found = quality_rules.certified_cutoffs(labelled(spark, rows))
    assert set(found.strata) == {"en", "de"}
    assert 0.05 <= found.values["en", "symbols"] < 0.4
    assert ("de", "capitals") not in found.values
    texts = labelled(spark, [("en", 1, "symbols", 0.05), ("en", 1, "symbols", 0.41), ("xx", 1, "symbols", 1.0)])
    assert [r[0] for r in texts.select(quality_rules.failed_rules(found)).collect()] == ["", "symbols", ""]


def test_few_labels_certify_nothing(spark):
    few = labelled(spark, [("en", 1, "symbols", 0.0)] * 20 + [("en", 0, "symbols", 0.9)] * 20)
    assert quality_rules.certified_cutoffs(few).values == {}
    assert quality_rules.certified_cutoffs(few.limit(0)).values == {}


def test_a_rare_language_keeps_its_cutoffs_in_a_large_table(spark, tmp_path):
    rare, bad = F.col("id") % 100 == 0, F.col("id") % 1_000 == 0
    words = F.concat_ws(" ", *[F.lit(f"word{i}") for i in range(30)])
    rows = spark.range(120_000)
    rows.select(F.col("id").alias("doc_id"), F.when(rare, "de").otherwise("en").alias("lang"),
                F.when(bad, F.concat(words, F.lit("#" * 200))).otherwise(words).alias("text")
                ).write.parquet(f"{tmp_path}/documents.parquet")
    rows.select(F.col("id").alias("doc_id"), F.when(bad, 0).otherwise(1).alias("quality")
                ).write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.rule_checked_documents(spark, str(tmp_path))
    assert found.where("failed_rules = 'symbols'").count() == found.where("not kept").count() == 120


def test_no_python_in_the_plan(documents):
    plan = quality_rules.measured(documents(["a"]))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
