"""Previous and next rows per key, with one key spread over many slices."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmart.operators.sequence import previous_value


def test_matches_a_plain_window_with_a_hot_key(spark):
    rows = [(1, v, f"a{v}") for v in range(200)] + [(2, v, f"b{v}") for v in range(3)] + [(None, 5, "n")]
    df = spark.createDataFrame(rows, "k long, v long, s string")
    got = previous_value(df, ["k"], "v", F.col("s"), "prev", slices=6)
    nxt = previous_value(df, ["k"], "v", F.col("s"), "next", slices=6, descending=True)
    w = Window.partitionBy("k").orderBy("v")
    expected = df.withColumn("prev", F.lag("s").over(w)).withColumn("next", F.lead("s").over(w))

    def key(r):
        return (r.k is None, r.k or 0, r.v)

    exp = sorted(expected.collect(), key=key)
    assert [(r.k, r.v, r.prev) for r in sorted(got.collect(), key=key)] == [(r.k, r.v, r.prev) for r in exp]
    assert [(r.k, r.v, r.next) for r in sorted(nxt.collect(), key=key)] == [(r.k, r.v, r.next) for r in exp]
