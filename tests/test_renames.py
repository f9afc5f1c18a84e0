"""Key rename chains against a brute-force walk, on hand-made renames and on the feed."""

import random

from sparkmart.operators import renames
from sparkmart.plans.common import Replication
from sparkmart.plans.replication import bookings_current, users_key_updates


def brute_force(edges):
    out = {}
    for start in {o for o, _, _ in edges}:
        cur, last, hops, seen = start, None, 0, {start}
        while True:
            options = sorted((v, n) for o, n, v in edges if o == cur and (last is None or v > last))
            if not options or options[0][1] in seen:
                break
            last, cur = options[0]
            seen.add(cur)
            hops += 1
        out[start] = (cur, hops, last)
    return out


def run(spark, edges):
    df = spark.createDataFrame(edges, "old long, new long, version long")
    return {r.start_key: (r.final_key, r.hops, r.last_version)
            for r in renames.rename_chains(df).collect()}


def test_hand_made_chains(spark):
    edges = [(1, 2, 10), (2, 3, 11), (3, 1, 12),          # a cycle back to the start
             (5, 7, 20), (5, 6, 20),                      # a tie: the smaller new key wins
             (6, 8, 19), (6, 9, 25),                      # only a later rename continues a chain
             (10, 11, 5), (11, 12, 4)]                    # an older rename does not continue it
    assert run(spark, edges) == brute_force(edges)
    assert run(spark, edges)[5] == (9, 2, 25)


def test_random_chains_match_a_walk(spark):
    rng = random.Random(4)
    edges = list({(rng.randint(1, 30), rng.randint(1, 30), rng.randint(1, 60)) for _ in range(90)})
    edges = [e for e in edges if e[0] != e[1]]
    assert run(spark, edges) == brute_force(edges)
    heads = [(rng.randint(1, 32), rng.randint(0, 60)) for _ in range(60)]
    found = renames.final_keys(spark.createDataFrame(edges, "old long, new long, version long"),
                               spark.createDataFrame(heads, "start_key long, since long"))
    for r in found.collect():
        key, last = r["start_key"], r["since"] - 1
        while step := min(((v, n) for o, n, v in edges if o == key and v > last), default=None):
            last, key = step
        assert r["final_key"] == key
    assert found.count() == len(set(heads))


def test_a_thousand_hops_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(renames, "checkpointed", lambda df: rounds.append(1) or df.checkpoint())
    edges = [(i, i + 1, 3 * i) for i in range(1, 1001)]
    found = run(spark, edges)
    assert found == {i: (1001, 1001 - i, 3000) for i in range(1, 1001)} and len(rounds) < 16
