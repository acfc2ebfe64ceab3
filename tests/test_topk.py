"""The salted two-step top-k equals a brute-force sort per group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from partnerlens.functions.topk import top_k


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])   # one group holds 2/3
        rows.append((g, rnd.randint(0, 50), rnd.choice(["x", "y", None]), i % 7))
    df = spark.createDataFrame(rows, "g string, v int, s string, d int")
    order = [F.desc_nulls_last("v"), F.asc_nulls_first("s"), F.col("d")]
    got = top_k(df, ["g"], order, 25, rank_col="rank", buckets=8).collect()

    def key(r):
        return (-r[1], (r[2] is not None, r[2] or ""), r[3])

    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=key)[:25]
        expected[g] = [key(r) for r in members]
    actual = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        actual.setdefault(r["g"], []).append(key((r["g"], r["v"], r["s"], r["d"])))
    assert actual == expected


def test_single_group_and_no_cap(spark):
    df = spark.createDataFrame([(i % 10,) for i in range(100)], "v int")
    assert [r.v for r in top_k(df, [], [F.desc("v")], 3).collect()] == [9, 9, 9]
    assert top_k(df, [], [F.desc("v")], None).count() == 100
