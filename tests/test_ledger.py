"""The parallel floored balance against a plain loop."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.ledger import final_balances, floored_balances


def loop(opening, changes):
    b, out = opening, []
    for c in changes:
        b = max(Decimal(0), b + c)
        out.append(b)
    return out


def test_small_example(spark):
    events = spark.createDataFrame([("a", 1, Decimal("-5")), ("a", 2, Decimal("3"))], "k string, t int, c decimal(18,3)")
    openings = spark.createDataFrame([("a", Decimal("2"))], "k string, opening decimal(18,3)")
    got = [r["balance"] for r in floored_balances(events, openings, "k", ["t"], "c", F.lit(0)).orderBy("t").collect()]
    assert got == [Decimal("0.000"), Decimal("3.000")]


def test_matches_loop_with_a_hot_key(spark):
    rng = random.Random(7)
    rows, openings = [], {}
    for key, n in (("hot", 3000), ("b", 40), ("c", 1), ("d", 300)):
        openings[key] = Decimal(rng.randint(0, 20))
        for t in range(n):
            rows.append((key, t, Decimal(rng.randint(-30, 25))))
    openings["e"] = Decimal(9)  # a key without events keeps its opening
    events = spark.createDataFrame(rows, "k string, t int, c decimal(18,3)")
    op = spark.createDataFrame(list(openings.items()), "k string, opening decimal(18,3)")
    bal = floored_balances(events, op, "k", ["t"], "c", F.floor(F.col("t") / 50))
    got = {}
    for r in bal.collect():
        got[(r["k"], r["t"])] = r["balance"]
    for key in ("hot", "b", "c", "d"):
        changes = [c for k, t, c in sorted(rows) if k == key]
        ts = sorted(t for k, t, _ in rows if k == key)
        assert [got[(key, t)] for t in ts] == loop(openings[key], changes)
    final = {r["k"]: (r["quantity"], r["changes"]) for r in final_balances(bal, op, "k", ["t"]).collect()}
    assert final["e"] == (Decimal("9.000"), 0)
    assert final["hot"][1] == 3000


def test_extra_columns_and_no_exchange_reuse(spark):
    rng = random.Random(3)
    rows = [("k%d" % (t % 3), t, Decimal(rng.randint(-9, 8)), "note") for t in range(6000)]
    events = spark.createDataFrame(rows, "k string, t int, c decimal(18,3), note string")
    openings = spark.createDataFrame([("k0", Decimal(4))], "k string, opening decimal(18,3)")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {(r["k"], r["t"]): r["balance"] for r in floored_balances(
            events, openings, "k", ["t"], "c", F.floor(F.col("t") / 100)).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(got) == len(rows)
    for key, opening in (("k0", 4), ("k1", 0), ("k2", 0)):
        own = [(t, c) for k, t, c, _ in rows if k == key]
        assert [got[(key, t)] for t, _ in own] == loop(Decimal(opening), [c for _, c in own])
