import random

from tidemark.operators.sequence import max_before, previous_distinct_value, with_neighbours


def test_neighbours_across_many_buckets(spark):
    rng = random.Random(7)
    # One hot key with most rows, plus small keys; seq values are unique per key.
    rows = [("hot", s, f"v{s}") for s in rng.sample(range(100_000), 3000)]
    rows += [(f"k{i}", s, f"w{s}") for i in range(50) for s in rng.sample(range(100_000), 3)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v string")
    out = with_neighbours(df, ["k"], "seq", ["v"], (0, 97)).collect()
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for i, (s, v) in enumerate(items):
            want[(k, s)] = (items[i - 1][1] if i else None, items[i + 1][1] if i + 1 < len(items) else None)
    got = {(r["k"], r["seq"]): (r["prev"]["v"] if r["prev"] else None, r["next"]["v"] if r["next"] else None) for r in out}
    assert got == want


def test_previous_distinct_value_spans_buckets(spark):
    vals = [1, 5, 6, 250, 251, 999, 5000]
    df = spark.createDataFrame([(v,) for v in vals], "t bigint")
    got = {r["t"]: r["prev"] for r in previous_distinct_value(df, "t", 100).collect()}
    assert got == {1: None, 5: 1, 6: 5, 250: 6, 251: 250, 999: 251, 5000: 999}


def test_max_before_excludes_ties(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    rows = [(t0, 10), (t0, 50), (t0 + dt.timedelta(minutes=3), 20), (t0 + dt.timedelta(minutes=3), 5), (t0 + dt.timedelta(hours=2), 1)]
    df = spark.createDataFrame(rows, "ts timestamp, es bigint")
    got = {r["ts"]: r["max_before"] for r in max_before(df, "ts", "es", 60_000_000).collect()}
    assert got == {t0: None, t0 + dt.timedelta(minutes=3): 50, t0 + dt.timedelta(hours=2): 50}
