"""Writes that undo a time window, against a plain-Python model and on rows made up for the test."""

import json
import os

import pytest

import bruteforce as bf
from tidemark.plans import undo


def expected_write(before, after, now):
    if before is None:
        return ("delete", None) if now is not None and now == after else ("keep", None)
    if after is None:
        return ("insert", before) if now is None else ("keep", None)
    if now is None:
        return ("keep", None)
    back = [c for c in {*before, *after} if before.get(c) != after.get(c) and after.get(c) == now.get(c)]
    row = {k: v for k, v in {**now, **{c: before.get(c) for c in back}}.items() if v is not None}
    return ("update", row) if back else ("keep", None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_undo_equals_model(spark, data_dir, folder):
    feed_dir, changes = os.path.join(data_dir, folder), bf.feed(os.path.join(data_dir, folder))
    times = sorted(c["es"] for c in changes)
    start, end = times[len(times) // 3], times[2 * len(times) // 3]
    before, after, now = (bf.final_state(feed_dir, changes, at) for at in (start - 1, end - 1, None))
    expected = {i: expected_write(before.get(i), after.get(i), now.get(i)) for i in {*before, *after} if before.get(i) != after.get(i)}
    found = undo.undo_change_window(spark, feed_dir, start, end).collect()
    assert {(r.db_name, r.table_name, r.key): (r.action, r.row_json and json.loads(r.row_json)) for r in found} == expected
    assert len(found) == len(expected) and {"update", "keep"} < {r.action for r in found}


def test_each_action(spark):
    # Invented rows: (key, seq, es, type, row); the window is [10, 20).
    events = [
        ("new", 1, 11, "insert", '{"a":1}'), ("gone", 0, None, "base", '{"a":1.10,"b":"😀"}'), ("gone", 2, 12, "delete", None),
        ("part", 0, None, "base", '{"a":1.10,"b":1,"c":3}'), ("part", 3, 13, "update", '{"a":2,"b":2,"c":3,"d":4}'), ("part", 4, 25, "update", '{"a":2,"b":9,"c":3,"d":4}'),
        ("same", 5, 9, "insert", '{"a":1}'), ("same", 6, 15, "update", '{"a":1,"z":null}'), ("later", 7, 20, "insert", '{"a":1}'),
        ("again", 8, 14, "insert", '{"a":1}'), ("again", 9, 30, "update", '{"a":2}'),
    ]
    table = spark.createDataFrame([("d", "t", *e) for e in events], "db_name string, table_name string, key string, seq long, es long, type string, row string")
    found = {r.key: (r.action, r.row_json) for r in undo.undo_writes(table, 10, 20).collect()}
    assert found == {"new": ("delete", None), "gone": ("insert", '{"a":1.10,"b":"😀"}'), "part": ("update", found["part"][1]), "again": ("keep", None)}
    assert json.loads(found["part"][1]) == {"a": 1.1, "b": 9, "c": 3} and "1.10" in found["part"][1]
    assert undo.undo_writes(table.limit(0), 10, 20).count() == 0
