"""Repairs after capture gaps and order documents against plain-Python models."""

import json
import os
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from tidemark.plans import downstream
from tidemark.plans.common import output


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def _publish_runs(feed_dir):
    found, stopped = [], None
    runs = [r for r in bf.load(feed_dir, "connector_runs") if r["job_name"] == "publish"]
    for r in sorted(runs, key=lambda r: (r["started_at"], r["run_id"])):
        start = stopped if r["startup_mode"] == "checkpoint" and stopped is not None else bf.ms(r["started_at"])
        stopped = r["stopped_at"] and bf.ms(r["stopped_at"])
        found.append((start, stopped))
    return found


def test_repairs_turn_the_consumers_mirror_into_the_true_one(spark, feed_dir):
    changes = bf.feed(feed_dir, captured=True)
    runs = _publish_runs(feed_dir)
    seen = [c for c in changes if any(c["es"] >= start and (stop is None or c["es"] < stop) for start, stop in runs)]
    missed = Counter((c["db"], c["table"], c["key"]) for c in changes)
    missed.subtract((c["db"], c["table"], c["key"]) for c in seen)
    true, held = bf.final_state(feed_dir, changes), bf.final_state(feed_dir, seen)
    wrong = {k for k in true.keys() | held.keys() if true.get(k) != held.get(k)}
    found = downstream.resync_rows_after_gap(spark, feed_dir).collect()
    assert len(found) == len(wrong)
    for r in found:
        ident = (r.db_name, r.table_name, r.key)
        assert ident in wrong and r.missed_changes == missed[ident]
        assert r.repair == ("upsert" if ident in true else "delete")
        assert (json.loads(r.row_json) if r.row_json else None) == true.get(ident)


def test_order_documents(spark, feed_dir):
    state = bf.final_state(feed_dir, bf.feed(feed_dir))
    rows = lambda db, table: {k: v for k, v in state.items() if k[:2] == (db, table)}
    orders, customers = rows("shop", "orders"), {v.get("id"): v for v in rows("crm", "customers").values()}
    lines, invoices = rows("shop", "order_lines"), rows("billing", "invoices")
    by_order = {"lines": defaultdict(list), "invoices": defaultdict(list)}
    for name, items, place in (("lines", lines, "line_no"), ("invoices", invoices, "invoice_no")):
        for item in sorted(items.values(), key=lambda v: v[place]):
            by_order[name][item.get("order_id")].append(item)
    expected = {}
    for (_, _, key), order in orders.items():
        expected[key] = {"order": order} | {name: items.get(order["order_id"], []) for name, items in by_order.items()}
        if order.get("customer_id") in customers:
            expected[key]["customer"] = customers[order["customer_id"]]
    found = downstream.order_documents(spark, feed_dir).collect()
    assert len(found) == len(expected)
    assert {r.key: json.loads(r.document) for r in found} == expected
    known = {v["order_id"] for v in orders.values()}
    loose = {k for k, v in (lines | invoices).items() if v.get("order_id") not in known}
    side = spark.read.parquet(output(spark, feed_dir, "documents/without_order")).collect()
    assert {(r.db_name, r.table_name, r.key) for r in side} == loose and len(side) == len(loose)
