"""Sales facts against a plain-Python replay, and look-ups in histories on rows made up for the tests."""

import os
from decimal import Decimal

import pytest

import bruteforce as bf
from tidemark.operators.sequence import last_before
from tidemark.plans import sales


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def _number(value, kind):
    try:
        return None if value is None else kind(value)
    except ValueError:
        return None


def test_facts_equal_a_replay_in_commit_order(spark, feed_dir):
    state = bf.final_state(feed_dir, [])
    expected = {}
    for c in bf.feed(feed_dir):  # in ascending seq
        if (c["db"], c["table"]) == ("shop", "order_lines") and c["after"] is not None:
            line = c["after"]
            order = state.get(("shop", "orders", f"order_id={line.get('order_id')}|"), {})
            customer = state.get(("crm", "customers", f"id={order.get('customer_id')}|"), {})
            qty, price = _number(line.get("qty"), int), _number(line.get("price"), Decimal)
            amount = None if qty is None or price is None else qty * price
            expected[c["seq"]] = (line.get("order_id"), line.get("line_no"), line.get("sku"), qty, price, amount, order.get("status"), order.get("currency"), order.get("customer_id"), customer.get("tier"))
        if c["key"] is not None:
            ident = (c["db"], c["table"], c["key"])
            state.pop(ident, None)
            if c["type"] != "delete":
                state[ident] = c["after"]
    found = sales.order_line_facts(spark, feed_dir).collect()
    assert {r.seq: tuple(r)[1:] for r in found} == expected and len(found) == len(expected) > 100
    assert sum(r.order_status is not None for r in found) > 50 and sum(r.customer_tier is not None for r in found) > 50


def test_a_busy_key_is_looked_up_across_buckets(spark):
    versions = [("a", s, f"v{s}") for s in (0, 3, 50, 51, 990)] + [("b", 5, "b5"), (None, 1, "none")]
    points = [("a", s, s) for s in range(-5, 1000, 7)] + [("a", 3, -1), ("a", 50, -2), ("b", 5, -3), ("b", 6, -4), ("c", 9, -5), (None, 9, -6)]
    frames = spark.createDataFrame(points, "k string, at long, n long"), spark.createDataFrame(versions, "k string, at long, v string")
    found = {r.n: r.found and r.found.v for r in last_before(*frames, "k", "at", ["v"], (0, 10)).collect()}
    expected = {n: max(((at, v) for key, at, v in versions if key == k and k and at < place), default=(0, None))[1] for k, place, n in points}
    assert found == expected
