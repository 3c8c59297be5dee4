"""Streaming jobs over landed files that the tests make up."""

import datetime as dt
import json

from tidemark.sources.tables import CHANGE_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2)
SETTINGS = {"capture.database.list": "d", "capture.table.list": "d.t"}


def _land(spark, folder, *rows):
    """One file with the changes (seq, minute of landing)."""
    text = '{"after":{"id":%d},"source":{"db":"d","table":"t","ts_ms":%d},"op":"c","ts_ms":1}'
    messages = [(s, "t", '{"id":%d}' % s, text % (s, s), T0 + dt.timedelta(minutes=m)) for s, m in rows]
    spark.createDataFrame(messages, CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_of_copies_at_one_instant_the_smallest_key_and_text_stay(spark):
    from tidemark.operators.changes import earliest_per_seq

    rows = [(1, "z", '{"id":2}', "a", T0), (1, "a", '{"id":3}', "a", T0), (1, "a", None, "a", T0), (1, "z", '{"id":2}', "b", T0), (2, "a", None, "b", T0), (2, "b", None, "a", T0)]
    kept = earliest_per_seq(spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)).orderBy("seq").collect()
    assert [(r.topic, r.key_json, r.value_json) for r in kept] == [("z", '{"id":2}', "a"), ("b", None, "a")]


def test_order_totals_take_back_old_values(spark, tmp_path):
    from tidemark.sources.tables import REPLICA_ROWS_SCHEMA
    from tidemark.streaming import order_totals

    def change(seq, order, op, **after):
        image = json.dumps({"order_id": order, **after}) if op != "d" else "null"
        return (seq, "t", f'{{"order_id":{order}}}', f'{{"before":null,"after":{image},"source":{{"db":"shop","table":"orders","ts_ms":1}},"op":"{op}","ts_ms":1}}', T0)

    def totals(*changes):
        spark.createDataFrame(list(changes), CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        order_totals.start_order_entries(spark, f"{tmp_path}/landing", f"{tmp_path}/entries", f"{tmp_path}/c1").awaitTermination()
        order_totals.start_order_totals(spark, f"{tmp_path}/entries", f"{tmp_path}/totals", f"{tmp_path}/c2").awaitTermination()
        found = order_totals.order_totals(spark, f"{tmp_path}/totals", f"{tmp_path}/c2").collect()
        return {(r.status, r.currency): (r.orders, str(r.total_amount)) for r in found}

    loaded = [("shop", "orders", '{"order_id":1}', '{"order_id":1,"status":"new","currency":"EUR","total":"1.10"}', T0)] * 2
    order_totals.write_loaded_orders(spark.createDataFrame(loaded, REPLICA_ROWS_SCHEMA), f"{tmp_path}/entries")
    first = totals(change(10, 2, "c", status="new", currency="EUR", total="2.20"), change(11, 3, "c", status=None, total=None), change(12, 4, "c", status="new", currency="EUR", total="5"))
    assert first == {("new", "EUR"): (3, "8.30"), (None, None): (1, "0.00")}
    second = totals(change(20, 1, "u", status="paid", currency="EUR", total="1.30"), change(21, 4, "d"), change(9, 2, "u", status="late", currency="X", total="9"), change(11, 3, "c", status=None, total=None))
    assert second == {("new", "EUR"): (1, "2.20"), ("paid", "EUR"): (1, "1.30"), (None, None): (1, "0.00")}
