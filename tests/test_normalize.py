"""Normalization rules on small hand-built messages, including malformed ones."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators.changes import change_records, rejected_messages, valid_changes
from tidemark.operators.filters import capture_filter
from tidemark.sources.tables import CHANGE_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

CASES = [
    (
        '{"id":1}',
        '{"before":null,"after":{"id":1,"name":"a"},"source":{"db":"shop","table":"users","ts_ms":1000},"op":"c","ts_ms":1200}',
        {"data": [{"id": 1, "name": "a"}], "pkNames": ["id"], "key": "id=1|", "database": "shop", "es": 1000, "ts": 1200, "table": "users", "type": "insert"},
    ),
    (
        '{"id":1}',
        '{"before":{"id":1,"name":"a"},"after":{"id":1,"name":"温度"},"source":{"db":"shop","table":"users","ts_ms":2000},"op":"u","ts_ms":2100}',
        {"old": [{"id": 1, "name": "a"}], "data": [{"id": 1, "name": "温度"}], "pkNames": ["id"], "key": "id=1|", "database": "shop", "es": 2000, "ts": 2100, "table": "users", "type": "update"},
    ),
    (
        '{"id":1}',
        '{"before":{"id":1,"name":"温度"},"after":null,"source":{"db":"shop","table":"users","ts_ms":3000},"op":"d","ts_ms":3050}',
        {"old": [{"id": 1, "name": "温度"}], "pkNames": ["id"], "key": "id=1|", "database": "shop", "es": 3000, "ts": 3050, "table": "users", "type": "delete"},
    ),
    (
        '{"order_id":7,"line_no":2}',
        '{"before":null,"after":{"order_id":7,"line_no":2,"qty":5},"source":{"db":"shop","table":"lines","ts_ms":4000},"op":"c","ts_ms":4001}',
        {"data": [{"order_id": 7, "line_no": 2, "qty": 5}], "pkNames": ["order_id", "line_no"], "key": "order_id=7|line_no=2|", "database": "shop", "es": 4000, "ts": 4001, "table": "lines", "type": "insert"},
    ),
    (
        None,
        '{"before":null,"after":{"msg":"hi","note":null},"source":{"db":"crm","table":"log","ts_ms":5000},"op":"c","ts_ms":5000}',
        {"data": [{"msg": "hi"}], "database": "crm", "es": 5000, "ts": 5000, "table": "log", "type": "insert"},
    ),
    (
        '{"id":2}',
        '{"before":null,"after":{"id":2,"name":"b","vip":true},"source":{"db":"shop","table":"users","ts_ms":6000},"op":"r","ts_ms":6000}',
        {"data": [{"id": 2, "name": "b", "vip": True}], "pkNames": ["id"], "key": "id=2|", "database": "shop", "es": 6000, "ts": 6000, "table": "users", "type": "read"},
    ),
    (
        '{"code":"a|b=c","rev":null}',
        '{"before":null,"after":{"code":"a|b=c","rev":null},"source":{"db":"crm","table":"tags","ts_ms":7000},"op":"c","ts_ms":7000}',
        {"data": [{"code": "a|b=c"}], "pkNames": ["code", "rev"], "key": "code=a|b=c|rev=null|", "database": "crm", "es": 7000, "ts": 7000, "table": "tags", "type": "insert"},
    ),
]


def _log(spark, rows):
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)


def test_golden_records(spark):
    rows = [(i + 1, "dbsrv1.x.y", k, v, T0 + dt.timedelta(seconds=i)) for i, (k, v, _) in enumerate(CASES)]
    out = {r["seq"]: r for r in change_records(valid_changes(_log(spark, rows))).collect()}
    for i, (_, _, want) in enumerate(CASES):
        got = out[i + 1]
        assert json.loads(got["record_json"]) == want
        assert got["key"] == want.get("key")
        assert got["pk_names"] == want.get("pkNames")
        assert got["type"] == want["type"]
        # The record is compact JSON with non-ASCII written as UTF-8.
        assert got["record_json"] == json.dumps(json.loads(got["record_json"]), ensure_ascii=False, separators=(",", ":"))


def test_reject_reasons_in_order(spark):
    # Made-up malformed messages for the test.
    src = '"source":{"db":"shop","table":"t","ts_ms":1}'
    rows = [
        (1, "dbsrv1.shop.t", None, '{"before":null,"after":{"a":1},"sou', T0),
        (2, "dbsrv1.shop.t", None, "null", T0),
        (3, "dbsrv1.shop.t", None, '[{"a":1}]', T0),
        (4, "dbsrv1.shop.t", None, '{"before":null,"after":{"a":1},"op":"c","ts_ms":1}', T0),
        (5, "dbsrv1.shop.t", None, '{"source":"shop","op":"c","ts_ms":1}', T0),
        (6, "dbsrv1.shop.t", None, '{"source":{"db":1,"table":"t","ts_ms":1},"op":"c","ts_ms":1}', T0),
        (7, "dbsrv1.shop.t", None, '{"source":{"db":"shop","table":"t","ts_ms":1.5},"op":"c","ts_ms":1}', T0),
        (8, "dbsrv1.shop.t", None, '{' + src + ',"op":"c","ts_ms":"7"}', T0),
        (9, "dbsrv1.shop.t", None, '{"before":null,"after":null,' + src + ',"op":"t","ts_ms":1}', T0),
        (10, "dbsrv1.shop.t", None, '{' + src + ',"op":null,"ts_ms":1}', T0),
        (11, "dbsrv1.shop.t", None, None, T0),
        (12, "__debezium-heartbeat.dbsrv1", None, '{"ts_ms":5}', T0),
        (13, "dbsrv1.shop.t", None, '{"after":{"a":1},' + src + ',"op":"c","ts_ms":1}', T0),
        (14, "dbsrv1.shop.t", None, '{"a":1} trailing', T0),
    ]
    got = {r["seq"]: r["reason"] for r in rejected_messages(_log(spark, rows)).collect()}
    assert got == {
        1: "bad_json",
        2: "bad_json",
        3: "bad_json",
        4: "no_source",
        5: "no_source",
        6: "bad_source",
        7: "bad_source",
        8: "bad_source",
        9: "bad_op",
        10: "bad_op",
        14: "bad_json",
    }
    valid = [r["seq"] for r in valid_changes(_log(spark, rows)).collect()]
    assert valid == [13]


def test_one_record_per_seq_earliest_landing(spark):
    v = '{"before":null,"after":{"id":1},"source":{"db":"shop","table":"t","ts_ms":1000},"op":"c","ts_ms":1000}'
    rows = [
        (5, "dbsrv1.shop.t", '{"id":1}', v, T0 + dt.timedelta(minutes=30)),
        (5, "dbsrv1.shop.t", '{"id":1}', v, T0),
        (5, "dbsrv1.shop.t", '{"id":1}', v, T0 + dt.timedelta(seconds=1)),
        (5, "dbsrv1.shop.t", '{"id":1}', None, T0 + dt.timedelta(seconds=2)),
    ]
    out = valid_changes(_log(spark, rows)).collect()
    assert len(out) == 1 and out[0]["observed_at"] == T0


def test_capture_allow_lists_match_whole_names(spark):
    def msg(db, table):
        return '{"after":{"a":1},"source":{"db":"%s","table":"%s","ts_ms":1},"op":"c","ts_ms":1}' % (db, table)

    rows = [
        (1, "t", None, msg("shop", "orders"), T0),
        (2, "t", None, msg("shopx", "orders"), T0),
        (3, "t", None, msg("tenant_005", "sessions"), T0),
        (4, "t", None, msg("tenant_025", "sessions"), T0),
        (5, "t", None, msg("tenant_001", "sessionsX"), T0),
        (6, "t", None, msg("tenant_001", "sessions"), T0),
    ]
    cfg = {
        "capture.database.list": "shop,tenant_00[1-9],tenant_01[0-9]",
        "capture.table.list": "shop.orders,tenant_0[0-9]+\\.sessions",
    }
    kept = sorted(r["seq"] for r in valid_changes(_log(spark, rows), keep=capture_filter(cfg)).collect())
    assert kept == [1, 3, 6]
    assert valid_changes(_log(spark, rows), keep=capture_filter({})).count() == 0


def test_record_bytes_keep_source_number_text_and_raw_utf8(spark):
    v = '{"after":{"w":15.0,"n":"x 😀","q":"3","z":null},"source":{"db":"d","table":"t","ts_ms":1},"op":"c","ts_ms":2}'
    rec = change_records(valid_changes(_log(spark, [(1, "t", None, v, T0)]))).select(
        "record_json", F.octet_length("record_json").alias("n")
    ).first()
    want = '{"data":[{"w":15.0,"n":"x 😀","q":"3"}],"database":"d","es":1,"ts":2,"table":"t","type":"insert"}'
    assert rec["record_json"] == want
    assert rec["n"] == len(want.encode("utf-8"))


def test_fields_of_an_envelope_are_taken_before_they_are_unpacked(spark):
    from tidemark.operators.changes import parse_envelopes
    from tidemark.sources.tables import CHANGE_LOG_SCHEMA

    plan = parse_envelopes(spark.createDataFrame([], CHANGE_LOG_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    unpacked = next(line for line in plan.splitlines() if "Generate inline" in line)
    assert "try_variant_get" not in unpacked
