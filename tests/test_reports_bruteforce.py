"""More jobs against plain-Python models: metrics reports, routing, schema checks, compaction and archives."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from statistics import mean, pstdev

import pytest

import bruteforce as bf
from test_functions import _java_hash
from tidemark.plans import fields, mirror, reports

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def model(feed_dir):
    return {"all": bf.feed(feed_dir), "captured": bf.feed(feed_dir, captured=True)}


def _ms(ts):
    return bf.ms(ts.replace(tzinfo=UTC))


def _mixed(key):
    if key is None:
        return 0
    h = _java_hash(key) & 0xFFFFFFFF
    m = h ^ (h >> 16)
    return m - (1 << 32) if m >= 1 << 31 else m


def _route(key, parts):
    m = _mixed(key)
    n = len(parts)
    return parts[abs(int(m - n * int(m / n)))]


def _settings(feed_dir):
    return {r["config_key"]: r["config_value"] for r in bf.load(feed_dir, "capture_config")}


def _parts(feed_dir, topic):
    return sorted({r["partition_id"] for r in bf.load(feed_dir, "topic_partitions") if r["topic"] == topic})


def test_hourly_rollup(spark, feed_dir, model):
    groups = defaultdict(list)
    for r in model["captured"]:
        h = r["es"] // 3_600_000 * 3_600_000
        d = r["observed_ms"] - r["es"]
        for key in ((h, r["db"], r["table"], 3), (h, r["db"], None, 2), (h, None, None, 1), (None, None, None, 0)):
            groups[key].append((r["size"], d))
    want = {k: (len(v), sum(s for s, _ in v), pytest.approx(mean(d for _, d in v))) for k, v in groups.items()}
    got = {
        (_ms(r["hour_start"]) if r["hour_start"] else None, r["db_name"], r["table_name"], r["level"]): (r["changes"], r["total_bytes"], r["avg_delay_ms"])
        for r in reports.hourly_rollup_report(spark, feed_dir).collect()
    }
    assert got == want


def test_window_volume_anomalies(spark, feed_dir, model):
    report = bf.window_report(model["captured"])
    per_db = defaultdict(list)
    for (w, db), (c, *_) in report.items():
        per_db[db].append((w, c))
    want = {}
    for db, rows in per_db.items():
        counts = [c for _, c in rows]
        m, sd = mean(counts), pstdev(counts)
        for w, c in rows:
            if sd > 0 and c > m + 3 * sd:
                want[(w, db)] = (c, pytest.approx(m), pytest.approx(sd), pytest.approx((c - m) / sd))
    got = {(_ms(r["window_start"]), r["db_name"]): (r["change_count"], r["mean_count"], r["sd_count"], r["z"]) for r in reports.window_volume_anomalies(spark, feed_dir).collect()}
    assert got == want


def test_routing_queries(spark, feed_dir, model):
    cfg = _settings(feed_dir)
    parts = _parts(feed_dir, "cdc.changes")
    got = {r["seq"]: (r["key"], r["partition"]) for r in fields.route_partition_index(spark, feed_dir).collect()}
    assert got == {r["seq"]: (r["key"], _route(r["key"], parts)) for r in model["all"]}

    hashes = {r["key"]: (r["string_hash"], r["mixed_hash"]) for r in fields.key_string_hash(spark, feed_dir).collect()}
    assert hashes == {k: (_java_hash(k), _mixed(k)) for k in {r["key"] for r in model["all"] if r["key"] is not None}}

    pub = _parts(feed_dir, cfg["publish.topic"])
    load = {p: [0, 0, 0] for p in pub}
    for r in model["captured"]:
        g = load[_route(r["key"], pub)]
        g[0] += 1
        g[1] += r["size"]
        g[2] += r["key"] is None
    n = len(model["captured"])
    got = {r["partition"]: (r["messages"], r["total_bytes"], r["keyless"], r["share"]) for r in reports.partition_load(spark, feed_dir).collect()}
    assert got == {p: (m, b, k, pytest.approx(m / n)) for p, (m, b, k) in load.items()}

    sweep = {}
    for size in range(1, 65):
        c = Counter(_route(r["key"], list(range(size))) for r in model["captured"])
        mx = max(c.values())
        sweep[size] = (mx, pytest.approx(n / size), pytest.approx(mx / (n / size)), size - len(c))
    got = {r["n"]: (r["max_messages"], r["mean_messages"], r["imbalance"], r["empty_partitions"]) for r in reports.partition_count_sweep(spark, feed_dir).collect()}
    assert got == sweep


def test_deleted_rows_archive(spark, feed_dir, model):
    want = {
        r["seq"]: (r["db"], r["table"], r["key"], r["es"], {k: v for k, v in r["before"].items() if v is not None})
        for r in model["captured"]
        if r["type"] == "delete"
    }
    got = {
        r["seq"]: (r["db_name"], r["table_name"], r["key"], _ms(r["deleted_at"]), json.loads(r["row_json"]))
        for r in reports.deleted_rows_archive(spark, feed_dir).collect()
    }
    assert got == want


def test_table_row_count_delta(spark, feed_dir, model):
    start = Counter()
    seen = set()
    for r in bf.load(feed_dir, "replica_rows"):
        key, _ = bf.key_string(r["key_json"])
        ident = (r["db_name"], r["table_name"], key)
        if ident not in seen:
            seen.add(ident)
            start[ident[:2]] += 1
    types = defaultdict(Counter)
    for r in model["all"]:
        if r["key"] is not None:
            types[(r["db"], r["table"])][r["type"]] += 1
    end = Counter(k[:2] for k in bf.final_state(feed_dir, model["all"]))
    tables = set(start) | set(types)
    want = {t: (start[t], types[t]["insert"], types[t]["update"], types[t]["delete"], types[t]["read"], end[t]) for t in tables}
    got = {
        (r["db_name"], r["table_name"]): (r["rows_start"], r["inserts"], r["updates"], r["deletes"], r["reads"], r["rows_end"])
        for r in mirror.table_row_count_delta(spark, feed_dir).collect()
    }
    assert got == want


def _history(feed_dir):
    out = defaultdict(list)
    for r in bf.load(feed_dir, "schema_history"):
        out[(r["db_name"], r["table_name"])].append(r)
    return out


def _kind_ok(data_type, v):
    t = data_type.upper()
    base = re.match(r"[A-Z]*", t).group(0)
    if t == "TINYINT(1)":
        return isinstance(v, bool) or type(v) is int
    if base in ("BIGINT", "INT", "DATETIME"):
        return type(v) is int
    if base == "DECIMAL":
        return isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) is not None
    if base == "DOUBLE":
        return type(v) in (int, float)
    if base in ("CHAR", "VARCHAR", "TEXT"):
        return isinstance(v, str)
    return True


def test_partition_load_is_planned_without_reading_the_feed(spark, tmp_path):
    from tidemark.sources.tables import CAPTURE_CONFIG_SCHEMA, TOPIC_PARTITIONS_SCHEMA

    config = [("publish.topic", "t"), ("capture.database.list", "d"), ("capture.table.list", "d.t")]
    spark.createDataFrame(config, CAPTURE_CONFIG_SCHEMA).write.parquet(f"{tmp_path}/capture_config.parquet")
    spark.createDataFrame([("t", 0, 1)], TOPIC_PARTITIONS_SCHEMA).write.parquet(f"{tmp_path}/topic_partitions.parquet")
    (tmp_path / "change_log.parquet").mkdir()
    (tmp_path / "change_log.parquet" / "part-0.parquet").write_text("made up for this test: reading it fails")
    assert reports.partition_load(spark, str(tmp_path)).columns == ["partition", "messages", "total_bytes", "keyless", "share"]
