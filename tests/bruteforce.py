"""Plain-Python models of the jobs, used to check the Spark results on small feeds."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

TYPES = {"c": "insert", "u": "update", "d": "delete", "r": "read"}
HEARTBEAT = "__debezium-heartbeat."


def load(feed_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{feed_dir}/{name}.parquet").to_pylist()


def ms(ts) -> int:
    return int(ts.timestamp() * 1_000_000) // 1000


def _pairs(p):
    return p


def _landing_rank(r):
    """Earliest landing first; at the same instant a copy carrying its key, then the smallest key and message text."""
    return (r["observed_at"], r["key_json"] is None, r["key_json"] or "", r["value_json"])


def reject_reason(value: str):
    try:
        v = json.loads(value, object_pairs_hook=dict)
    except Exception:
        return "bad_json"
    if not isinstance(v, dict):
        return "bad_json"
    s = v.get("source")
    if not isinstance(s, dict):
        return "no_source"
    if not isinstance(s.get("db"), str) or not isinstance(s.get("table"), str):
        return "bad_source"
    if type(s.get("ts_ms")) is not int or type(v.get("ts_ms")) is not int:
        return "bad_source"
    if v.get("op") not in TYPES:
        return "bad_op"
    return None


def key_string(key_json):
    if key_json is None:
        return None, None
    k = json.loads(key_json, object_pairs_hook=list)
    text = "".join(f"{a}={'null' if b is None else (b if isinstance(b, str) else json.dumps(b))}|" for a, b in k)
    return text, [a for a, _ in k]


def compact(d):
    return json.dumps(d, ensure_ascii=False, separators=(",", ":"))


def feed(feed_dir: str, captured: bool = False) -> list[dict]:
    rows = load(feed_dir, "change_log")
    cfg = {r["config_key"]: r["config_value"] for r in load(feed_dir, "capture_config")}
    dbs = [p for p in cfg["capture.database.list"].split(",") if p]
    tbs = [p for p in cfg["capture.table.list"].split(",") if p]
    best = {}
    for r in rows:
        if r["value_json"] is None or r["topic"].startswith(HEARTBEAT):
            continue
        if reject_reason(r["value_json"]) is not None:
            continue
        cur = best.get(r["seq"])
        if cur is None or _landing_rank(r) < _landing_rank(cur):
            best[r["seq"]] = r
    out = []
    for seq, r in sorted(best.items()):
        v = json.loads(r["value_json"], object_pairs_hook=dict)
        s = v["source"]
        if captured:
            if not any(re.fullmatch(p, s["db"]) for p in dbs):
                continue
            if not any(re.fullmatch(p, s["db"] + "." + s["table"]) for p in tbs):
                continue
        key, names = key_string(r["key_json"])
        rec = {}
        if v.get("before") is not None:
            rec["old"] = [{a: b for a, b in v["before"].items() if b is not None}]
        if v.get("after") is not None:
            rec["data"] = [{a: b for a, b in v["after"].items() if b is not None}]
        if names is not None:
            rec["pkNames"] = names
            rec["key"] = key
        rec.update(database=s["db"], es=s["ts_ms"], ts=v["ts_ms"], table=s["table"], type=TYPES[v["op"]])
        record_json = compact(rec)
        out.append(
            dict(
                seq=seq,
                db=s["db"],
                table=s["table"],
                op=v["op"],
                type=TYPES[v["op"]],
                es=s["ts_ms"],
                ts=v["ts_ms"],
                observed_ms=ms(r["observed_at"]),
                _obs=r["observed_at"],
                key=key,
                pk_names=names,
                before=v.get("before"),
                after=v.get("after"),
                record_json=record_json,
                size=len(record_json.encode("utf-8")),
                file=s.get("file"),
                pos=s.get("pos"),
                raw=r["value_json"],
            )
        )
    return out


def size_label(b: int) -> str:
    from decimal import ROUND_HALF_EVEN, Decimal

    if b <= 0:
        return "0B"
    if b < 1024:
        return f"{b}B"
    for unit, div in (("GB", 1024**3), ("MB", 1024**2), ("KB", 1024)):
        if b >= div or unit == "KB":
            q = (Decimal(b) / Decimal(div)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)
            return f"{q}{unit}"
    raise AssertionError


def window_report(records, width_ms=10_000):
    groups = defaultdict(lambda: [0, 0, 0])
    for r in records:
        w = r["observed_ms"] // width_ms * width_ms
        g = groups[(w, r["db"])]
        g[0] += 1
        g[1] += r["size"]
        g[2] += r["observed_ms"] - r["es"]
    return {k: (c, b, size_label(b), d / c) for k, (c, b, d) in groups.items()}


def final_state(feed_dir: str, changes, upto_ms=None):
    state = {}
    for r in load(feed_dir, "replica_rows"):
        key, _ = key_string(r["key_json"])
        state[(r["db_name"], r["table_name"], key)] = json.loads(r["row_json"])
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["key"] is None or (upto_ms is not None and c["es"] > upto_ms):
            continue
        ident = (c["db"], c["table"], c["key"])
        if c["type"] == "delete":
            state.pop(ident, None)
        else:
            state[ident] = c["after"]
    return {k: {a: b for a, b in v.items() if b is not None} for k, v in state.items()}


def nearest_rank(values, p):
    vals = sorted(values)
    return vals[max(1, math.ceil(p / 100 * len(vals))) - 1]
