"""Erasing deleted customers from the archive, against a plain-Python model."""

import json
import os

import pytest

import bruteforce as bf
from tidemark.plans import erasure


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def _ids(record):
    return {image["id"] for name in ("old", "data") for image in record.get(name, []) if "id" in image}


def _expected(feed_dir):
    changes = bf.feed(feed_dir, captured=True)
    live = {row.get("id") for (db, table, _), row in bf.final_state(feed_dir, changes).items() if (db, table) == ("crm", "customers")}
    records = {c["seq"]: (c, json.loads(c["record_json"])) for c in changes}
    ours = {seq: _ids(record) for seq, (c, record) in records.items() if (c["db"], c["table"]) == ("crm", "customers")}
    erased = {i for seq, ids in ours.items() if records[seq][0]["type"] == "delete" for i in ids} - live
    out = {}
    for seq, (_, record) in records.items():
        gone = bool(ours.get(seq, set()) & erased)
        if gone:
            record = {k: [{"id": v[0]["id"]}] if k in ("old", "data") else v for k, v in record.items()}
        out[seq] = (gone, record)
    return out


def _rows(df):
    rows = df.collect()
    found = {r.seq: (r.erased, json.loads(r.record_json)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_the_job_returns_the_whole_archive(spark, feed_dir):
    assert _rows(erasure.erase_deleted_customers(spark, feed_dir)) == _expected(feed_dir)


def test_a_large_day_is_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "TASK_ROWS", 5)
    nothing = ["null string type", "null string key", "null array<string> pk_names", "null bigint ts", "null timestamp observed_at"]
    columns = ["id seq", "'crm' db_name", "'tags' table_name", "0L es", "'{}' record_json", *[f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[2]}" for c in nothing]]
    erasure.write_archive(spark.range(60).selectExpr(*columns), f"{tmp_path}/archive")
    files = list((tmp_path / "archive").rglob("*.parquet"))
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions")) and erasure.read_archive(spark, f"{tmp_path}/archive").count() == 60
