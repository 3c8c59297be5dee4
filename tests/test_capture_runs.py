"""Capture runs, feed health and sessions against plain-Python models and hand-written cases."""

import os
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from tidemark.plans import landing, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def captured(feed_dir):
    return bf.feed(feed_dir, captured=True)


def _runs(feed_dir):
    """(run_id, job, start, stop, started) of each run; a resumed run starts where the one before it stopped."""
    found, stopped = [], {}
    rows = [r | {"started_at": bf.ms(r["started_at"]), "stopped_at": r["stopped_at"] and bf.ms(r["stopped_at"])} for r in bf.load(feed_dir, "connector_runs")]
    for r in sorted(rows, key=lambda r: (r["started_at"], r["run_id"])):
        start = r["started_at"]
        if r["startup_mode"] == "checkpoint" and stopped.get(r["job_name"]) is not None:
            start = stopped[r["job_name"]]
        stopped[r["job_name"]] = r["stopped_at"]
        found.append((r["run_id"], r["job_name"], start, r["stopped_at"], r["started_at"]))
    return found


def _inside(es, start, stop):
    return es >= start and (stop is None or es < stop)


def test_changes_of_each_run(spark, feed_dir, captured):
    expected = {}
    for run, job, start, stop, _ in _runs(feed_dir):
        seqs = [r["seq"] for r in captured if _inside(r["es"], start, stop)]
        expected[run] = (job, len(seqs), min(seqs, default=None), max(seqs, default=None))
    found = reports.connector_run_capture(spark, feed_dir)
    assert {r.run_id: (r.job_name, r.changes, r.first_seq, r.last_seq) for r in found.collect()} == expected


def test_missed_changes(spark, feed_dir, captured):
    runs = defaultdict(list)
    for _, job, start, stop, started in _runs(feed_dir):
        runs[job].append((start, stop, started))
    expected = Counter(
        (job, r["seq"])
        for job, ranges in runs.items()
        for r in captured
        if r["es"] >= min(s[2] for s in ranges) and not any(_inside(r["es"], *s[:2]) for s in ranges)
    )
    found = reports.missed_changes_between_runs(spark, feed_dir)
    assert Counter((r.job_name, r.seq) for r in found.collect()) == expected
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_uncovered_ranges(spark):
    runs = [
        ("overlapping", 10, 50, 10), ("overlapping", 20, 30, 20), ("overlapping", 60, None, 60),
        ("stopped", 10, 20, 10), ("stopped", 20, 40, 25),
        ("empty run", 10, 10, 10),
        ("running", 5, None, 5), ("running", 7, 9, 7),
    ]
    runs = spark.createDataFrame(runs, "job_name string, start_ms long, stop_ms long, started_ms long")
    found = {tuple(r) for r in reports.uncovered_ranges(runs).collect()}
    assert found == {("overlapping", 50, 60), ("stopped", 40, None), ("empty run", 10, None)}


def test_time_ranges_of_no_changes(spark):
    none = spark.createDataFrame([], "seq long, es long")
    ranges = spark.createDataFrame([(1, 0, None)], "run_id long, start_ms long, stop_ms long")
    assert reports.in_time_ranges(none, ranges).count() == 0


def test_feed_health(spark, feed_dir):
    expected = defaultdict(Counter)
    seqs = defaultdict(set)
    for r in bf.load(feed_dir, "change_log"):
        topic = expected[r["topic"]]
        topic["row_count"] += 1
        if r["value_json"] is None:
            topic["tombstones"] += 1
        elif (r["topic"] or "").startswith(landing.HEARTBEAT_PREFIX):
            topic["heartbeats"] += 1
        elif bf.reject_reason(r["value_json"]):
            topic["rejected"] += 1
        else:
            topic["valid"] += 1
            seqs[r["topic"]].add(r["seq"])
    for r in landing.feed_health_by_topic(spark, feed_dir).collect():
        want = expected.pop(r.topic)
        counts = [r[c] for c in ("row_count", "tombstones", "heartbeats", "rejected", "valid")]
        assert counts == [want[c] for c in ("row_count", "tombstones", "heartbeats", "rejected", "valid")]
        assert (r.distinct_changes, r.repeated) == (len(seqs[r.topic]), r.valid - len(seqs[r.topic]))
    assert not expected
