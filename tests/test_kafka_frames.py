import datetime as dt

from tidemark.operators.changes import change_records, valid_changes
from tidemark.sources.tables import CHANGE_LOG_SCHEMA
from tidemark.streaming.kafka import keyed_kafka_frame, routed_kafka_frame

T0 = dt.datetime(2026, 3, 2)


def _records(spark):
    def msg(i, key):
        return '{"after":{"id":%d},"source":{"db":"d","table":"t","ts_ms":%d},"op":"c","ts_ms":1}' % (i, i)

    rows = [(i, "t", '{"id":%d}' % (i % 5) if i % 7 else None, msg(i, i % 5), T0 + dt.timedelta(seconds=i)) for i in range(1, 60)]
    return change_records(valid_changes(spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)))


def test_routed_frame_layout_and_order(spark):
    frame = routed_kafka_frame(_records(spark), "cdc.changes", list(range(4)))
    assert frame.columns == ["topic", "partition", "value"]
    assert dict(frame.dtypes) == {"topic": "string", "partition": "int", "value": "binary"}
    # Each topic partition is written by exactly one task, and its messages ascend by seq (es equals seq here).
    import json
    from collections import defaultdict

    owner = defaultdict(set)
    for task, part in enumerate(frame.rdd.glom().collect()):
        per = defaultdict(list)
        for r in part:
            per[r["partition"]].append(json.loads(bytes(r["value"]))["es"])
            owner[r["partition"]].add(task)
        for es in per.values():
            assert es == sorted(es)
    assert all(len(tasks) == 1 for tasks in owner.values())


def test_keyed_frame_layout(spark):
    frame = keyed_kafka_frame(_records(spark), "cdc.changes.keyed")
    assert frame.columns == ["topic", "key", "value"]
    keys = {bytes(r["key"]).decode() for r in frame.collect()}
    assert "" in keys and "id=1|" in keys
