"""Numbers, nested values and malformed text in landed messages keep their meaning to the letter."""

import datetime as dt
import json

from tidemark.operators.changes import rejected_messages, valid_changes
from tidemark.sources.tables import CHANGE_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2)
SOURCE = '"source":{"db":"shop","table":"t","ts_ms":1},"op":"c","ts_ms":2'


def _log(spark, pairs):
    return spark.createDataFrame([(i, "dbsrv1.shop.t", k, v, T0) for i, (k, v) in enumerate(pairs)], CHANGE_LOG_SCHEMA)


def test_images_and_keys_keep_numbers_and_nested_values(spark):
    images = [
        '{"id":1.10,"big":12345678901234567890.123,"e":1e5,"zero":-0,"n":-12,"text":"a:1.10,b"}',
        '{"id":1,"loc":{"wkb":"A}Q==","srid":null,"at":[1.50,{"x":null}]},"n":2}',
        '{"id":1,"note":"\\"1.20\\\\","x":0.50}',
    ]
    keys = ['{"id":1.10}', '{"id":123456789012345678901}', '{"id":"1.0","b":1E+2}']
    rows = [(k, '{"before":null,"after":%s,%s}' % (image, SOURCE)) for k, image in zip(keys, images, strict=True)]
    rows.append((None, '{"before":null,"after":{"a":null,"b":{"c":null},"d":null,"e":2.0},%s}' % SOURCE))
    found = {r.seq: r for r in valid_changes(_log(spark, rows)).collect()}
    for i, image in enumerate(images):
        assert found[i].after_json == image
        assert f'"data":[{image}]' in found[i].record_json and json.loads(found[i].record_json)
    assert found[3].after_json == '{"b":{"c":null},"e":2.0}'
    assert [found[i].key for i in range(3)] == ["id=1.10|", "id=123456789012345678901|", "id=1.0|b=1E+2|"]


def test_only_one_json_object_is_a_message(spark):
    good = '{"before":null,"after":{"id":1},%s}' % SOURCE
    bad = [good.replace('"', "'"), good + good, good + " {}", good.replace("1}", "NaN}", 1), good + "," + good, "[1]", good[:-1]]
    odd = [good.replace('"db":"shop"', '"db":1.5'), good.replace('"ts_ms":2', '"ts_ms":2.5')]
    found = {r.seq: r.reason for r in rejected_messages(_log(spark, [(None, x) for x in [*bad, *odd, good]])).collect()}
    assert found == {i: "bad_json" for i in range(len(bad))} | {len(bad): "bad_source", len(bad) + 1: "bad_source"}


def test_null_columns_beside_deeply_nested_values(spark):
    deep = '{"a":' * 20 + '{"x":1.10,"y":null,"t":"a:1.10 é"}' + "}" * 20
    image = '{"id":1.50,"gone":null,"deep":%s,"text":"say \\"hi\\" :null"}' % deep
    log = _log(spark, [(None, '{"before":null,"after":%s,%s}' % (image, SOURCE))])
    found, expected = (json.loads(text, parse_float=str) for text in (valid_changes(log).first().after_json, image.replace('"gone":null,', "")))
    assert found == expected
