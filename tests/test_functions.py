from pyspark.sql import functions as F
from tidemark.functions.json_text import drop_null_members, unescape_surrogate_pairs
from tidemark.functions.keys import key_string, pk_names

ROUTING = [
    # key, mixed hash, index among 3 partitions, index among 8 partitions
    (None, 0, 0, 0),
    ("id=1|", 100008347, 2, 3),
    ("id=2|", 100008314, 2, 2),
    ("id=1001|", -1339324687, 1, 7),
    ("order_id=7|line_no=2|", -619471742, 2, 6),
    ("name=温度|", 1867618684, 1, 4),
    ("name=😀|", 1894770632, 2, 0),
    ("id=null|", -1280858828, 2, 4),
    ("polygenelubricants", -2147450880, 0, 0),
]


def _java_hash(s: str) -> int:
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split():
        h = (h * 31 + int(unit, 16)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


SIZES = [
    (-5, "0B"),
    (0, "0B"),
    (1023, "1023B"),
    (1024, "1.0KB"),
    (1280, "1.2KB"),
    (1792, "1.8KB"),
    (1048575, "1024.0KB"),
    (1048576, "1.0MB"),
    (1073741824, "1.0GB"),
    (1099511627776, "1024.0GB"),
]


def test_key_string_and_names(spark):
    rows = [
        ('{"id":1}', "id=1|", ["id"]),
        ('{"order_id":7,"line_no":2}', "order_id=7|line_no=2|", ["order_id", "line_no"]),
        ('{"code":"a|b=c","rev":null}', "code=a|b=c|rev=null|", ["code", "rev"]),
        ('{"name":"温度"}', "name=温度|", ["name"]),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "k string, want string, names array<string>")
    for r in df.select("want", "names", key_string(F.col("k")).alias("got"), pk_names(F.col("k")).alias("got_names")).collect():
        assert r["got"] == r["want"]
        assert r["got_names"] == r["names"]


def test_drop_null_members_keeps_strings_that_look_null(spark):
    text = '{"a":15.0,"b":"x\\",\\"y\\":null","c":null,"d":"null","e":true,"f":null}'
    got = spark.createDataFrame([(text,)], "t string").select(drop_null_members(F.col("t"))).first()[0]
    assert got == '{"a":15.0,"b":"x\\",\\"y\\":null","d":"null","e":true}'


def test_unescape_surrogate_pairs(spark):
    rows = [
        ('{"n":"Vlg \\uD83D\\uDD25"}', '{"n":"Vlg 🔥"}'),
        ('{"n":"\\\\uD83D\\\\uDD25"}', '{"n":"\\\\uD83D\\\\uDD25"}'),
        ('{"n":"plain"}', '{"n":"plain"}'),
    ]
    df = spark.createDataFrame(rows, "t string, want string")
    for r in df.select("want", unescape_surrogate_pairs(F.col("t")).alias("got")).collect():
        assert r["got"] == r["want"]
