"""Statistic keys and payload decoding on hand-made rows, including odd ones."""

import pytest

from windtally.functions import decoded_payload, sale_key
from windtally.functions.payload import SALE_FIELDS, plain_payload

# (year, make, expected key); white space, case, nulls and separator collisions.
KEY_CASES = [
    ("2020", "Acme", "2020_acme"),
    (" 2020\t", "\nACME ", "2020_acme"),
    ("2020", "Big Rig", "2020_big rig"),
    ("2020", "\xa0Acme", "2020_\xa0acme"),
    ("2020", "ŠKODA", "2020_škoda"),
    (None, "Acme", "null_acme"),
    ("NULL", "acme", "null_acme"),
    ("", "", "_"),
    ("2020_a", "b", "2020_a_b"),
    ("2020", "a_b", "2020_a_b"),
    ("\x00\x1f2020\r", "x\x0b", "2020_x"),
]


def test_sale_key(spark):
    df = spark.createDataFrame([(y, m) for y, m, _ in KEY_CASES], "year string, make string")
    got = [r[0] for r in df.select(sale_key("year", "make")).collect()]
    assert got == [k for _, _, k in KEY_CASES]


# (payload, expected (id, make, year) or the bad reason). Made-up payloads for the test.
PAYLOAD_CASES = [
    ('{"id":"1","make":"A"}', ("1", "A", "")),
    ('{"id":"1","year":null,"make":"A"}', ("1", "A", None)),
    ('{"id":1,"year":2020,"make":"A","x":1}', ("1", "A", "2020")),
    ('{}', ("", "", "")),
    ('﻿{"id":"7","make":" a ","year":"2021"}', ("7", " a ", "2021")),
    (' {"id":true,"make":"b","year":"x"} ', ("true", "b", "x")),
    ('{"id":"q","make":"say \\"hi\\"\\n","year":"y"}', ("q", 'say "hi"\n', "y")),
    ('{"make":{"a":1}}', "bad_field"),
    ('{"id":"1","make":["a"]}', "bad_field"),
    ('{"id":', "not_json"),
    ('[{"id":"1"}]', "not_object"),
    ('null', "not_object"),
    ('"text"', "not_object"),
    ("{'id':'4','make':'S','year':'2020'}", "not_json"),
    ('{"id":"12","make":"L","year":"2023",}', "not_json"),
    ('{"id":"1"} trailing', "not_json"),
    ('{"id":"1"}}', "not_json"),
    ('{"id":"1"} x}', "not_json"),
    ('{"id":"1"},{"id":"2"}', "not_json"),
    ('{"id":"1"}],[{"id":"2"}', "not_json"),
    ('{"id":1e3,"make":"A","year":2020.50}', ("1e3", "A", "2020.50")),
    ('{"id":"1","id":"2"}', ("2", "", "")),
    ('{"id":"1","id":null,"x":{"a":1,"a":2}}', (None, "", "")),
    ('{"id":"1","id":[2]}', "bad_field"),
    ('{"id":"1","id":"2"} x', "not_json"),
    ('{"id":"1","id":"2"}}', "not_json"),
    ('{"id":"1","id":"2",}', "not_json"),
    ("{'id':'1','id':'2'}", "not_json"),
    ('{"year":2020.5,"x":{"year":2020.50}}', ("", "", "2020.5")),
    ('{"x":[{"year":1.0},{"y":{"year":2.0}}],"year":3.10,"s":"\\"year\\":4.0}"}', ("", "", "3.10")),
    ('{"id":-0,"make":0,"year":1.50e2}', ("-0", "0", "1.50e2")),
    ('\u2028', "not_json"),
    ('\x85', "not_json"),
    ('ping', "not_json"),
    ('', "empty"),
    (' \t\n', "empty"),
    (None, "null"),
]


@pytest.mark.parametrize("payload,expected", PAYLOAD_CASES)
def test_decode_payload(spark, payload, expected):
    df = spark.createDataFrame([(payload,)], "v string")
    row = df.select(decoded_payload("v").alias("d")).select("d.*").first()
    if isinstance(expected, tuple):
        assert row["reason"] is None
        assert (row["id"], row["make"], row["year"]) == expected
    else:
        assert row["reason"] == expected


# Payloads that are taken apart without a parser, and near ones that must not be. Made up.
PLAIN_CASES = [
    ('{"id":"1","make":"","year":2020}', True), ('{"x":-0.50,"year":1.10,"id":true}', True),
    ('﻿ { "make" : "a:b,c}" , "id" : "id" } ', True), ('{"id":"1","id":"2"}', True),
    ('{"id":null}', False), ('{"id":"a\\n"}', False), ('{"id":01}', False), ('{"id":"1",}', False),
    ('{"id":"a\tb"}', False), ('{"id":{"id":"1"}}', False), ('{"id":"1"} x', False), (None, False),
]


@pytest.mark.parametrize("payload,plain", PLAIN_CASES)
def test_plain_payload_gives_the_parsers_fields(spark, payload, plain):
    df = spark.createDataFrame([(payload,)], "v string")
    row = df.select(plain_payload("v").alias("p"), decoded_payload("v").alias("d")).first()
    assert row["p"]["plain"] is plain
    assert row["p"]["rest"] == (None if plain else payload)
    if plain:
        assert row["d"]["reason"] is None
        assert [row["p"][f"plain_{name}"] for name in SALE_FIELDS] == \
            [row["d"][name] for name in SALE_FIELDS]
