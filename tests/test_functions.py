"""Column expressions: tokens, choices, transactions and codecs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logfold.functions import be8_to_long, instant_text, long_to_be8, parse_choice, parse_txn, tokens


@pytest.mark.parametrize(
    "line, expected",
    [
        ("", [""]),
        ("!!!", []),
        ("!a", ["", "a"]),
        ("a!", ["a"]),
        ("Don't a_b 42", ["don", "t", "a_b", "42"]),
        ("élan", ["", "lan"]),
        ("   ", []),
        ("\tTab\tand  SPACE ", ["", "tab", "and", "space"]),
        ("日本 go", ["", "go"]),
    ],
)
def test_tokens(spark, line, expected):
    (row,) = spark.createDataFrame([(line,)], "v string").select(tokens(F.lower("v")).alias("t")).collect()
    assert row.t == expected


def test_tokens_of_null_is_null(spark):
    (row,) = spark.createDataFrame([(None,)], "v string").select(tokens(F.col("v")).alias("t")).collect()
    assert row.t is None


@pytest.mark.parametrize(
    "value, valid, user, colour, reason",
    [
        ("Ann,Blue", True, "ann", "blue", None),
        ("no comma", False, "no comma", "", None),
        ("cy,red,extra", True, "cy", "red", None),
        ("dee, Red", True, "dee", " red", None),
        (",red", True, "", "red", None),
        ("eve,,x", True, "eve", "", None),
        ("fay,", False, "fay", "", "missing_field"),
        (",", False, "", "", "missing_field"),
        (",,", False, "", "", "missing_field"),
        (None, False, None, None, "null_value"),
    ],
)
def test_parse_choice(spark, value, valid, user, colour, reason):
    df = spark.createDataFrame([(value,)], "v string")
    p = parse_choice(F.col("v"))
    (row,) = df.select(*[c.alias(k) for k, c in p.items()]).collect()
    assert (row.valid, row.reason) == (valid, reason)
    if valid:
        assert (row.user, row.colour) == (user, colour)


@pytest.mark.parametrize(
    "value, amount, time_ms, reason",
    [
        ('{"amount":17,"time":"2021-03-08T09:15:30.250Z"}', 17, 1615194930250, None),
        ('{"name":"x","amount":-3,"time":"2021-03-08T00:00:00Z"}', -3, 1615161600000, None),
        ('{"amount":"31","time":"1969-12-31T23:59:58Z"}', 31, -2000, None),
        ('{"amount":" -4.99 ","time":"2021-03-08T00:00:00Z"}', -4, 1615161600000, None),
        ('{"amount":"2.5e2","time":"2021-03-08T00:00:00Z"}', 250, 1615161600000, None),
        ('{"amount":".5","time":"2021-03-08T00:00:00Z"}', 0, 1615161600000, None),
        ('{"amount":"9007199254740993.5","time":"2021-03-08T00:00:00Z"}', 9007199254740993, 1615161600000, None),
        ('{"amount":"12d","time":"2021-03-08T00:00:00Z"}', 0, 1615161600000, None),
        ('{"amount":"12f","time":"2021-03-08T00:00:00Z"}', 0, 1615161600000, None),
        ('{"amount":"0x1p3","time":"2021-03-08T00:00:00Z"}', 0, 1615161600000, None),
        ('{"amount":"","time":"2021-03-08T00:00:00Z"}', 0, 1615161600000, None),
        ('{"amount":8.999,"time":"2021-03-08T00:00:00.000999Z"}', 8, 1615161600000, None),
        ('{"amount":-8.999,"time":"1969-12-31T23:59:59.9999Z"}', -8, -1, None),
        ('{"amount":true,"time":"2021-03-08T00:00:00Z"}', 1, 1615161600000, None),
        ('{"amount":null,"time":"2021-03-08T00:00:00Z"}', 0, 1615161600000, None),
        (' { "time" : "2021-03-08T00:00:00Z" , "amount" : 6 } \n', 6, 1615161600000, None),
        ('{"time":"2021-03-08T00:00:00Z"}', None, None, "no_amount"),
        ('{"amount":1,"time":"2021-03-08"}', None, None, "bad_time"),
        ('{"amount":1,"time":"2021-03-08T00:00:00+00:00"}', None, None, "bad_time"),
        ('{"amount":1,"time":"2021-03-08T00:00:00Z\\n"}', None, None, "bad_time"),
        ('{"amount":1,"time":1615161600000}', None, None, "bad_time"),
        ('{"amount":1}', None, None, "bad_time"),
        ('{"amount":1,"amount":2,"time":"2021-03-08T00:00:00Z"}', None, None, "not_json"),
        ('{"amount":1,"time":"2021-03-08T00:00:00Z"} x', None, None, "not_json"),
        ('{"amount":1,"time":"2021-03-08T00:00:00Z"}{"a":1}', None, None, "not_json"),
        ('{"amount":1,"time":"2021-03-08T00:00:00Z"},{"a":1}', None, None, "not_json"),
        ('{"amount":1,"time":"2021-03-08T00:00:00Z"}]', None, None, "not_json"),
        ('{"amount":1,"time":"2021-03-08T00:00:00Z"}}', None, None, "not_json"),
        ('{"amount":1,"time":"2021-03-08T00:00:00Z"}],7]', None, None, "not_json"),
        ('{"amount"', None, None, "not_json"),
        ("[1]", None, None, "not_json"),
    ],
)
def test_parse_txn(spark, value, amount, time_ms, reason):
    df = spark.createDataFrame([(value.encode(),)], "v binary")
    p = parse_txn(F.col("v"))
    (row,) = df.select(p["amount"].alias("a"), p["time_ms"].alias("t"), p["reason"].alias("r")).collect()
    assert row.r == reason
    if reason is None:
        assert (row.a, row.t) == (amount, time_ms)


def test_a_name_is_given_as_it_is_written(spark):
    rows = [(f'{{"name":{name}}}'.encode(),) for name in ("1e3", "12.70", "5", "true", '"Kim"', "null")]
    df = spark.createDataFrame(rows, "v binary").coalesce(1)
    names = [r.n for r in df.select(parse_txn(F.col("v"))["name"].alias("n")).collect()]
    assert names == ["1e3", "12.70", "5", "true", "Kim", None]


def test_invalid_utf8_is_not_json(spark):
    # Made-up payload with a deliberately invalid UTF-8 byte.
    df = spark.createDataFrame([(b'{"amount":1,"time":"2021-03-08T00:00:00Z","name":"\xff"}',)], "v binary")
    (row,) = df.select(parse_txn(F.col("v"))["reason"].alias("r")).collect()
    assert row.r == "not_json"


def test_long_round_trip(spark):
    df = spark.createDataFrame([(258,), (0,), (-1,), (2**63 - 1,)], "n bigint")
    rows = df.select(long_to_be8(F.col("n")).alias("b")).select("b", be8_to_long(F.col("b")).alias("n")).collect()
    assert bytes(rows[0].b) == bytes([0, 0, 0, 0, 0, 0, 1, 2])
    assert [r.n for r in rows] == [258, 0, -1, 2**63 - 1]
    assert all(len(r.b) == 8 for r in rows)


def test_instant_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 8, 10, 0, 7, 41999),), (dt.datetime(2021, 3, 8, 0, 0, 0),)], "t timestamp"
    )
    assert [r.s for r in df.select(instant_text(F.col("t")).alias("s")).collect()] == [
        "2021-03-08T10:00:07.041Z",
        "2021-03-08T00:00:00Z",
    ]


def test_split_rejects_fails_on_request(spark):
    from pyspark.errors import PySparkException

    from logfold.operators.records import split_rejects

    df = spark.createDataFrame([("ok", None), ("bad", "null_value")], "v string, why string")
    good, bad = split_rejects(df, F.col("why"))
    assert [r.v for r in good.collect()] == ["ok"] and [r.reason for r in bad.collect()] == ["null_value"]
    good, _ = split_rejects(df, F.col("why"), on_bad="fail")
    with pytest.raises(PySparkException):
        good.collect()
