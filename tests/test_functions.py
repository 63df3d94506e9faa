"""Column functions: HMAC, JVM texts, Markdown escaping and chat id parsing."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from fluxguard.functions.hmac import hmac_sha256_hex_with_key
from fluxguard.functions.text import double_text, instant_text, markdown_escape, payload_timestamp_text

# Keys and messages are made up for the test (plus the RFC 4231 sample).
KEYS = [b"Jefe", b"", b"k" * 64, b"k" * 65, "schlüssel-é".encode(), bytes(range(256)), b"x" * 200]
MESSAGES = ["what do ya want for nothing?", "", "über \U0001F6A8 payload", "a" * 1000]


def test_rfc4231_case_2(spark):
    row = spark.createDataFrame([(bytearray(b"Jefe"), "what do ya want for nothing?")], "k binary, m string").select(
        hmac_sha256_hex_with_key(F.col("k"), F.encode("m", "UTF-8")).alias("h")).first()
    assert row.h == "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"


def test_hmac_matches_python_for_all_key_lengths(spark):
    rows = [(bytearray(k), m) for k in KEYS for m in MESSAGES]
    got = spark.createDataFrame(rows, "k binary, m string").select(
        "k", "m", hmac_sha256_hex_with_key(F.col("k"), F.encode("m", "UTF-8")).alias("h")).collect()
    for r in got:
        assert r.h == hmac.new(bytes(r.k), r.m.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("value,text", [
    (100.0, "100.0"), (230.5, "230.5"), (1e7, "1.0E7"), (-1e-4, "-1.0E-4"), (0.001, "0.001"),
    (9999999.999, "9999999.999"), (float("nan"), "NaN"), (float("-inf"), "-Infinity"), (-0.0, "-0.0"),
    (123456789.0, "1.23456789E8"),
])
def test_double_text_is_jvm_text(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(double_text(F.col("v")).alias("t")).first().t == text


@pytest.mark.parametrize("ts,payload,instant", [
    (dt.datetime(2024, 1, 1), "2024-01-01 00:00:00.0", "2024-01-01T00:00:00Z"),
    (dt.datetime(2024, 1, 1, 0, 0, 10, 120000), "2024-01-01 00:00:10.12", "2024-01-01T00:00:10.120Z"),
    (dt.datetime(2024, 1, 1, 0, 0, 0, 123456), "2024-01-01 00:00:00.123456", "2024-01-01T00:00:00.123456Z"),
    (dt.datetime(2024, 1, 1, 23, 59, 59, 100), "2024-01-01 23:59:59.0001", "2024-01-01T23:59:59.000100Z"),
])
def test_timestamp_texts(spark, ts, payload, instant):
    row = spark.createDataFrame([(ts,)], "t timestamp").select(
        payload_timestamp_text(F.col("t")).alias("p"), instant_text(F.col("t")).alias("i")).first()
    assert (row.p, row.i) == (payload, instant)


def test_markdown_escape_leaves_backslash(spark):
    text = "a_b*c[d]e(f)g~h`i>j<k#l+m-n=o|p{q}r.s!t\\u"
    got = spark.createDataFrame([(text,)], "s string").select(markdown_escape(F.col("s")).alias("e")).first().e
    assert got == "a\\_b\\*c\\[d\\]e\\(f\\)g\\~h\\`i\\>j\\<k\\#l\\+m\\-n\\=o\\|p\\{q\\}r\\.s\\!t\\u"
