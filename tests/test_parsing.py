"""The line parser against a plain-Python statement of the same rules, and the encode round trip."""

from __future__ import annotations

import codecs
import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartflow.functions.lines import decode_utf8, parse_price
from cartflow.operators import events
from cartflow.plans.batch import topic_events
from cartflow.schema import TOPIC_RECORD

_WHOLE = re.compile(r"\s*[+-]?[0-9]+\s*")
_DECIMAL = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")

# Python's own "replace" gives one mark for all bytes of a torn character.
codecs.register_error("mark_each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


def expected_fields(value: bytes | None):
    """The rules written out in Python: None for a rejected record, else the 11 typed fields."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="mark_each_byte")
    stripped = text.rstrip(",")
    parts = stripped.split(",") if stripped else []
    if len(parts) != 11:
        return None
    age = None
    if _WHOLE.fullmatch(parts[2]) and -(2**31) <= int(parts[2]) < 2**31:
        age = int(parts[2])
    price = None
    if _DECIMAL.fullmatch(parts[5]):
        q = Decimal(parts[5].strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        price = q if abs(q) < Decimal(10) ** 16 else None
    return (parts[0], parts[1], age, parts[3], parts[4], price, parts[6], parts[7], parts[8], parts[9], parts[10])


# Made-up field pieces, odd ones included, and raw bytes that are not valid UTF-8.
PIECES = st.sampled_from(
    ["", " ", "a", "Zoë", "buy", "BUY", "12", " 31", "-1", "25.5", "1e3", "12.345", "NaN", "abc", "+7",
     "99999999999", "2026-09-04", "2026/09/04", "\r", ",", ",,", "﻿", "é"]
)
RAW = st.sampled_from([b"\xe9", b"\xff", b"\xc3", b"\xe6\x9c"])


@st.composite
def raw_values(draw):
    pieces = draw(st.lists(st.one_of(PIECES.map(str.encode), RAW), min_size=0, max_size=6))
    fields = draw(st.lists(PIECES, min_size=9, max_size=13))
    line = ",".join(fields).encode() + b"".join(pieces)
    return draw(st.one_of(st.just(line), st.just(b"".join(pieces) + line)))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_values(), min_size=1, max_size=40))
def test_parser_follows_the_line_rules(spark, values):
    base = dt.datetime(2026, 9, 1)
    rows = [(0, i, base, None, bytearray(v)) for i, v in enumerate(values)]
    rows.append((0, len(values), base, None, None))
    recs = spark.createDataFrame(rows, TOPIC_RECORD)
    got = {
        r.kafka_offset: tuple(r[c] for c in events.EVENT_VALUE_COLUMNS)
        for r in events.parse_topic_records(recs).collect()
    }
    expected = {}
    for i, v in enumerate(values + [None]):
        fields = expected_fields(v)
        if fields is not None:
            expected[i] = fields
    assert got == expected
    rejected = {r.kafka_offset for r in events.rejected_topic_records(recs).collect()}
    assert rejected == set(range(len(values) + 1)) - set(expected)


def test_encoded_events_parse_back_to_the_same_fields(spark, sf001):
    parsed = topic_events(spark, sf001)
    encoded = events.encode_event_lines(parsed)
    again = events.parse_topic_records(
        encoded.select(
            "kafka_partition", "kafka_offset", F.lit(None).cast("timestamp").alias("kafka_ts"),
            F.lit(None).cast("binary").alias("record_key"), "value",
        )
    )
    cols = ["kafka_partition", "kafka_offset", *events.EVENT_VALUE_COLUMNS]
    before = parsed.select(*cols)
    after = again.select(*cols)
    assert before.count() == after.count()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_prices_with_huge_exponents(spark):
    texts = ["1e-99999999", "1e-2147483647", "-1e-400", "0.005", "0.0049", "1e3", "0", "1e99999999", "0e5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_price(F.col("t")).alias("p")).collect()
    assert [None if r.p is None else str(r.p) for r in rows] == ["0.00", "0.00", "0.00", "0.01", "0.00", "1000.00", "0.00", None, "0.00"]


def test_each_stray_byte_becomes_a_mark(spark):
    """Made-up broken text: characters cut short, lone bytes, overlong forms and surrogates among valid ones."""
    def plain(raw):
        out, k = "", 0
        while k < len(raw):
            for n in (1, 2, 3, 4):
                try:
                    out, k = out + raw[k : k + n].decode(), k + n
                    break
                except UnicodeDecodeError:
                    pass
            else:
                out, k = out + "\ufffd", k + 1
        return out

    draw = random.Random(6)
    pieces = ["a", "é", "你", "🙂", ","]
    pieces = [*[p.encode() for p in pieces], *[bytes([b]) for b in (0x80, 0xBF, 0xC0, 0xC3, 0xE0, 0xE4, 0xED, 0xF0, 0xF4, 0xFF, 0xA0, 0x90)]]
    values = [b"\xe4\xbd", "你".encode()[:2] + b",x", b"", b"\xed\xa0\x80", "déjà ".encode() * 9000 + b"\xff", None]
    values += [b"".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(1500)]
    rows = spark.createDataFrame([(v,) for v in values], "value binary")
    for r in rows.select("value", decode_utf8(F.col("value")).alias("text")).collect():
        assert r.text == (None if r.value is None else plain(bytes(r.value))), r.value
    assert plain(b"\xe4\xbd") == "\ufffd\ufffd"
