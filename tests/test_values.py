"""Tests for readings, defaults and timestamps against known values and Python's behaviour."""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline import Rules
from meterline.functions import clocks, times
from meterline.functions.readings import is_alert, spelled_number
from meterline.operators.records import decode
from meterline.operators.uploads import classify_uploads, validate
from tests.rows import START, make_df, upload

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Each example is a whole batch of values, because one Spark job per value would be slow.
batch_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)
utc_timestamps = st.datetimes(
    datetime(1970, 1, 2), datetime(9999, 12, 30), timezones=st.just(UTC)
)


def evaluate(spark, column_fn, values, arrow_type=pa.string()):
    table = pa.table(
        {"number": range(len(values)), "value": pa.array(values, arrow_type)}
    )
    df = spark.createDataFrame(table).select(
        "number", column_fn(F.col("value")).alias("result")
    )
    return df.toArrow().sort_by("number")["result"].to_pylist()


def publish_and_decode(spark, payloads, rules=Rules()):
    uploads = make_df(
        spark, "meter_uploads", [upload(*args) for args in enumerate(payloads)]
    )
    decoded_df = decode(classify_uploads(validate(uploads), rules))
    flagged_df = decoded_df.withColumn(
        "alert", is_alert(F.col("reading"), rules.alert_threshold)
    )
    return sorted(flagged_df.collect(), key=lambda row: row.record_id)


def test_anomalies_and_alerts_use_different_rules(spark):
    # Each case is (raw reading, anomaly flag, parsed reading, alert flag).
    cases = [
        (0, False, 0.0, False),
        (1000, False, 1000.0, False),
        (1000.01, True, 1000.01, True),
        (-0.01, True, -0.01, False),
        (None, True, None, False),
        ("", True, None, False),
        ("n/a", True, None, False),
        ([5], True, None, False),
        ({"v": 5}, True, None, False),
        (True, False, None, False),
        (False, False, None, False),
        (" 12.5 ", False, None, False),
        ("2000", True, None, False),
        ("1e3", False, None, False),
        ("1_000", False, None, False),
        ("12d", True, None, False),
        ("0x1p3", True, None, False),
        ("+nan", False, None, False),
        ("NaN", False, math.nan, True),
        ("Infinity", True, math.inf, True),
        ("-INF", True, -math.inf, False),
    ]
    rows = publish_and_decode(
        spark, [{"reading": raw_reading} for raw_reading, *_ in cases]
    )
    actual = [
        (json.loads(r.data)["reading"], r.anomaly, r.reading, r.alert) for r in rows
    ]
    assert repr(actual) == repr(cases)


def test_missing_keys_get_defaults_and_explicit_nulls_are_preserved(spark):
    preserved_keys = (
        "device_type",
        "reading",
        "unit",
        "battery",
        "status",
        "timestamp",
    )
    ignored_fields = {
        "location": "Apt-1",
        "anomaly": False,
        "ingest_time": 1,
        "extra": 1,
    }
    empty_row, null_row = publish_and_decode(
        spark, [{}, dict.fromkeys(preserved_keys) | ignored_fields]
    )
    defaults = {
        "device_type": "unknown",
        "device_id": "unknown",
        "reading": None,
        "unit": "L",
        "battery": -1,
        "status": "unknown",
        "timestamp": START.timestamp(),
        "anomaly": True,
        "location": "Dublin",
        "ingest_time": START.timestamp(),
    }
    assert repr(json.loads(empty_row.data)) == repr(defaults)
    assert (
        empty_row.timestamp is None
    ), "a clock reading on the whole second is still no integer"
    assert json.loads(null_row.data) == defaults | dict.fromkeys(preserved_keys)


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = {
        "battery": "92",
        "status": 7,
        "timestamp": 1752777370000,
        "reading": 1500,
        "unit": [1],
    }
    (row,) = publish_and_decode(spark, [payload])
    actual = (row.battery, row.status, row.timestamp, row.reading, row.unit)
    assert actual == (None, "7", 1752777370000, 1500.0, "[1]")


def test_rejects_only_structurally_invalid_uploads(spark):
    cases = {
        "{}": None,
        '{"device_id":" "}': None,
        None: "malformed",
        '{"device_id":': "malformed",
        "{'device_id':'a'}": "malformed",
        "[1,2]": "not_object",
        "[{}]": "not_object",
        "null": "not_object",
        '{"device_id":null}': "bad_key",
        '{"device_id":""}': "bad_key",
        '{"device_id":7}': "bad_key",
    }
    assert [row.reason for row in publish_and_decode(spark, list(cases))] == list(
        cases.values()
    )


def test_site_limits_and_threshold_are_configurable(spark):
    rules = Rules(site="Cork", low_limit=-5, high_limit=10, alert_threshold=20)
    rows = publish_and_decode(
        spark, [{"reading": value} for value in (-6, -5, 11, 21)], rules
    )
    assert [row.anomaly for row in rows] == [True, False, True, True]
    assert [row.alert for row in rows] == [False, False, False, True]
    assert {row.location for row in rows} == {"Cork"}
    with pytest.raises(ValueError):
        Rules(low_limit=2, high_limit=1)


@batch_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"0123456789__..eE+- \t\nxd", "inf", "INITY", "nan"]),
            max_size=7,
        ),
        min_size=200,
    )
)
def test_numeric_string_parsing_matches_python_float(spark, token_lists):
    def try_parse_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    texts = ["".join(tokens) for tokens in token_lists]
    assert repr(evaluate(spark, spelled_number, texts)) == repr(
        [try_parse_float(t) for t in texts]
    )


@batch_settings
@given(st.lists(st.tuples(utc_timestamps, st.integers(-1439, 1439)), min_size=30))
def test_all_timestamp_formats_round_trip(spark, examples):
    cases = {}
    for instant, offset_minutes in examples:
        micros = Decimal(times.micros(instant - EPOCH))
        cases[
            instant.astimezone(timezone(timedelta(minutes=offset_minutes))).isoformat()
        ] = instant
        cases[f"{instant:%Y-%m-%d %H:%M:%S.%f}999"] = instant
        if micros >= 10**14:
            cases[f"{micros / 1000:.3f}9"] = instant
        if micros < 10**17:
            cases[f"{micros / 10**6:.6f}9"] = instant
    assert evaluate(spark, clocks.event_time, list(cases)) == list(cases.values())


def test_timestamp_format_detection_edge_cases(spark):
    cases = {
        None: "missing",
        "0": "seconds",
        "99999999999.9": "seconds",
        "100000000000": "millis",
        "253402300799999.9999": "millis",
        "253402300800000": "invalid",
        "9" * 40: "invalid",
        "1741392000\n": "invalid",
        "2024-02-29T00:00:00": "iso",
        "2025-02-29T00:00:00": "invalid",
        "1969-12-31T23:30:00-01:00": "iso",
        "1970-01-01T00:30:00+01:00": "invalid",
        "2025-03-08T00:00": "invalid",
    }
    actual = evaluate(
        spark,
        lambda text: clocks.detect_timestamp_format(text, clocks.event_time(text)),
        list(cases),
    )
    assert actual == list(cases.values())


@batch_settings
@given(st.lists(st.floats(0, 2.5e11), min_size=50))
def test_ingest_times_round_to_nearest_microsecond(spark, seconds):
    invalid = [None, math.nan, math.inf, -math.inf, -0.5, 2.6e11]
    expected = [EPOCH + timedelta(seconds=value) for value in seconds] + [None] * len(
        invalid
    )
    assert (
        evaluate(spark, clocks.ingest_instant, seconds + invalid, pa.float64())
        == expected
    )


def test_utc_day_and_shift_timestamp_ignore_session_timezone(spark):
    # Daylight saving time starts in the session time zone within a day of the first timestamp.
    timestamps = [
        datetime(2025, 3, 9, 1, tzinfo=UTC),
        EPOCH - timedelta(microseconds=1),
    ]
    arrow_type = pa.timestamp("us", "UTC")
    assert evaluate(spark, times.utc_day, timestamps, arrow_type) == [
        ts.date() for ts in timestamps
    ]
    shifted = evaluate(
        spark, lambda ts: times.shift_timestamp(ts, times.DAY), timestamps, arrow_type
    )
    assert shifted == [ts + times.DAY for ts in timestamps]
