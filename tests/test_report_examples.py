"""Test each report against small hand-computed examples covering boundaries, ties and nulls."""

from pytest import approx, mark

from tests.rows import at, entry, record, stored, collect_tuples, upload
from tests.workbench import collect_examples, unit

# The test data starts on a Saturday.
DAY = at().date()
MONDAY = at(days=-5).date()
NEXT_MONDAY = at(days=2).date()
UNITS = [
    unit("L", "L", 1, 0, 1000),
    unit("hL", "L", 100, 0, 10),
    unit("kWh", "kWh", 1, 0, 400),
]


def series(device, column, values, **step):
    times = (
        at(**{name: n * size for name, size in step.items()})
        for n in range(len(values))
    )
    return [
        stored(device, time, 1) | {column: value} for time, value in zip(times, values)
    ]


def example_payload_field_profile(harness):
    uploads = [
        upload(1, {"a": "1", "A": {"b": 1}}, gateway_id=7),
        upload(3, {}),
        upload(4, "[]"),
    ]
    uploads += [
        upload(2, '{"\\u0061":"x"}', received_at=at(hours=1)),
        upload(5, {"a": None}),
    ]
    assert harness.rows("payload_field_profile", meter_uploads=uploads) == [
        ("A", "object", 1, 1, at(), at(), 0.25),
        ("a", "null", 1, 0, at(), at(), 0.25),
        ("a", "string", 2, 1, at(), at(hours=1), 0.5),
    ]


def example_normalizer_impact(harness):
    bodies = [
        {"location": "Dublin", "anomaly": True},
        {"location": None, "anomaly": "true"},
    ]
    bodies += [{"Location": "Cork", "unit": None}, {"device_id": ""}]
    rows = harness.rows(
        "normalizer_impact", meter_uploads=[upload(*args) for args in enumerate(bodies)]
    )
    counts = {field: rest for _, field, *rest in rows}
    assert len(rows) == 10 and counts["unit"] == [3, 2, 1, 0]
    assert counts["location"] == [3, 1, 1, 1] and counts["anomaly"] == [3, 1, 0, 1]


def example_typed_decode_loss(harness):
    values = [2**31 - 1, 2**31, "5", None]
    records = [
        record(n, "a", at(), battery=value) for n, value in enumerate(values)
    ] * 2
    rows = harness.rows("typed_decode_loss", stream_records=records)
    assert [row[1:] for row in rows if row[0] == "battery"] == [
        ("null", 1, 0, 0, None),
        ("number", 2, 1, 1, 1),
        ("string", 1, 1, 1, 2),
    ]


def example_anomaly_alert_matrix(harness):
    values = [1000, "NaN", "2000", None, 1000.5]
    records = [
        record(n, "a", at(), reading=value) for n, value in enumerate(values)
    ] * 2
    assert harness.rows("anomaly_alert_matrix", stream_records=records) == [
        (None, None, False, False, 1, 1),
        (None, None, False, True, 1, 1),
        (None, None, True, False, 2, 1),
        (None, None, True, True, 1, 1),
    ]


def example_gateway_error_rates(harness):
    bodies = [None, "1", {"device_id": 1}, {}]
    uploads = [upload(n, body, "relay", gateway_id=1) for n, body in enumerate(bodies)]
    uploads += [upload(5, {}, gateway_id=2), upload(6, {})]
    gateways = [{"gateway_id": gateway_id, "site": "Cork"} for gateway_id in (1, 2)]
    assert harness.rows(
        "gateway_error_rates", meter_uploads=uploads, gateways=gateways
    ) == [
        (None, DAY, None, 1, 0, 0, 0, 0, 0, 0),
        (1, DAY, "Cork", 4, 1, 1, 1, 1, 1, 0.8),
        (2, DAY, "Cork", 1, 0, 0, 0, 0, 0, 0.8),
    ]


def example_upload_retry_bursts(harness):
    attempts = [
        (3, 0, "edge"),
        (2, 0, "cloud"),
        (1, 60, "edge"),
        (4, 120.000001, "edge"),
    ]
    uploads = [
        upload(n, "é", route, received_at=at(seconds=s)) for n, s, route in attempts
    ]
    uploads += [upload(8, None), upload(9, None)]
    rows = harness.rows("upload_retry_bursts", meter_uploads=uploads)
    assert rows == [(2, at(), at(seconds=60), 3, 2, 4)]


def example_out_of_order_records(harness):
    times = [at(seconds=s).isoformat() for s in (10, 10, 3601, 9.5)]
    records = [record(n, "a", at(), timestamp=time) for n, time in enumerate(times)] * 2
    rows = harness.rows("out_of_order_records", stream_records=records)
    assert rows == [(3, "a", at(seconds=9.5), at(seconds=10), 0.5)]


def example_shard_throughput(harness):
    events = [("a", 0), ("B", 59), ("a", 59.9), ("B", 60), ("cc", 3599)]
    records = [
        record(n, key, at(seconds=s)) | {"data": b"xy"}
        for n, (key, s) in enumerate(events)
    ]
    assert harness.rows("shard_throughput", stream_records=records * 2) == [
        ("shard-0", at(), 1, 2, 1, 1, "cc", 1, 0.2),
        ("shard-1", at(), 4, 8, 2, 3, "B", 0.5, 0.8),
    ]


def example_registry_audit(harness):
    history = series("a", "device_type", ["y", "x", "unknown", "unknown"])
    history += series("b", "device_type", [None]) + series("d", "device_type", ["x"])
    types = enumerate(["ax", "ay", "by", "cy"])
    registry = [
        entry(n, device, device_type=device_type) for n, (device, device_type) in types
    ]
    assert harness.rows(
        "registry_audit", warehouse_readings=history, meter_registry=registry
    ) == [
        ("a", 4, "x", "y", "type_mismatch"),
        ("b", 1, None, "y", "ok"),
        ("c", 0, None, "y", "silent"),
        ("d", 1, "x", None, "unregistered"),
    ]


def example_status_history(harness):
    history = series("a", "status", ["ok", None, None, "OK"], days=1)
    assert harness.rows("status_history", warehouse_readings=history) == [
        ("a", at(), at(days=1), "ok", None, 1, False),
        ("a", at(days=1), at(days=3), None, "ok", 2, False),
        ("a", at(days=3), None, "OK", None, 1, True),
    ]


def example_threshold_sweep(harness):
    history = [stored("a", at(), reading, status="fault") for reading in (100, 250)]
    history += [stored(None, at(), 251)] * 2 + [stored("a", at(), 0, unit=None)]
    rows = harness.rows("threshold_sweep", warehouse_readings=history)
    assert len(rows) == 14 and rows[0] == (None, 100, 0, 0, 0, None)
    assert rows[7:9] == [("L", 100, 3, 1, 0.75, 0.5), ("L", 250, 2, 0, 0.5, 0)]


def example_anomaly_drivers(harness):
    base_row = stored("a", at(), 1, device_type=None, location=None)
    history = [
        base_row,
        base_row | {"anomaly": True, "status": "fault"},
        base_row | {"anomaly": None},
    ]
    assert harness.rows("anomaly_drivers", warehouse_readings=history) == [
        (None, None, None, "fault", 1, 1, 2),
        (None, "L", None, "fault", 1, 1, 2),
    ]


def example_usage_cube(harness):
    history = [
        stored("a", at(), 2, unit="hL"),
        stored("a", at(hours=1), 1000, location=None),
    ]
    history += [stored("b", at(), 1001), stored("c", at(), 1, unit="l")]
    rows = harness.rows("usage_cube", warehouse_readings=history, unit_limits=UNITS)
    assert [row[1:] for row in rows] == [
        ("day", None, DAY, 1200, 2, 1),
        ("location", None, None, 1000, 1, 1),
        ("location", "Dublin", None, 200, 1, 1),
        ("location_day", None, DAY, 1000, 1, 1),
        ("location_day", "Dublin", DAY, 200, 1, 1),
        ("total", None, None, 1200, 2, 1),
    ]


def example_top_consumers(harness):
    history = [stored(device, at(), 5) for device in "abcdefghijZ"] + [
        stored("a", at(days=2), 0)
    ]
    ranked = [
        (MONDAY, rank, device, 5, 1 / 11) for rank, device in enumerate("Zabcdefghi", 1)
    ]
    rows = harness.rows("top_consumers", warehouse_readings=history)
    assert [row[2:] for row in rows] == [*ranked, (NEXT_MONDAY, 1, "a", 0, None)]


def example_weekly_load_profile(harness):
    history = series("a", "reading", [0, 0, 2, 6], days=7) + [
        stored("b", at(hours=47), 1)
    ]
    tables = {
        "warehouse_readings": history,
        "meter_registry": [entry(1, "a", device_type="x")],
    }
    assert harness.rows("weekly_load_profile", **tables) == [
        (None, 7, 23, 1, 1, None, 1, 0),
        ("x", 6, 0, 4, 2, approx(8**0.5), 1, 0.5),
    ]


def example_coincident_peak(harness):
    history = series("a", "reading", [3, 1], hours=1) + series(
        "b", "reading", [1, 3], hours=1
    )
    history.append(stored("c", at(hours=5), 0, location=None))
    assert harness.rows("coincident_peak", warehouse_readings=history) == [
        (None, "L", DAY, at(hours=5), 0, 0, None, None),
        ("Dublin", "L", DAY, at(), 4, 6, approx(2 / 3), approx(1 / 12)),
    ]


def example_premises_usage(harness):
    history = series("a", "unit", ["L", "hL", "kWh", "pints"], hours=1)
    registry = [
        entry(n, "a", at(hours=1), premises=name)
        for n, name in enumerate(["old", "new"])
    ]
    tables = {
        "warehouse_readings": history,
        "meter_registry": registry,
        "unit_limits": UNITS,
    }
    expected = [(None, DAY, 1, None, 0, 1, 1), ("new", DAY, 100, 1, 1, 3, 1)]
    assert harness.rows("premises_usage", **tables) == expected


def example_weekly_peer_change(harness):
    history = series("a", "reading", [2, 4, 6], days=1) + series(
        "b", "reading", [0, 6], days=2
    )
    assert harness.rows("weekly_peer_change", warehouse_readings=history) == [
        ("a", MONDAY, None, 3, None, 1),
        ("a", NEXT_MONDAY, None, 6, 2, 1),
        ("b", MONDAY, None, 0, None, 0.5),
        ("b", NEXT_MONDAY, None, 6, None, 1),
    ]


def example_alert_episodes(harness):
    history = series("a", "reading", [1001, 2000, 2000, 1000, 1001], days=1)
    assert harness.rows("alert_episodes", warehouse_readings=history) == [
        ("a", at(), at(days=2), 3, 2000, at(days=1), at(days=3)),
        ("a", at(days=4), at(days=4), 1, 1001, at(days=4), None),
    ]


def example_night_flow_leaks(harness):
    hours = {"leak": (0, 1, 5.9), "too late": (0, 1, 6), "stops": (0, 1, 2)}
    samples = [
        (device, day, hour)
        for device in hours
        for hour in hours[device]
        for day in range(3)
    ]
    history = [
        stored(device, at(days=day, hours=hour), 2 + day)
        for device, day, hour in samples
    ]
    history.append(stored("stops", at(days=1, hours=3), 0))
    rows = harness.rows("night_flow_leaks", warehouse_readings=history)
    assert rows == [("leak", DAY, NEXT_MONDAY, 3, 2, 27)]


def example_battery_runout(harness):
    levels = {"a": [30, 50, 48, -1, 44], "b": [30, 49], "c": [7, 7, 7]}
    history = [
        row
        for device in levels
        for row in series(device, "battery", levels[device], days=1)
    ]
    assert harness.rows("battery_runout", warehouse_readings=history) == [
        ("a", 1, at(days=1), 44, approx(2), approx(22)),
        ("b", 0, at(), 49, None, None),
        ("c", 0, at(), 7, 0, None),
    ]


def example_stream_enriched_alerts(harness):
    records = [
        record(n, "a", at(hours=n), reading=r) for n, r in enumerate([1001, 1002, 1000])
    ]
    registry = [
        entry(1, "a", at(hours=1), premises="p", gateway_id=7, reading_mode="register")
    ]
    tables = {
        "meter_registry": registry,
        "gateways": [{"gateway_id": 7, "site": "Cork"}],
    }
    records.append(records[1])
    assert harness.rows("stream_enriched_alerts", stream_records=records, **tables) == [
        (0, "a", 1001, None, None, None, False),
        *[(1, "a", 1002, "p", 7, "Cork", True)] * 2,
    ]


def example_stream_baseline_scoring(harness):
    history = series("a", "reading", [10, 14] * 24, hours=1)
    history += series("b", "reading", [1] * 47, hours=1)
    events = [("a", 28), ("a", 29), ("a", 1001), ("b", 999)]
    records = [
        record(n, key, at(), reading=value) for n, (key, value) in enumerate(events)
    ]
    rows = harness.rows(
        "stream_baseline_scoring", warehouse_readings=history, stream_records=records
    )
    assert rows == [(1, "a", 29, 12, 2, 8.5)]


def example_ingest_dump_files(harness):
    files = [("lines", ' \r\n{"reading":5}\r\n{'), ("commas", "1,\n{}")]
    files += [("commas", "{},"), ("other", "{}")]
    dumps = [
        {"file_id": file_id, "saved_at": at(), "layout": layout, "content": content}
        for file_id, (layout, content) in enumerate(files)
    ]
    assert harness.rows("ingest_dump_files", reading_dumps=dumps) == [
        (0, 2, None, "unknown", 5, "L", False, at()),
        (0, 3, "malformed", *[None] * 5),
        (1, 1, "not_object", *[None] * 5),
        (1, 2, None, "unknown", None, "L", True, at()),
        (2, 0, "malformed", *[None] * 5),
    ]


def example_scan_records(harness):
    records = [record(1, "a", at()) | {"data": b"\xff"}] * 2
    archived_df = harness.run("scan_records", stream_records=records)
    assert collect_tuples(archived_df, "sequence_no", "data") == [(1, b"\xff")] * 2


def example_clock_audit(harness):
    event_times = [
        at(hours=1),
        at(hours=1, seconds=1),
        at(days=-7),
        at(days=-7, seconds=-1),
    ]
    history = series("a", "timestamp", [time.isoformat() for time in event_times])
    history += [stored("b", at(), 1, timestamp="soon"), stored("b", at(hours=1), 1)]
    rows = harness.rows(
        "clock_audit", warehouse_readings=[*history, stored("c", at(), 1)]
    )
    assert rows == [("a", 4, 0, 1, 1, at(), True), ("b", 2, 1, 0, 0, at(), False)]


def example_relay_latency(harness):
    uploads = [
        upload(s, {}, "relay", cloud_received_at=at(seconds=s)) for s in (-1, 5, 6)
    ]
    rows = harness.rows(
        "relay_latency", meter_uploads=[*uploads, upload(9, {}, "relay")]
    )
    assert rows == [(at(), 3, 1, 1, 5.5, 6)]


@mark.parametrize("example", collect_examples(globals()))
def test_example(run_example, example):
    run_example()
