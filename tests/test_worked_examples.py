"""Small test cases with hand-computed expected results. The cases run concurrently."""

import json
from collections import Counter

import pytest

from meterline.models import fault_risk
from meterline.operators.records import deduplicate_records
from meterline.sources.store import Store
from meterline.sources.tables import Source, read_table
from meterline.streaming.alerts import AlertProcessor
from tests.rows import (
    at,
    append_to_tables,
    entry,
    record,
    stored,
    collect_tuples,
    upload,
)
from tests.workbench import JOBS, dump, collect_examples, unit, make_inspection


def example_attributes_all_readings_in_three_day_id_gap(harness):
    gap_hours = [*range(40), *range(60, 132), *range(150, 200)]
    history = [
        stored("unknown" if h in gap_hours else "a", at(hours=h), 1) for h in range(200)
    ]
    registry = [entry(1, "a", period_s=3600)]
    result = harness.run(
        "unknown_id_attribution", warehouse_readings=history, meter_registry=registry
    )
    assert collect_tuples(result, "device_id") == [("a",)] * len(gap_hours)


def example_features_include_history_a_month_before_inspection(harness):
    history = [stored("a", at(days=-30), 99), stored("a", at(days=-1), 9)]
    append_to_tables(
        harness.tables,
        warehouse_readings=history,
        meter_inspections=[make_inspection(1, "a")],
    )
    table_names = ("meter_inspections", "warehouse_readings")
    tables = (read_table(harness.spark, harness.tables, name) for name in table_names)
    assert fault_risk.build_inspection_features(
        *tables
    ).first().level_drop == pytest.approx(2.302585)


def example_old_usage_retains_nonzero_smoothing_weight(harness):
    history = [stored("a", at(), 1000), stored("a", at(hours=12 * 1005), 0)]
    smoothed = collect_tuples(
        harness.run("smoothed_usage", warehouse_readings=history), "smoothed"
    )
    assert smoothed[0][0] == pytest.approx(1000 * 0.5**1005, rel=1e-9, abs=0)


def example_watt_hours_and_registers_are_billed_as_kwh(harness):
    history = [
        stored("w", at(hours=17), 3420, unit="Wh"),
        stored("w", at(), 400_001, unit="Wh"),
    ]
    history += [
        stored("r", at(hours=8 + h), n, unit="kWh")
        for h, n in enumerate([900, 950, 1020])
    ]
    result = harness.run(
        "time_of_use_usage",
        warehouse_readings=history,
        meter_registry=[entry(1, "r", reading_mode="register")],
        unit_limits=[
            unit("Wh", "kWh", 0.001, 0, 400_000),
            unit("kWh", "kWh", 1, 0, 400),
        ],
    )
    expected = [("r", "day", 120), ("w", "peak", pytest.approx(3.42))]
    assert collect_tuples(result, "device_id", "band", "kwh") == expected


def example_offline_and_never_reporting_meters_have_zero_completeness(harness):
    history = [
        stored("dead", at(), 1),
        *(stored("live", at(days=day), 1) for day in range(3)),
    ]
    registry = [
        entry(n, device_id, period_s=43200)
        for n, device_id in enumerate(["dead", "live", "mute"])
    ]
    registry += [
        entry(8, "new", at(days=2), period_s=60),
        entry(9, "due", at(days=3), period_s=60),
    ]
    result = harness.run(
        "reporting_completeness", warehouse_readings=history, meter_registry=registry
    )
    completeness = [
        (device_id, ratio)
        for device_id, _, ratio in collect_tuples(
            result, "device_id", "day", "completeness"
        )
    ]
    assert completeness == [
        *[("dead", 0.5), ("dead", 0), ("dead", 0)],
        *[("live", 0.5)] * 3,
        *[("mute", 0)] * 3,
        ("new", 0),
    ]


def example_spike_triggers_alert_at_five_minute_reporting_interval(harness):
    history = [stored("a", at(minutes=5 * step), 100) for step in range(12 * 72)]
    records = [
        record(n, "a", at(days=4), reading=r) for n, r in enumerate([100, 300, 1001])
    ]
    result = harness.run(
        "stream_learned_alerts", warehouse_readings=history, stream_records=records
    )
    assert collect_tuples(result, "sequence_no", "high_limit") == [(1, 100), (2, 100)]


def example_late_alerts_revise_notifications_without_duplicates(harness):
    def run_batch(*hours):
        records = [record(hour, "a", at(hours=hour), reading=2000) for hour in hours]
        result = harness.run_into_folder(
            "stream_alert_cooldown", stream_records=records
        )
        return collect_tuples(result, "sequence_no", "suppressed_before")

    assert run_batch(0, 1) == [(0, 0)]
    assert run_batch(100, 110) == [(0, 0), (100, 1), (110, 0)]
    # The first day's partition needs no reprocessing, so corrupting its files must have no effect.
    for path in harness.out.glob("commit=*/table=*/day=2025-03-08/*.parquet"):
        path.write_bytes(b"spoiled for the test")
    assert run_batch(98) == [(0, 0), (98, 1), (110, 1)]
    emitted = [row["sequence_no"] for row in harness.on_disk("commit=*/table=emitted")]
    assert sorted(emitted) == [0, 98, 100, 110]
    revised = harness.on_disk("commit=*/table=revised")
    assert {row["sequence_no"]: row["withdrawn"] for row in revised} == {
        100: True,
        110: False,
    }


def example_a_withdrawn_ticket_action_can_be_reinstated(harness):
    def run_batch(hour, battery):
        records = [record(hour, "a", at(hours=hour), battery=battery)]
        result = harness.run_into_folder("stream_low_battery", stream_records=records)
        return collect_tuples(result, "sequence_no", "action")

    assert run_batch(5, 14) == [(5, "open")]
    assert run_batch(1, 0) == [(1, "open")]
    assert run_batch(3, 30) == [(1, "open"), (3, "close"), (5, "open")]
    assert [
        row["sequence_no"] for row in harness.on_disk("commit=*/table=emitted")
    ] == [5, 1, 3]


def example_emits_offline_event_once_from_sparse_journal(harness):
    frequent_records = [record(n, "a", at(minutes=n)) for n in range(50)]
    for records in (
        frequent_records,
        [record(60, "b", at(hours=7))],
        [record(61, "b", at(hours=8))],
    ):
        harness.run_into_folder("stream_silent_devices", stream_records=records)
    assert [
        row["partition_key"] for row in harness.on_disk("commit=*/table=offline")
    ] == ["a"]
    assert len(harness.on_disk("commit=*/table=journal")) == 4


def example_consumers_count_every_backfilled_record(harness):
    dumps = [dump(file_id, {}, {}, {}) for file_id in (0, 1, -5, 2**62)]
    harness.run_into_folder("ingest_dump_files", reading_dumps=dumps)
    harness.run_into_folder("quarantine_replay", meter_uploads=[upload(1, "[{},{}]")])
    subdirs = ("records", "commit=*/table=records")
    dump_source, replay_source = (
        Source("stream_records", f"{harness.out}/{name}") for name in subdirs
    )
    records = dump_source.read(harness.spark).union(replay_source.read(harness.spark))
    assert deduplicate_records(records).count() == 14


def example_reruns_are_idempotent(harness):
    history = [stored("a", at(), 1)]
    records = [record(1, "a", at(hours=1), reading=2)]
    append_to_tables(harness.tables, warehouse_readings=history, stream_records=records)
    for job_name in ("warehouse_compact", "daily_rollup_refresh", "history_rebuild"):
        harness.run(job_name, f"{harness.out}/{job_name}")
        first_output = harness.on_disk(job_name)
        harness.run(job_name, f"{harness.out}/{job_name}")
        assert first_output and harness.on_disk(job_name) == first_output
    new_data = {"warehouse_readings": [stored("b", at(), 1)]}
    assert (
        harness.run(
            "warehouse_compact", f"{harness.out}/warehouse_compact", **new_data
        ).count()
        == 2
    )


RELAY_FIELDS = {"route": "relay", "cloud_received_at": at(seconds=2)}
REQUESTS = [
    upload(1, {"device_id": "a", "reading": 1000.5}),
    upload(2, {"device_id": 7}),
    upload(3, {"reading": 15.7, "unit": None}, **RELAY_FIELDS),
    upload(4, {"device_id": ""}, **RELAY_FIELDS),
    upload(5, {}, "relay"),
    upload(6, "[]", **RELAY_FIELDS),
]
EXPECTED_RESPONSES = [
    (1, "ok", None, 1),
    (2, "error", "bad_key", None),
    *[(record_id, "ok", None, None) for record_id in (3, 4, 5)],
    (6, "error", "not_object", None),
]


def example_relay_acknowledges_dropped_uploads(harness):
    harness.run_into_folder("publish_keyed", meter_uploads=REQUESTS)
    responses = harness.spark.read.parquet(f"{harness.out}/replies")
    assert (
        collect_tuples(responses, "record_id", "status", "reason", "sequence")
        == EXPECTED_RESPONSES
    )
    relayed = collect_tuples(harness.run("relay_two_tier"), "record_id", "edge_status")
    assert relayed == [response[:2] for response in EXPECTED_RESPONSES[2:]]


def example_the_edge_service_resumes_and_feeds_the_alert_processor(harness):
    sink_options = {"sink_format": "json", "key_column": "key", "data_column": "value"}
    for uploads in (REQUESTS[:3], [*REQUESTS[3:], upload(9, {}, "cloud")]):
        result = harness.run_into_folder(
            "edge_service_stream", sink_options, meter_uploads=uploads
        )
    assert (
        collect_tuples(result, "record_id", "status", "reason", "sequence")
        == EXPECTED_RESPONSES
    )
    assert collect_tuples(
        result.dropna(subset=["partition_key"]), *result.columns[5:]
    ) == [
        ("a", 1000.5, "L", True, at().timestamp()),
        ("unknown", 15.7, None, False, at(seconds=2).timestamp()),
    ]
    sink_df = harness.spark.read.json(f"{harness.out}/records")
    assert collect_tuples(sink_df, "sequence_no", "key") == [(1, "a"), (3, "unknown")]
    assert "value" in sink_df.columns
    harness.run("edge_service_stream", f"{harness.out}/plain")
    source = Source("stream_records", f"{harness.out}/plain/records")
    processor = AlertProcessor(source, f"{harness.out}/alerts")
    processor.start(harness.spark, f"{harness.out}/progress").awaitTermination()
    assert collect_tuples(processor.read_back(harness.spark), "reading") == [(1000.5,)]


def example_recovery_starts_after_each_shards_last_stored_record(harness):
    records = [record(n, "a", at(hours=n)) for n in (1, 2, 3)] + [record(0, "bb", at())]
    records += [
        record(4, "a", at(), device_id=None),
        record(5, "a", at()) | {"data": b""},
    ]
    history = [stored("a", at(hours=2), 1), stored(None, at(), 1)]
    harness.run_into_folder(
        "consumer_recovery", stream_records=records, warehouse_readings=history
    )
    next_batch = [records[2], record(6, "a", at()) | {"data": b"\xff\n"}]
    result = harness.run_into_folder(
        "consumer_recovery",
        stream_records=next_batch,
        warehouse_readings=[stored("a", at(hours=3), 1)],
    )
    republished = [(0, None), (3, 2), (4, 2), (5, 2), (6, 2)]
    assert collect_tuples(result, "sequence_no", "start_after") == republished
    assert collect_tuples(result.where("sequence_no > 4"), "data_hex") == [
        ("",),
        ("FF0A",),
    ]
    from_offset_df = JOBS["consumer_recovery"](
        harness.spark, harness.tables, start="latest", positions={"shard-1": 5}
    )
    assert collect_tuples(from_offset_df, "sequence_no", "shard", "partition_key") == [
        (6, "shard-1", "a")
    ]


def example_load_can_preserve_fractional_readings(harness):
    records = [
        record(n, "a", at(), reading=value)
        for n, value in enumerate([3.42, 1e30, "NaN"])
    ]
    options = {"reading_type": "double", "table": "fine"}
    loaded_df = harness.run_into_folder(
        "warehouse_load", options, stream_records=records
    )
    assert collect_tuples(loaded_df, "reading") == [
        (None,),
        (3.42,),
        (1e30,),
    ] and harness.on_disk("fine")


def example_repairs_only_ids_with_unique_exact_core_match(harness):
    raw_ids = [
        "wm 1",
        "wm 1",
        "WM-1",
        "WM-3",
        "EM7",
        "M-22",
        "XWM-22",
        "--",
        "ZZ9",
        "unknown",
        None,
    ]
    registered_ids = ["WM-1", "WM-1", "WM-2", "WM-22", "EM-7", "em7", "?"]
    result = harness.run_into_folder(
        "device_id_repair",
        warehouse_readings=[stored(device_id, at(), 1) for device_id in raw_ids],
        meter_inspections=[make_inspection(1, "wm 1")],
        meter_registry=[
            entry(n, device_id) for n, device_id in enumerate(registered_ids)
        ],
    )
    assert collect_tuples(result, *result.columns) == [
        ("--", 1, 0, None, 0, None, "unmatched"),
        ("EM7", 1, 0, 0, 2, None, "review"),
        ("M-22", 1, 0, 1, 1, "WM-22", "review"),
        ("WM-3", 1, 0, 1, 2, None, "review"),
        ("XWM-22", 1, 0, 1, 1, "WM-22", "review"),
        ("ZZ9", 1, 0, None, 0, None, "unmatched"),
        ("wm 1", 2, 1, 0, 1, "WM-1", "repair"),
    ]
    id_counts = Counter(
        row["device_id"] for row in harness.on_disk("warehouse_readings.parquet")
    )
    assert (
        id_counts == Counter(["WM-1", "WM-1", *raw_ids[2:]])
        and len(harness.on_disk("review")) == 6
    )


def example_history_rebuild_prefers_latest_ingested_source(harness):
    def make_payload(device_id, reading):
        return {
            "device_id": device_id,
            "reading": reading,
            "timestamp": at().isoformat(),
        }

    result = harness.run_into_folder(
        "history_rebuild",
        warehouse_readings=[stored("a", at(), 1), stored("b", at(), 1)],
        stream_records=[record(1, "a", at(), reading=1.9)] * 2,
        meter_uploads=[
            upload(1, make_payload("b", 2), **RELAY_FIELDS),
            upload(2, make_payload("c", 3), "relay"),
        ],
        reading_dumps=[
            dump(
                1,
                make_payload("c", 4),
                make_payload("d", 5),
                {"device_id": "e", "reading": 6},
                [],
            )
        ],
    )
    assert collect_tuples(
        result, "device_id", "source", "reading", *result.columns[-3:]
    ) == [
        ("a", "warehouse", 1, at(), 2, False),
        ("b", "upload", 2, at(seconds=2), 2, True),
        ("c", "lost_relay", 3, at(), 2, True),
        ("d", "dump", 5, at(hours=9), 1, False),
    ]
    rejected_df = Store(harness.spark, str(harness.out)).latest(
        "set_aside", "source string, reason string"
    )
    assert collect_tuples(rejected_df, "source", "reason") == [
        ("dump", "no_timestamp"),
        ("dump", "not_object"),
    ]


@pytest.mark.parametrize("example", collect_examples(globals()))
def test_example(run_example, example):
    run_example()


def test_starting_position_is_passed_only_to_supported_connectors():
    kafka_source = Source(
        "stream_records", format="kafka", options={"subscribe": "meters"}
    )
    assert kafka_source.starting_at("earliest").options["startingOffsets"] == "earliest"
    offsets = kafka_source.starting_at({"0": 41, "1": None}).options["startingOffsets"]
    assert json.loads(offsets) == {"meters": {"0": 42, "1": -2}}
    assert Source("stream_records", "folder").starting_at("latest").options == {}
