"""Tests for the side outputs and rerun behavior of batch jobs."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline import Rules
from meterline.operators.measurements import aggregate_daily_usage
from meterline.plans import backfill, load_tests, publishing, rollup, warehouse
from meterline.sources.store import Store
from meterline.sources.tables import read_table
from tests.compare import assert_same_table
from tests.rows import at, make_df, stored, collect_tuples, upload, write_tables


def test_every_request_gets_a_reply_and_is_published_or_quarantined(
    spark, awkward_dir, tmp_path
):
    records_df = publishing.edge_upload_publish(spark, awkward_dir, str(tmp_path))
    uploads_df = read_table(spark, awkward_dir, "meter_uploads").where("route = 'edge'")
    replies_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{t}") for t in ("replies", "quarantine")
    )
    assert collect_tuples(replies_df, "record_id") == collect_tuples(
        uploads_df, "record_id"
    )
    assert collect_tuples(
        replies_df.where("status = 'ok'"), "sequence"
    ) == collect_tuples(records_df, "sequence")
    errors_df = replies_df.where("status = 'error'").join(uploads_df, "record_id")
    columns = ("record_id", "payload", "reason")
    assert collect_tuples(quarantine_df, *columns) == collect_tuples(
        errors_df, *columns
    )


def test_records_are_sorted_by_key_and_hot_key_spans_files(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    publishing.publish_keyed(session, awkward_dir, str(tmp_path))
    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("records/*.parquet"))
    ]
    sort_keys = [
        (row["partition_key"], row["sequence_no"])
        for rows in rows_by_file
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert max(map(len, rows_by_file)) < len(sort_keys) / 4


def test_relay_changes_only_ingest_time(spark, tmp_path):
    bodies = [{}, {"reading": "12.5", "battery": None, "status": [1], "timestamp": 5}]
    uploads = [
        upload(record_id, body, "relay", cloud_received_at=at(seconds=2))
        for record_id, body in enumerate(bodies)
    ]
    forwarded_df = publishing.forward_from_edge(
        make_df(spark, "meter_uploads", uploads)
    )
    data_dir = write_tables(tmp_path / "tables", meter_uploads=uploads)
    publishing.relay_two_tier(spark, data_dir, f"{tmp_path}/out")
    published = collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/records"), "sequence_no", "data"
    )
    cloud_overrides = {"ingest_time": at(seconds=2).timestamp()}
    edge_payloads = collect_tuples(forwarded_df, "record_id", "payload")
    expected = [json.loads(payload) | cloud_overrides for _, payload in edge_payloads]
    assert repr([json.loads(data) for _, data in published]) == repr(expected)


def test_generated_payloads_trigger_alerts_end_to_end(spark, tmp_path):
    fleet_dir = write_tables(
        tmp_path / "fleet", gateways=[{"gateway_id": 9}, {"gateway_id": 4}]
    )
    uploads_df = load_tests.generate_readings(
        spark, fleet_dir, 2, at(), timedelta(minutes=5)
    )
    assert set(collect_tuples(uploads_df, "received_at")) == {(at(),), (at(minutes=5),)}
    (_, water_payload), (_, electricity_payload), *_ = collect_tuples(
        uploads_df, "record_id", "payload"
    )
    assert (
        '"reading":15000,' in water_payload and '"reading":3.00,' in electricity_payload
    )
    uploads_df.write.parquet(f"{tmp_path}/meter_uploads.parquet")
    alerts_df = publishing.uploads_to_alerts(
        spark, str(tmp_path), rules=Rules(alert_threshold=15000)
    )
    assert collect_tuples(alerts_df, "device_id", "reading") == [
        ("WM1001", 15001),
        ("WM1002", 15001),
    ]


def test_ingested_requests_are_partitioned_by_utc_day(spark, awkward_dir, tmp_path):
    ingested_df = backfill.ingest_json_lines(spark, awkward_dir, str(tmp_path))
    partitions = sorted(path.name for path in tmp_path.glob("day=*"))
    assert partitions == ["day=2025-03-07", "day=2025-03-08", "day=2025-03-09"]
    line_count = sum(
        path.read_bytes().count(b"\n") for path in tmp_path.glob("*/*.json")
    )
    assert line_count == ingested_df.count()


def test_quarantine_replay_is_idempotent(spark, tmp_path):
    bodies = [
        '[{"device_id":7},[{}]]',
        "[]",
        "{",
        '{"device_id":null}',
        '{"device_id":-1}',
        "{}",
    ]
    uploads = [upload(*id_and_body) for id_and_body in enumerate(bodies)]
    data_dir = write_tables(tmp_path, meter_uploads=uploads)
    store = Store(spark, f"{tmp_path}/out")
    for _ in range(2):
        recovered_df = backfill.quarantine_replay(spark, data_dir, store.root)
        actual = collect_tuples(recovered_df, "record_id", "position", "device_id")
        assert actual == [(0, 1, "7"), (4, 0, "-1")]
        quarantine_df = store.appended("quarantine", backfill.STILL_REJECTED_SCHEMA)
        assert collect_tuples(quarantine_df, *quarantine_df.columns) == [
            (0, 2, "[{}]", "not_object"),
            (1, 0, "[]", "not_object"),
            (2, 0, "{", "malformed"),
            (3, 0, '{"device_id":null}', "bad_key"),
        ]


def test_loaded_and_quarantined_counts_sum_to_input_count(spark, awkward_dir, tmp_path):
    input_count = read_table(spark, awkward_dir, "stream_records").count()
    for load_count in (1, 2):
        loaded_df = warehouse.warehouse_load(spark, awkward_dir, str(tmp_path))
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").dropna()
        assert loaded_df.count() + quarantine_df.count() == load_count * input_count


def test_rerunning_compaction_overwrites_table(spark, awkward_dir, tmp_path):
    first_run_table = warehouse.warehouse_compact(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    rerun_df = warehouse.warehouse_compact(spark, awkward_dir, str(tmp_path))
    assert_same_table(rerun_df.toArrow(), first_run_table)
    rejected_count = (
        Store(spark, str(tmp_path))
        .latest("set_aside", "reason string")
        .dropna()
        .count()
    )
    history_df = read_table(spark, awkward_dir, "warehouse_readings")
    assert (
        rerun_df.agg(F.sum("versions")).first()[0] + rejected_count
        == history_df.count()
    )
    partition_dirs = [path.rpartition("/")[0] for path in rerun_df.inputFiles()]
    assert len(partition_dirs) == len(set(partition_dirs)) >= 9


def test_repairs_cover_missing_and_mismatched_warehouse_rows(
    spark, awkward_dir, tmp_path
):
    hourly_df = warehouse.stream_warehouse_reconcile(spark, awkward_dir, str(tmp_path))
    repair_counts_df = (
        spark.read.parquet(f"{tmp_path}/repairs").groupBy("verdict").count()
    )
    mismatched, missing = hourly_df.agg(
        F.sum("differing"), F.sum("stream_only")
    ).first()
    assert dict(repair_counts_df.collect()) == {
        "differing": mismatched,
        "stream_only": missing,
    }


def test_downsampling_preserves_device_totals_with_unaligned_cutoff(spark, awkward_dir):
    downsampled_df = warehouse.retention_downsample(
        spark, awkward_dir, cutoff=at(days=3, minutes=100)
    )
    daily_df = aggregate_daily_usage(
        read_table(spark, awkward_dir, "warehouse_readings")
    )
    totals = (
        df.groupBy("device_id").sum("usage").toArrow()
        for df in (downsampled_df, daily_df)
    )
    assert_same_table(*totals)


def test_reflagging_changes_only_anomaly_column(spark, awkward_dir, tmp_path):
    report_df = warehouse.unit_limits_reflag(spark, awkward_dir, str(tmp_path))
    reflagged_df = spark.read.parquet(f"{tmp_path}/readings")
    history_df = read_table(spark, awkward_dir, "warehouse_readings")
    assert_same_table(
        reflagged_df.drop("anomaly").toArrow(), history_df.drop("anomaly").toArrow()
    )
    assert (
        reflagged_df.where("anomaly").count()
        == report_df.agg(F.sum("flagged_after")).first()[0]
    )


def test_rollup_refresh_writes_only_changed_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    history = [stored("a", at(days=day), 10) for day in range(3)]
    rollup.build_rollup(make_df(spark, "warehouse_readings", history), store)

    def refresh(*corrections):
        for day, reading, delay_hours in corrections:
            ingest_time = at(days=day, hours=delay_hours).timestamp()
            history.append(stored("a", at(days=day), reading, ingest_time=ingest_time))
        new_rows = history[-len(corrections) :]
        rollup.refresh_rollup(make_df(spark, "warehouse_readings", new_rows), store)
        expected_df = aggregate_daily_usage(
            make_df(spark, "warehouse_readings", history)
        )
        assert_same_table(rollup.read_rollup(store).toArrow(), expected_df.toArrow())
        written_partitions = max(tmp_path.glob("commit=*")).glob("table=daily/day=*")
        return sorted(
            path.name.removeprefix("day=2025-03-") for path in written_partitions
        )

    changes = [(0, 20, 1), (1, 5000, 1), (4, 7, 0)]
    assert refresh(*changes) == ["08", "09", "12"]
    assert refresh(*changes) == []
    assert refresh((0, 99, 0.5), (1, 30, 2)) == ["09"]
