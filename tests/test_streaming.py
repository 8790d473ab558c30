"""Tests that streaming results are independent of batch boundaries, input order and restarts."""

import inspect
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterline.jobs import find_jobs
from meterline.operators.uploads import RECORD_SCHEMA
from meterline.plain_sql import has_statement
from meterline.sources.store import PendingCommit, Store
from meterline.sources.tables import BATCH_BYTES_SETTING, SCHEMAS, Source, read_table
from meterline.streaming import alerts, forwarding, intake, notices, scoring, windows
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_table
from tests.rows import (
    at,
    append_to_tables,
    make_df,
    record,
    stored,
    collect_tuples,
    upload,
    write_tables,
)

JOBS = find_jobs()
STREAMING_JOBS = [
    name
    for name, job in JOBS.items()
    if "every" in inspect.signature(job).parameters and has_statement(name)
]
TIMESTAMP_COLUMNS = {
    "stream_records": "arrival_time",
    "meter_uploads": "received_at",
    "alert_posts": "received_at",
}
NUM_INPUT_BATCHES = 3


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash just before Spark commits the last batch to the checkpoint."""
    commit_files = output_dir.glob("_progress/**/commits/[0-9]*")
    last_commit = max(commit_files, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("order", ["by arrival", "shuffled"])
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_sql_across_batches_and_restarts(
    spark, tmp_path_factory, side_by_side, name, order
):
    def check_job(name, order):
        base_dir = tmp_path_factory.mktemp(name)
        tables = generate_edge_case_tables()
        stream_tables = {table: tables.pop(table) for table in TIMESTAMP_COLUMNS}
        data_dir = write_tables(base_dir / "tables", **tables)
        for batch in range(NUM_INPUT_BATCHES):
            for table, rows in stream_tables.items():
                if order == "by arrival":
                    rows = sorted(rows, key=lambda row: row[TIMESTAMP_COLUMNS[table]])
                start, end = (
                    len(rows) * i // NUM_INPUT_BATCHES for i in (batch, batch + 1)
                )
                append_to_tables(data_dir, **{table: rows[start:end]})
            if batch == 1:
                remove_last_checkpoint_commit(base_dir / "output")
            result = JOBS[name](spark, data_dir, str(base_dir / "output"))
        # Which duplicate of a reading is retained depends on processing order.
        ignored_columns = ["sequence_no"] if name == "stream_dedup" else []
        assert_matches_sql(result, data_dir, name, ignored_columns)

    side_by_side(check_job)


@pytest.mark.parametrize(
    "name, failing_table",
    [
        ("uploads_to_warehouse_stream", "alerts"),
        ("stream_low_battery", "emitted"),
    ],
)
def test_recovers_from_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch, name, failing_table
):
    original_write = PendingCommit.write

    def write_and_fail(commit, table, *args, **kwargs):
        result = original_write(commit, table, *args, **kwargs)
        if table == failing_table:
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PendingCommit, "write", write_and_fail)
        JOBS[name](spark, awkward_dir, str(tmp_path))
    assert not Store(spark, str(tmp_path)).holds(failing_table)
    assert_matches_sql(JOBS[name](spark, awkward_dir, str(tmp_path)), awkward_dir, name)


def test_rejects_output_directory_of_another_job(spark, small_dir, tmp_path):
    intake.cloud_upload_stream(spark, small_dir, str(tmp_path))
    with pytest.raises(ValueError, match="no progress"):
        notices.stream_low_battery(spark, small_dir, str(tmp_path))


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    records = generate_edge_case_tables()["stream_records"]
    for batch in range(NUM_INPUT_BATCHES):
        append_to_tables(tmp_path, stream_records=records[batch::NUM_INPUT_BATCHES])
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    alert_sessions = notices.stream_alert_sessions(
        session, str(tmp_path), f"{tmp_path}/out"
    )
    assert (
        len(Store(spark, f"{tmp_path}/out").commits_of("emitted")) == NUM_INPUT_BATCHES
    )
    assert_matches_sql(alert_sessions, str(tmp_path), "stream_alert_sessions")


def test_starting_from_latest_skips_only_initial_backlog(spark, tmp_path):
    def run_batch(now, *records):
        append_to_tables(tmp_path, stream_records=list(records))
        alerts_df = alerts.stream_from_latest(
            spark, str(tmp_path), str(tmp_path / "out"), now=now
        )
        return [
            sequence_no for (sequence_no,) in collect_tuples(alerts_df, "sequence_no")
        ]

    backlog, at_start = (
        record(hour, "a", at(hours=hour), reading=2000) for hour in (1, 2)
    )
    assert run_batch(at(hours=2), backlog, at_start) == [2]
    during_downtime = record(3, "a", at(hours=3), reading=2000, timestamp=0)
    assert run_batch(at(hours=9), during_downtime, at_start, backlog) == [2, 2, 3]
    assert run_batch(at(hours=10)) == [2, 2, 3]


def test_alert_processor_consumes_upload_service_output(spark, tmp_path):
    source = Source("stream_records", f"{tmp_path}/cloud/commit=*/table=records")
    processor = alerts.AlertProcessor(source, f"{tmp_path}/alerts", threshold=10)
    for i, reading in enumerate([11, 10, 12]):
        uploads = [
            upload(i, {"reading": reading}, "cloud"),
            upload(-1 - i, "[", "cloud"),
        ]
        append_to_tables(tmp_path, meter_uploads=uploads)
        responses = intake.cloud_upload_stream(
            spark, str(tmp_path), f"{tmp_path}/cloud"
        )
        processor.start(spark, f"{tmp_path}/progress").awaitTermination()
    assert collect_tuples(processor.read_back(spark), "reading") == [(11,), (12,)]
    records = Store(spark, f"{tmp_path}/cloud").appended("records", RECORD_SCHEMA)
    assert collect_tuples(records, "sequence_no") == collect_tuples(
        responses.where("status = 'ok'"), "sequence"
    )


def test_running_query_picks_up_new_files(spark, tmp_path):
    append_to_tables(tmp_path, alert_posts=[])
    posts = Source("alert_posts", f"{tmp_path}/alert_posts.parquet").stream(spark)
    query = intake.start_alert_intake(
        posts, f"{tmp_path}/out", every="100 milliseconds"
    )
    try:
        append_to_tables(
            tmp_path,
            alert_posts=[{"post_id": 1, "received_at": at(), "payload": " null "}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/alert_log"), "payload"
    ) == [(" null ",)]


def test_channels_are_independently_readable_and_preserve_records(
    spark, awkward_dir, tmp_path
):
    forwarding.route_by_type(spark, awkward_dir, str(tmp_path))
    water, electricity, unrouted = (
        Source("stream_records", f"{tmp_path}/channels/channel={channel}").read(spark)
        for channel in ("water", "electricity", "unrouted")
    )
    records = read_table(spark, awkward_dir, "stream_records")
    assert_same_table(
        water.union(electricity).union(unrouted).toArrow(), records.toArrow()
    )


def test_excluded_records_are_written_to_side_outputs(spark, tmp_path):
    records = [
        record(1, "a", at(hours=2), timestamp=at().isoformat()),
        record(2, "a", at(hours=2, microseconds=1), timestamp=at().isoformat()),
        record(3, "a", at(), timestamp="pending"),
        record(4, "unknown", at()),
    ]
    append_to_tables(tmp_path, stream_records=records)
    hourly_store = Store(spark, f"{tmp_path}/hourly")
    dedup_store = Store(spark, f"{tmp_path}/dedup")
    windows.stream_window_usage(spark, str(tmp_path), hourly_store.root)
    forwarding.stream_dedup(spark, str(tmp_path), dedup_store.root)
    rejected_df = hourly_store.appended(
        "set_aside", "sequence_no bigint, reason string"
    )
    assert collect_tuples(rejected_df, "sequence_no", "reason") == [
        (2, "late"),
        (3, "no_plausible_time"),
    ]
    unkeyed_df = dedup_store.appended("unkeyed", SCHEMAS["stream_records"])
    assert collect_tuples(unkeyed_df, "sequence_no", "data") == [
        (n, records[n - 1]["data"]) for n in (3, 4)
    ]


def test_offline_notification_is_emitted_before_device_resumes(spark, tmp_path):
    def run_batch(*records):
        append_to_tables(tmp_path, stream_records=list(records))
        result = notices.stream_silent_devices(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_tuples(result, "partition_key", "offline_at", "resumed_at")

    assert run_batch(record(1, "a", at()), record(2, "unknown", at(hours=6))) == []
    assert run_batch(record(3, "unknown", at(hours=7))) == [("a", at(hours=6), None)]
    resumed = record(4, "a", at(hours=8))
    redelivered = record(1, "a", at())
    assert run_batch(resumed, redelivered) == [("a", at(hours=6), at(hours=8))]
    assert not Store(spark, f"{tmp_path}/out").holds(
        "revised"
    ), "records in order only append"


def test_multi_pass_cooldown_accounts_for_every_alert(strained):
    rng = Random(0)
    minutes = sorted(10 * rng.randrange(200) for _ in range(400))
    expected = []
    last_notified = None
    suppressed_count = 0
    for sequence_no, minute in enumerate(minutes):
        if last_notified is None or minute - last_notified >= 360:
            expected.append((sequence_no, suppressed_count))
            last_notified, suppressed_count = minute, 0
        else:
            suppressed_count += 1
    records = [record(i, "a", at(minutes=minute)) for i, minute in enumerate(minutes)]
    alerts_df = make_df(strained, "stream_records", records).drop("shard", "data")
    empty_state = strained.createDataFrame([], notices.COOLDOWN_STATE_SCHEMA)
    notifications, state = notices.advance_cooldowns(
        alerts_df, empty_state, per_pass=90
    )
    assert collect_tuples(notifications, "sequence_no", "suppressed_before") == expected
    assert collect_tuples(state, "notified_at", "suppressed_since") == [
        (at(minutes=last_notified), suppressed_count)
    ]


def test_learned_limits_override_threshold_and_persist_across_restarts(spark, tmp_path):
    def run_batch(baseline_reading, *records):
        hourly_readings = [
            (hour, 500 if hour % 24 == 12 else baseline_reading) for hour in range(96)
        ]
        history = [
            stored("a", at(hours=hour), reading) for hour, reading in hourly_readings
        ]
        append_to_tables(
            tmp_path, warehouse_readings=history, stream_records=list(records)
        )
        breaches = scoring.stream_learned_alerts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return collect_tuples(breaches, "sequence_no", "high_limit", "learned")

    night, noon = at(days=5), at(days=5, hours=12)
    initial_alerts = run_batch(
        10,
        record(1, "a", night, reading=11),
        record(2, "a", noon, reading=500),
        record(3, "a", noon, reading=11, timestamp=night.isoformat()),
        record(4, "a", noon, reading=11, timestamp=0),
        record(5, "a", night, reading="11"),
        record(6, "new", night, reading=1000),
        record(7, "unknown", night, reading=1001),
    )
    assert initial_alerts == [(1, 10, True), (3, 10, True), (7, 1000, False)]
    assert run_batch(99, record(8, "a", night, reading=11)) == [
        *initial_alerts,
        (8, 10, True),
    ]


def test_max_disorder_closes_old_windows(spark, tmp_path):
    for sequence_no, hours in enumerate([48, 47.5, 0]):
        append_to_tables(
            tmp_path, stream_records=[record(sequence_no, "a", at(hours=hours))]
        )
        rates = windows.stream_sliding_anomaly_rate(
            spark, str(tmp_path), f"{tmp_path}/out", max_disorder="1 day"
        )
    assert rates.agg(F.sum("records")).first()[0] == 2 * 4
