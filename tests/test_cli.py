"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

from meterline.cli import build_parser, main
from meterline.jobs import find_jobs
from tests.rows import at, record, collect_tuples, upload, write_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "tables",
        meter_uploads=[upload(1, {"reading": 50}), upload(2, {"reading": 5})],
        stream_records=[
            record(n, "a", at(), reading=n, status="long " * 20) for n in range(40)
        ],
        gateways=[{"gateway_id": 1}],
    )


def test_every_job_is_a_documented_command():
    usage = build_parser().format_help()
    assert all(name in usage and job.__doc__ for name, job in find_jobs().items())


def test_accepts_rule_and_directory_options(spark, data_dir, tmp_path):
    path_options = f"--data-dir {data_dir} --output-dir {tmp_path}/out"
    main(
        f"uploads_to_alerts {path_options} --site Cork --alert-threshold 10".split(),
        spark,
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/out/alerts")
    assert collect_tuples(alerts_df, "record_id", "location", "anomaly") == [
        (1, "Cork", False)
    ]


def test_accepts_time_and_count_options(spark, data_dir, tmp_path):
    options = f"--steps 2 --start 2025-03-08 --interval 90 --result {tmp_path}/result"
    main(f"load_test_payloads --data-dir {data_dir} {options}".split(), spark)
    sent_times_df = (
        spark.read.parquet(f"{tmp_path}/result").select("sent_at").distinct()
    )
    assert collect_tuples(sent_times_df, "sent_at") == [(at(),), (at(seconds=90),)]


def test_parses_optional_timestamp():
    arguments = "stream_from_latest --data-dir tables --now 2025-03-08T01:00+01:00"
    assert build_parser().parse_args(arguments.split()).now == at()


@pytest.mark.parametrize("mode", ["batch", "streaming"])
def test_alert_processor_writes_to_file_sink(spark, data_dir, tmp_path, mode):
    path_options = (
        f"--source {data_dir}/stream_records.parquet --sink {tmp_path}/alerts"
    )
    options = f"--progress-dir {tmp_path}/progress --threshold 37 --mode {mode}"
    main(f"alert_processor {path_options} {options}".split(), spark)
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/alerts"), "reading") == [
        (38,),
        (39,),
    ]


def test_console_sink_prints_all_alerts_without_truncation(data_dir, tmp_path):
    options = (
        f"--source {data_dir}/stream_records.parquet --progress-dir {tmp_path}/progress"
    )
    command = [sys.executable, "-m", "meterline", "alert_processor", "--threshold", "9"]
    package_root = Path(__file__).parent.parent
    command += options.split()
    stdout = subprocess.check_output(command, cwd=package_root, text=True, timeout=300)
    assert stdout.count("long " * 20) == 30


@pytest.mark.parametrize("incomplete", ["--source records", "--mode batch"])
def test_alert_processor_requires_source_and_streaming_checkpoint_dir(incomplete):
    with pytest.raises(SystemExit):
        main(["alert_processor", *incomplete.split()])
