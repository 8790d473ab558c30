"""Test source reconciliation in the history rebuild, and its scan and shuffle costs."""

import re

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from meterline.operators.measurements import read_history, with_parsed_timestamps
from meterline.plans.repairs import union_sources, deduplicate_sources
from meterline.rules import DEFAULT_RULES
from meterline.sources.store import Store
from meterline.sources.tables import read_table
from tests.compare import assert_same_table
from tests.costs import stages_run
from tests.rows import at, record, stored, collect_tuples, upload, write_tables
from tests.test_plans import explain_plan
from tests.workbench import JOBS, Bench, dump


def body(device, reading):
    return {"device_id": device, "reading": reading, "timestamp": at().isoformat()}


def test_deduplication_uses_one_shuffle_with_partial_aggregation(spark, tmp_path):
    history_df = read_history(spark, write_tables(tmp_path))
    plan = explain_plan(
        deduplicate_sources(
            with_parsed_timestamps(history_df).withColumn("source", F.col("location"))
        )
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_max" in plan


def test_each_source_is_deduplicated_before_comparison(spark, tmp_path):
    later = at(hours=1)
    history = [
        *[stored("copies", at(), 1, status=None, unit=None)] * 3,
        stored("corrected", at(), 9),
        stored("corrected", at(), 2, ingest_time=later.timestamp()),
        stored("nulls", at(), 3, battery=None),
        stored("nulls", at(), 3, battery=0, status=None),
        stored("tie", at(), 4),
        stored(None, at(), 5),
    ]
    records = [
        *[record(1, "corrected", at(), reading=2)] * 2,
        # Less than half a microsecond later, so it rounds to the same ingest timestamp.
        record(2, "tie", at(), reading=6, ingest_time=at().timestamp() + 3e-7),
    ]
    assert Bench(spark, tmp_path).rows(
        "history_rebuild",
        warehouse_readings=history,
        stream_records=records,
        meter_uploads=[upload(1, body("tie", 4)), upload(2, body("tie", 4), "relay")],
        reading_dumps=[dump(1, body("tie", 4), body("saved", 7), body("saved", 8))],
    ) == [
        ("copies", at(), "warehouse", 1, None, 80, None, at(), 1, False),
        ("corrected", at(), "warehouse", 2, "L", 80, "normal", later, 2, False),
        ("nulls", at(), "warehouse", 3, "L", 0, None, at(), 1, False),
        ("saved", at(), "dump", 8, "L", -1, "unknown", at(hours=9), 1, False),
        ("tie", at(), "warehouse", 4, "L", 80, "normal", at(), 5, True),
    ]


def test_staged_rows_are_read_back_only_once(spark, tmp_path):
    history = [
        stored(device, at(hours=hour), 1)
        for device in ("a", None)
        for hour in range(50)
    ]
    with stages_run(spark) as stages:
        Bench(spark, tmp_path).run("history_rebuild", warehouse_readings=history)
    assert sum(stage.rows_read for stage in stages) == 2 * len(history)
    assert stages[0].memory == 0


def test_rejected_rows_and_fingerprint_match_input(spark, awkward_dir, tmp_path):
    names = ("warehouse_readings", "stream_records", "meter_uploads", "reading_dumps")
    input_df = union_sources(
        *(read_table(spark, awkward_dir, name) for name in names), DEFAULT_RULES
    )
    JOBS["history_rebuild"](spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/commit=*/table=set_aside")
    assert_same_table(
        rejected_df.toArrow(), input_df.where("reason is not null").toArrow()
    )
    Store(spark, str(tmp_path)).rebuild(
        input_df, lambda _: pytest.fail("the input is unchanged")
    )


def test_rerun_detects_new_duplicate_of_rejected_row(spark, tmp_path):
    harness = Bench(spark, tmp_path)
    invalid_row = stored(None, at(), 1)
    for batch in ([], [], [invalid_row], [invalid_row], []):
        assert harness.run_into_folder(
            "history_rebuild", warehouse_readings=batch
        ).isEmpty()
    store = Store(spark, str(harness.out))
    assert store.commits_of("set_aside") == [0, 1, 2]
    assert (
        collect_tuples(store.latest("set_aside", "reason string"), "reason")
        == [("no_device",)] * 2
    )


def test_caller_session_keeps_its_config_and_can_still_run_models(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    harness = Bench(session, tmp_path)
    original_conf = session.conf.getAll
    harness.run_into_folder(
        "history_rebuild", warehouse_readings=[stored("a", at(), 1)]
    )
    assert (
        list(harness.out.rglob("*.gz.parquet")) and session.conf.getAll == original_conf
    )
    label = F.col("id").cast("double")
    train_df = session.range(2).select(label, array_to_vector(F.array(label)))
    train_df = train_df.toDF("label", "features")
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )
