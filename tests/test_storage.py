"""Tests for store commits, scratch directories and sources."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from meterline.sources.folders import (
    materialize,
    scratch_scope,
    shared_folder,
    write_table,
)
from meterline.sources.store import StateTable, Store
from meterline.sources.tables import Source
from tests.rows import collect_tuples

SCHEMA = "key string, value int, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for rows in (
        [("a", 1, MONDAY), (None, 2, None)],
        [(None, 3, None), ("b", 4, TUESDAY)],
    ):
        with store.commit() as commit:
            commit.write("values", spark.createDataFrame(rows, SCHEMA), by_day=True)
    return store


def test_reads_commits_as_appended_latest_or_upserted(store):
    assert collect_tuples(store.appended("values", SCHEMA), "value") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_tuples(store.latest("values", SCHEMA), "value") == [(3,), (4,)]
    assert collect_tuples(store.upserted("values", SCHEMA, ["key"]), "value") == [
        (1,),
        (3,),
        (4,),
    ]
    assert store.appended("never_written", SCHEMA).collect() == []


def test_reads_only_requested_day_partitions(store):
    for path in Path(store.root).glob(f"*/*/day={TUESDAY}/*.parquet"):
        path.write_text("corrupted for the test")
    assert collect_tuples(store.appended("values", SCHEMA, [MONDAY]), "value") == [(1,)]
    assert collect_tuples(
        store.appended("values", SCHEMA, [MONDAY, None]), "value"
    ) == [(1,), (2,), (3,)]


def test_reader_sees_new_commits_and_prunes_by_day(spark, store):
    reader = Store(spark, store.root)
    assert reader.commits_of("values", [TUESDAY]) == [1]
    with store.commit() as commit:
        commit.write(
            "values", spark.createDataFrame([("c", 5, TUESDAY)], SCHEMA), by_day=True
        )
    assert reader.commits_of("values", [TUESDAY]) == [1, 2]
    assert reader.commits_of("values", [None]) == [0, 1]
    assert reader.days_from("values", TUESDAY) == {TUESDAY}


def test_state_table_writes_deltas_and_periodic_snapshots(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = StateTable(store, "state", "key string, value int", "key", max_changes=2)
    expected = {}
    for value, key in enumerate("abacdab"):
        with store.commit() as commit:
            table.upsert(commit, spark.createDataFrame([(key, value)], table.schema))
        expected[key] = value
        assert collect_tuples(table.read(), "key", "value") == sorted(expected.items())
    assert store.commits_of("state") == [0, 3, 6]


def test_failed_commit_is_not_visible(spark, store):
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write(
            "values", spark.createDataFrame([("c", 5, MONDAY)], SCHEMA), by_day=True
        )
        raise InterruptedError
    assert not store.has(2)
    assert store.appended("values", SCHEMA).count() == 4


def test_commit_id_cannot_be_reused(spark, store):
    with pytest.raises(FileExistsError), store.commit(1) as commit:
        commit.write("other", spark.range(1))
    assert not store.holds("other")


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_scratch_files_remain_in_shared_directory_until_scope_exits(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        inner = get_first_input_file(materialize(spark.range(3)))
        assert inner.exists() and inner.is_relative_to(
            shared_folder(spark).removeprefix("file:")
        )
    assert outer.exists() and not inner.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_connector_source_uses_connector_schema(spark):
    source = Source(
        "stream_records", format="rate", renames={"timestamp": "arrival_time"}
    )
    assert source.stream(spark).columns == ["arrival_time", "value"]
