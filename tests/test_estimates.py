"""Test that approximate aggregations and samples stay within their documented error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.operators.bloom import build_filter, probe_filter
from meterline.plans import estimates
from meterline.sources.folders import write_table
from meterline.sources.tables import read_table
from tests.compare import assert_same_table, run_sql
from tests.rows import START


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_active_device_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = query_rows(
        data_dir,
        """WITH {{measurements}}
        SELECT DISTINCT location, ingested_at::DATE AS day, count(*) OVER today,
          count(DISTINCT device_id) OVER today,
          count(DISTINCT device_id) OVER (
            PARTITION BY location ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
        FROM timed WHERE ingested_at IS NOT NULL AND device_id <> 'unknown'
        WINDOW today AS (PARTITION BY location, day)""",
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_active_devices(spark, data_dir).collect()
    }
    assert actual == {
        (site, day): (
            reading_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in device_counts),
        )
        for site, day, reading_count, *device_counts in exact_counts
    }


def test_device_sketches_stay_small_and_accurate_for_large_fleet(spark):
    history_df = spark.range(400_000).select(
        F.lit("Dublin").alias("location"),
        F.floor(F.col("id") / 2).cast("string").alias("device_id"),
        (F.floor(F.col("id") / 40_000) * 86_400.0).alias("ingest_time"),
    )
    sketches_df = estimates.sketch_daily_devices(history_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    daily_rows = estimates.estimate_active_devices(sketches_df).orderBy("day").collect()
    weekly_counts = [row.devices_week for row in daily_rows]
    assert weekly_counts == pytest.approx(
        [20_000 * min(day, 7) for day in range(1, 11)], rel=0.05
    )


def test_reading_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT device_type, unit, list(reading ORDER BY reading)
             FROM warehouse_readings WHERE reading IS NOT NULL GROUP BY ALL"""
    readings_by_group = {row[:2]: row[2] for row in query_rows(data_dir, sql)}
    actual = estimates.approx_reading_quantiles(spark, data_dir).collect()
    assert len(actual) == len(readings_by_group)
    for row in actual:
        readings = readings_by_group[row[:2]]
        assert row[2:5] == (len(readings), readings[0], readings[-1])
        for name, quantile in estimates.QUANTILES.items():
            count_below = readings.index(row[name])
            assert count_below / len(readings) <= quantile + 0.0005
            assert (count_below + readings.count(row[name])) / len(
                readings
            ) >= quantile - 0.0005


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    count = 2_000_000
    history_df = spark.range(count).selectExpr(
        "'w' device_type", "'L' unit", f"id + {2**62} reading"
    )
    (row,) = estimates.estimate_quantiles(history_df).collect()
    normalized_ranks = {
        name: (row[name] - 2**62) / count for name in estimates.QUANTILES
    }
    assert normalized_ranks == pytest.approx(estimates.QUANTILES, abs=0.0005)


def test_hot_key_estimates_are_within_tolerance(spark, data_dir):
    sql = """SELECT make_timestamp(epoch_us(arrival_time))::DATE AS day, partition_key, count(*),
                    (sum(count(*)) OVER (PARTITION BY day))::BIGINT
             FROM stream_records GROUP BY day, partition_key"""
    hot_keys = {
        row[:2]: row[2:] for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    for day, key, count, total in query_rows(data_dir, sql):
        if (day, key) in hot_keys:
            assert count >= 0.008 * total
            assert hot_keys[day, key] == (
                pytest.approx(count, abs=0.002 * total),
                total,
            )
        else:
            assert count < 0.01 * total


def test_detects_hot_keys_when_cardinality_exceeds_counter_capacity(spark):
    key_expr = """CASE WHEN id % 100 = 0 THEN 'just hot' WHEN id % 128 = 1 THEN 'not quite'
                  WHEN id % 3 = 0 THEN 'flood' ELSE string(id) END"""
    records_df = spark.range(1_000_000).select(
        F.lit(START).alias("arrival_time"), F.expr(key_expr).alias("partition_key")
    )
    hot_keys = {
        row[1]: row[2] for row in estimates.estimate_hot_keys(records_df).collect()
    }
    assert hot_keys == pytest.approx({"just hot": 10_000, "flood": 327_396}, abs=2000)


def test_loaded_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    expected = query_rows(
        data_dir,
        """WITH {{decoded_records}}, {{loadable_rows}}
        SELECT DISTINCT sequence_no, EXISTS (
          FROM warehouse_readings w WHERE (w.device_id, w.timestamp, w.ingest_time)
          IS NOT DISTINCT FROM (l.device_id, l.timestamp, l.ingest_time))
        FROM loadable l ORDER BY sequence_no""",
    )
    actual = (
        estimates.approx_loaded_screen(spark, data_dir).orderBy("sequence_no").collect()
    )
    assert [row.sequence_no for row in actual] == [
        sequence_no for sequence_no, _ in expected
    ]
    predictions_by_label = defaultdict(list)
    for row, (_, is_loaded) in zip(actual, expected):
        predictions_by_label[is_loaded].append(row.maybe_loaded)
    assert predictions_by_label[True] and all(predictions_by_label[True])
    assert sum(predictions_by_label[False]) <= max(
        5, 0.02 * len(predictions_by_label[False])
    )


def test_bloom_filter_uses_under_four_bytes_per_key(spark, tmp_path):
    key_count = 300_000
    bloom_df = write_table(
        build_filter(spark.range(key_count), ["id"]), f"{tmp_path}/filter"
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*/*.parquet"))
        < 4 * key_count
    )
    hits_df = probe_filter(spark.range(2 * key_count), ["id"], bloom_df, "maybe").where(
        "maybe"
    )
    assert hits_df.where(F.col("id") < key_count).count() == key_count
    assert hits_df.count() < 1.01 * key_count


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark, data_dir):
    sql = """WITH {{decoded_records}}
             SELECT device_type, anomaly, list(sequence_no ORDER BY sequence_no)
             FROM records WHERE readable GROUP BY ALL"""
    sample_df = estimates.review_sample(spark, data_dir)
    samples_by_stratum = defaultdict(list)
    for row in sample_df.collect():
        samples_by_stratum[row.device_type, row.anomaly].append(row)
    for *stratum, sequence_numbers in query_rows(data_dir, sql):
        rows, size = samples_by_stratum[tuple(stratum)], len(sequence_numbers)
        ranks = {sequence_numbers.index(row.sequence_no) + 1 for row in rows}
        assert len(rows) == len(ranks) == min(size, 200)
        assert {(row.stratum_size, row.weight) for row in rows} == {
            (size, size / len(rows))
        }
        assert sum(ranks) / len(ranks) == pytest.approx((size + 1) / 2, abs=0.1 * size)
    reordered_df = read_table(spark, data_dir, "stream_records").repartition(5, "data")
    assert_same_table(
        estimates.sample_stratified(reordered_df).toArrow(), sample_df.toArrow()
    )
