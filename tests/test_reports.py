"""Test numerical edge cases in report calculations."""

from random import Random

import pytest

from meterline.plans import demand, faults, health, series, usage
from tests.rows import at, entry, make_df, stored, collect_tuples

HOURLY = "device_id string, hour timestamp, usage bigint"


def create_readings_df(spark, rows):
    return make_df(spark, "warehouse_readings", rows)


def test_constant_series_has_null_correlation_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rng, hourly, registry = Random(0), [], []
    for level in range(1, 40):
        for device_type in ("water_meter", "electricity_meter"):
            device = f"{device_type} {level}"
            registry.append(
                entry(
                    len(registry), device, device_type=device_type, premises=str(level)
                )
            )
            for hour in range(200):
                value = rng.randrange(50) if device_type == "water_meter" else level
                hourly.append((device, at(hours=hour), value))
    result_df = demand.correlate_water_and_power(
        session.createDataFrame(hourly, HOURLY),
        make_df(session, "meter_registry", registry),
    )
    assert collect_tuples(result_df, "correlation") == [(None,)] * 39


def test_spike_must_exceed_four_stddevs_of_one_day_window(spark):
    # The baseline has a mean of 10 and a sample standard deviation of 1.
    baseline = [9, 11] * 6 + [10]
    rows = []
    for device, reading in {"at four": 14, "above": 15}.items():
        rows.append(stored(device, at(microseconds=-1), 1000))
        rows += [
            stored(device, at(hours=hour), value) for hour, value in enumerate(baseline)
        ]
        rows.append(stored(device, at(hours=24), reading))
    spikes_df = faults.find_spikes(create_readings_df(spark, rows))
    assert collect_tuples(spikes_df, "device_id", "baseline_count", "score") == [
        ("above", 13, 5.0)
    ]


def test_level_shift_tie_resolves_to_earliest_change_point(spark):
    rows = [
        ("a", at(days=day).date(), value)
        for day, value in enumerate([1, 1, 1, 7, 1, 1, 1])
    ]
    daily_df = spark.createDataFrame(rows, "device_id string, day date, usage bigint")
    (shift,) = faults.find_level_shifts(daily_df).collect()
    assert shift[1:] == (at(days=3).date(), 1, 2.5, pytest.approx(0.875))


def test_smoothing_handles_block_boundaries_and_long_gaps(spark):
    rng = Random(0)
    hours = [*range(0, 13_000, 7), 1_000_000, 1_000_001]
    usages = [rng.randrange(1000) for _ in hours]
    hourly_df = spark.createDataFrame(
        [("a", at(hours=h), u) for h, u in zip(hours, usages)], HOURLY
    )
    expected = []
    for current_hour in hours:
        weights = [
            0.5 ** ((current_hour - hour) / 12)
            for hour in hours
            if hour <= current_hour
        ]
        expected.append(sum(w * u for w, u in zip(weights, usages)) / sum(weights))
    smoothed = [
        value
        for _, value in collect_tuples(
            series.smooth_exponentially(hourly_df), "hour", "smoothed"
        )
    ]
    assert smoothed == pytest.approx(expected, rel=1e-11)


def test_fills_only_gaps_of_up_to_six_hours(spark):
    rows = [
        ("a", at(hours=hour), value) for hour, value in {0: 0, 7: 14, 15: 3}.items()
    ]
    filled_df = series.fill_gaps(spark.createDataFrame(rows, HOURLY))
    assert [row[1] for row in collect_tuples(filled_df, "hour", "usage")] == [
        0,
        2,
        4,
        6,
        8,
        10,
        12,
        14,
        3,
    ]


def test_reporting_gap_uses_period_effective_at_gap_start(spark):
    rows = [stored("a", at(hours=hour), 1) for hour in (0, 2.5, 6, 10)]
    registry = [entry(1, "a", period_s=3600), entry(2, "a", at(hours=6), period_s=7200)]
    gaps_df = health.find_reporting_gaps(
        create_readings_df(spark, rows), make_df(spark, "meter_registry", registry)
    )
    assert collect_tuples(gaps_df, "gap_start", "missed") == [(at(hours=2.5), 3)]


def test_tariff_bands_follow_daylight_saving_time(spark):
    winter = at(hours=16)
    summer = at(days=100, hours=16)
    rows = [
        stored("a", time, 1, unit="kWh")
        for time in (winter, summer, at(days=100, hours=23))
    ]
    units_df = make_df(
        spark, "unit_limits", [{"unit": "kWh", "base_unit": "kWh", "factor": 1.0}]
    )
    registry_df = make_df(spark, "meter_registry", [])
    usage_df = usage.compute_electricity_usage(
        create_readings_df(spark, rows), registry_df, units_df
    )
    bands_df = usage.split_by_tariff(usage_df, "Europe/Dublin")
    assert collect_tuples(bands_df, "local_day", "band") == [
        (winter.date(), "day"),
        (summer.date(), "peak"),
        (at(days=101).date(), "night"),
    ]
