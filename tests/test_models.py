"""Test models for agreement with brute-force results, holdout accuracy and data leakage."""

from datetime import timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.models import attribution, device_type, fault_risk, forecast, shapes
from meterline.models.training import TRAINING_CUTOFF, LogisticModel
from meterline.operators import neighbours
from meterline.operators.busy_keys import BusyKeys
from meterline.operators.measurements import read_history, aggregate_hourly_usage
from meterline.operators.neighbours import find_nearest_neighbours
from tests.compare import assert_same_table, run_sql
from tests.rows import at, entry, make_df, stored, collect_tuples, write_tables

CUTOFF = TRAINING_CUTOFF.replace(tzinfo=None)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def fleet(medium_dir):
    """Return the sample fleet's tables as shuffled row lists for tests to modify and rewrite."""
    names = ("warehouse_readings", "meter_registry", "meter_inspections")
    tables = {
        name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
        for name in names
    }
    return {name: Random(0).sample(rows, len(rows)) for name, rows in tables.items()}


def as_pandas(df):
    return df.toArrow().to_pandas()


def hourly_usages(data_dir):
    sql = "WITH {{measurements}} SELECT *, hour(hour) AS hour_of_day, hour::DATE AS day FROM hourly"
    return run_sql(data_dir, sql).to_pandas()


def expected_load_shapes(data_dir, keys):
    medians = (
        hourly_usages(data_dir)
        .pivot_table("usage", keys, "hour_of_day", "median")
        .dropna()
    )
    return medians.div(medians.sum(axis=1), axis=0).dropna()


def neighbour_recall(result, ids, points):
    """Validate distances and ranks, then return recall against the exact nearest neighbours."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    k = min(5, len(ids) - 1)
    index_by_id = {point_id: index for index, point_id in enumerate(ids)}
    result = result.sort_values(["id", "distance", "neighbour_id"])
    query_idx = result["id"].map(index_by_id)
    neighbour_idx = result["neighbour_id"].map(index_by_id)
    assert list(result["rank"]) == list(range(1, k + 1)) * len(ids)
    assert (query_idx != neighbour_idx).all() and not result.duplicated(
        ["id", "neighbour_id"]
    ).any()
    assert np.allclose(
        result["distance"], distances[query_idx, neighbour_idx], rtol=0, atol=1e-12
    )
    return np.mean(result["distance"] <= np.sort(distances)[query_idx, k] + 1e-12)


def test_similar_meters_meets_recall_target(spark, data_dir):
    profiles = expected_load_shapes(data_dir, "device_id")
    result = as_pandas(
        shapes.similar_meters(spark, data_dir).withColumnRenamed("device_id", "id")
    )
    assert neighbour_recall(result, profiles.index, profiles.to_numpy()) >= 0.95


def test_neighbour_recall_with_many_blocks_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6, 24))[rng.integers(6, size=3000)]
    points += rng.normal(scale=0.1, size=points.shape)
    points[:1000] = points[0]
    ids = [f"meter {number}" for number in rng.permutation(len(points))]
    vectors_df = spark.createDataFrame(pa.table({"id": ids, "vector": points.tolist()}))
    result = as_pandas(find_nearest_neighbours(vectors_df, 5, block_rows=128))
    assert neighbour_recall(result, ids, points) >= 0.9


def test_neighbour_search_scales_block_size_and_bounds_join_input(spark, monkeypatch):
    join_row_counts = []
    block_sizes = set()
    original_join = BusyKeys.join
    original_search = neighbours._search_blocks

    def join_spy(self, df, *args):
        join_row_counts.append(df.count())
        return original_join(self, df, *args)

    def search_spy(sorted_df, k, block_rows):
        block_sizes.add(block_rows)
        return original_search(sorted_df, k, block_rows)

    monkeypatch.setattr(BusyKeys, "join", join_spy)
    monkeypatch.setattr(neighbours, "_search_blocks", search_spy)
    points = np.random.default_rng(0).normal(size=(3200, 2))
    ids = [f"meter {number}" for number in range(len(points))]
    vectors_df = spark.createDataFrame(pa.table({"id": ids, "vector": points.tolist()}))
    assert (
        neighbour_recall(as_pandas(find_nearest_neighbours(vectors_df, 5)), ids, points)
        >= 0.9
    )
    assert max(join_row_counts) == len(points) * neighbours.LEADS * 5
    assert block_sizes == {200}


def test_clusters_are_compact_and_centroids_are_saved(spark, data_dir, tmp_path):
    profiles = expected_load_shapes(data_dir, "device_id")
    result = as_pandas(shapes.profile_clusters(spark, data_dir, str(tmp_path)))
    clusters = result.set_index("device_id").loc[profiles.index]
    points = profiles.to_numpy()
    centroids = profiles.groupby(clusters["cluster"]).mean()
    assigned_dist = np.linalg.norm(
        points - centroids.loc[clusters["cluster"]].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert len(result) == len(points) and set(clusters["cluster"]) <= set(range(8))
    assert (
        np.allclose(clusters["distance"], assigned_dist)
        and np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.98
    )
    assert (assigned_dist**2).sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    assert list(clusters["peak_hour"]) == list(points.argmax(axis=1))
    profiles_df = shapes.build_device_profiles(
        aggregate_hourly_usage(read_history(spark, data_dir))
    )
    assigned_df = shapes.assign_to_centroids(
        profiles_df, spark.read.parquet(f"{tmp_path}/centres")
    )
    distances = as_pandas(assigned_df).set_index("device_id")["distance"]
    assert np.allclose(distances[profiles.index], nearest_dist)


def test_clusters_ignore_row_order(spark, medium_dir, fleet, tmp_path):
    data_dirs = (medium_dir, write_tables(tmp_path, **fleet))
    assert_same_table(
        *(shapes.profile_clusters(spark, path).toArrow() for path in data_dirs)
    )


@pytest.mark.parametrize("kinds", [2, 5, 7])
def test_fewer_distinct_profiles_than_clusters(spark, kinds):
    patterns = np.random.default_rng(kinds).dirichlet(np.ones(24), kinds).tolist()
    profiles = pa.table(
        {"device_id": [str(n) for n in range(2 * kinds)], "shape": patterns * 2}
    )
    clusters_df = shapes.cluster_profiles(spark.createDataFrame(profiles))
    assert (
        collect_tuples(clusters_df.groupBy("cluster").count(), "count")
        == [(2,)] * kinds
    )


def test_odd_day_scores_match_pca_reconstruction_error(spark, data_dir):
    daily_profiles = expected_load_shapes(data_dir, ["device_id", "day"])
    centred = (daily_profiles - daily_profiles.mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False).Vh[:3]
    result = as_pandas(shapes.odd_day_scores(spark, data_dir)).set_index(
        ["device_id", "day"]
    )
    assert len(result) == len(daily_profiles)
    expected = np.linalg.norm(centred - centred @ components.T @ components, axis=1)
    assert np.allclose(
        result["score"][daily_profiles.index], expected, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize("devices", [["a"], ["a", "b"]])
def test_shape_models_handle_single_or_identical_meters(spark, tmp_path, devices):
    history = [
        stored(device, at(hours=hour), hour) for device in devices for hour in range(24)
    ]
    data_dir = write_tables(tmp_path, warehouse_readings=history)
    clusters_df = shapes.profile_clusters(spark, data_dir)
    assert collect_tuples(clusters_df, "cluster", "distance", "peak_hour") == [
        (0, 0, 23)
    ] * len(devices)
    assert collect_tuples(shapes.odd_day_scores(spark, data_dir), "score") == [
        (0,)
    ] * len(devices)
    assert shapes.similar_meters(spark, data_dir).count() == len(devices) * (
        len(devices) - 1
    )


def test_forecasts_cover_every_meter_with_enough_history(spark, data_dir):
    hourly = hourly_usages(data_dir)
    training_usage = hourly[hourly["hour"] < CUTOFF].groupby("device_id")["usage"]
    result = as_pandas(forecast.usage_forecast(spark, data_dir))
    result["hour"] = result["hour"].dt.tz_convert(None)
    hours = [CUTOFF + timedelta(hours=step) for step in range(72)]
    eligible_devices = [
        device for device, count in training_usage.size().items() if count >= 48
    ]
    expected_keys = [(device, hour) for device in eligible_devices for hour in hours]
    assert sorted(zip(result["device_id"], result["hour"])) == expected_keys
    assert np.isfinite(result["forecast"]).all() and (result["forecast"] >= 0).all()
    assert np.allclose(result["baseline"], training_usage.mean()[result["device_id"]])
    joined = result.merge(hourly, "left", ["device_id", "hour"])
    assert np.array_equal(joined["actual"], joined["usage"], equal_nan=True)


def test_forecasts_outperform_mean_baseline(spark, medium_dir):
    result = as_pandas(forecast.usage_forecast(spark, medium_dir)).dropna()
    mae = result[["forecast", "baseline"]].sub(result["actual"], axis=0).abs().mean()
    assert mae["forecast"] <= 0.7 * mae["baseline"]


def test_learned_limits_outperform_global_limit(spark, medium_dir):
    hourly = hourly_usages(medium_dir)
    limits = as_pandas(forecast.learned_alert_limits(spark, medium_dir))
    holdout = hourly[hourly["hour"] >= CUTOFF].merge(
        limits, on=["device_id", "hour_of_day"]
    )

    def pinball_loss(limit):
        return np.maximum(
            0.95 * (holdout["usage"] - limit), 0.05 * (limit - holdout["usage"])
        ).sum()

    assert (limits.groupby("device_id").size() == 24).all()
    assert limits["tested"].sum() == len(holdout)
    assert limits["exceeded"].sum() == (holdout["usage"] > holdout["high_limit"]).sum()
    assert 0.02 <= limits["exceeded"].sum() / len(holdout) <= 0.1
    global_limit = hourly["usage"][hourly["hour"] < CUTOFF].quantile(0.95)
    assert pinball_loss(holdout["high_limit"]) <= 0.6 * pinball_loss(global_limit)


@pytest.mark.parametrize(
    "job, learned",
    [
        (forecast.usage_forecast, "forecast"),
        (forecast.learned_alert_limits, "high_limit"),
    ],
)
def test_usage_after_cutoff_does_not_leak_into_training(spark, tmp_path, job, learned):
    def fit_predict(holdout_reading):
        history = [stored("a", at(hours=hour), hour % 7) for hour in range(0, 144, 2)]
        history += [
            stored("a", at(hours=hour), holdout_reading) for hour in range(144, 200)
        ]
        data_dir = write_tables(
            tmp_path / str(holdout_reading), warehouse_readings=history
        )
        return collect_tuples(
            job(spark, data_dir, cutoff=at(hours=144)).dropna(subset=[learned]), learned
        )

    assert fit_predict(0) == fit_predict(1000) != []


def test_device_types_are_predicted_without_label_leakage(
    spark, medium_dir, fleet, tmp_path
):
    result = as_pandas(
        device_type.device_type_model(spark, medium_dir, f"{tmp_path}/out")
    )
    labelled = result.dropna().sort_values("device_id")
    assert (
        len(labelled) >= 50
        and (labelled["predicted"] == labelled["label"]).mean() >= 0.9
    )

    device, label, probability, _ = labelled.iloc[0]
    flipped_label = {
        "water_meter": "electricity_meter",
        "electricity_meter": "water_meter",
    }[label]
    fleet["meter_registry"].append(
        entry(-1, device, at(days=999), device_type=flipped_label)
    )
    for row in fleet["warehouse_readings"]:
        row.update(unit=None, device_type=None)
    rerun_df = device_type.device_type_model(spark, write_tables(tmp_path, **fleet))
    assert rerun_df.where(F.col("device_id") == device).first()[1:3] == (
        flipped_label,
        probability,
    )

    is_water = LogisticModel.load(spark, f"{tmp_path}/out/model").probability() >= 0.5
    features_df = device_type.build_device_features(read_history(spark, medium_dir))
    scored = labelled.merge(as_pandas(features_df.withColumn("is_water", is_water)))
    assert (scored["is_water"] == (scored["label"] == "water_meter")).mean() >= 0.9


def test_fault_risk_meets_auc_target(spark, large_dir):
    result = as_pandas(fault_risk.fault_risk_model(spark, large_dir)).dropna()
    assert (
        len(result) >= 200
    ), "with fewer visits, a handful of wrong findings decides the outcome"
    faulty, healthy = (
        result["risk"][result["faulty"] == value].to_numpy() for value in (True, False)
    )
    assert (np.sign(faulty[:, None] - healthy).mean() + 1) / 2 >= 0.7


def test_fault_risk_ignores_future_findings_and_readings(
    spark, medium_dir, fleet, tmp_path
):
    last_inspected_at = {}
    for inspection in sorted(
        fleet["meter_inspections"], key=lambda row: row["inspected_at"]
    ):
        last_inspected_at[inspection["device_id"]] = inspection[
            "inspected_at"
        ].timestamp()
        if inspection["inspected_at"] >= TRAINING_CUTOFF:
            inspection["finding"] = "leak"
    for row in fleet["warehouse_readings"]:
        if (row["ingest_time"] or 0) >= last_inspected_at.get(row["device_id"], 0):
            row["reading"] = 999
    data_dirs = (medium_dir, write_tables(tmp_path, **fleet))
    risk_dfs = (
        fault_risk.fault_risk_model(spark, path).drop("faulty") for path in data_dirs
    )
    assert_same_table(*(df.toArrow() for df in risk_dfs))


def test_classifiers_score_all_eligible_rows_in_edge_case_data(spark, awkward_dir):
    inspections = pq.read_table(f"{awkward_dir}/meter_inspections.parquet").to_pylist()
    holdout = [row for row in inspections if row["inspected_at"] >= TRAINING_CUTOFF]
    risks_df = fault_risk.fault_risk_model(spark, awkward_dir).where(
        "risk between 0 and 1"
    )
    assert collect_tuples(risks_df, "inspection_id", "faulty") == sorted(
        (row["inspection_id"], row["finding"] and row["finding"] != "ok")
        for row in holdout
    )
    sql = "WITH {{measurements}} SELECT device_id FROM used GROUP BY ALL HAVING count(*) >= 48"
    predictions_df = device_type.device_type_model(spark, awkward_dir)
    predictions_df = predictions_df.where("water_probability between 0 and 1")
    assert_same_table(
        predictions_df.select("device_id").toArrow(), run_sql(awkward_dir, sql)
    )


def test_attribution_recovers_masked_device_ids(spark, fleet, tmp_path):
    true_ids = {}
    for row in fleet["warehouse_readings"][:700]:
        if row["ingest_time"] and row["device_id"] not in (None, "unknown"):
            true_ids[row["ingest_time"]], row["device_id"] = row["device_id"], "unknown"
    result = attribution.unknown_id_attribution(
        spark, write_tables(tmp_path, **fleet)
    ).collect()
    assert len(result) == sum(
        row["device_id"] == "unknown" for row in fleet["warehouse_readings"]
    )
    predictions = [
        row for row in result if row.ingest_time in true_ids and row.device_id
    ]
    num_correct = sum(row.device_id == true_ids[row.ingest_time] for row in predictions)
    assert num_correct >= 0.97 * len(predictions) and num_correct >= 0.85 * len(
        true_ids
    )


def test_battery_level_disambiguates_meters_on_same_schedule(strained):
    batteries = {"a": 20, "b": 50, "c": 80}
    history = [
        stored("unknown" if hour == 12 else device, at(hours=hour), 1, battery=battery)
        for device, battery in batteries.items()
        for hour in range(30)
    ]
    history.append(stored("unknown", at(hours=12, minutes=20), 1, battery=None))
    registry = [
        entry(number, device, period_s=3600) for number, device in enumerate(batteries)
    ]
    result_df = attribution.attribute_unknown_readings(
        make_df(strained, "warehouse_readings", history),
        make_df(strained, "meter_registry", registry),
    )
    assert collect_tuples(result_df, "device_id", "battery") == [
        (None, None),
        *batteries.items(),
    ]


def test_outlier_timestamp_adds_expected_reports_only_for_its_day(spark):
    unknown_times = [
        at(hours=3, seconds=-4),
        at(hours=4, seconds=4),
        at(days=-9000),
        at(days=9000),
    ]
    known_rows = [stored("a", at(hours=hour), 5) for hour in (0, 1, 2, 5, 6)]
    history_df = make_df(
        spark,
        "warehouse_readings",
        known_rows + [stored("unknown", t, 7) for t in unknown_times],
    )
    registry_df = make_df(spark, "meter_registry", [entry(1, "a", period_s=3600)])
    unknown_df = spark.createDataFrame(pa.table({"time": unknown_times}))
    report_times = collect_tuples(
        attribution.build_expected_reports(history_df, registry_df, unknown_df), "time"
    )
    assert report_times == [
        (at(days=-9000),),
        (at(hours=3),),
        (at(hours=4),),
        (at(days=9000),),
    ]
    assert (
        collect_tuples(
            attribution.attribute_unknown_readings(history_df, registry_df), "device_id"
        )
        == [("a",)] * 4
    )
