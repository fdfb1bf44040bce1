"""Tests that evaluate the models on held-out rides."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kickstand import clean
from kickstand.models import (
    anomalies,
    demand,
    destinations,
    duration,
    rider_class,
    segments,
)
from kickstand.schema import DESTINATION, MINUTES, ORIGIN
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load, table_path
from kickstand.sources.scratch import materialize
from tests.building import make_df, ride, make_trips_df, values
from tests.comparing import run_reference_sql


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def cleaned(sample_dir):
    return run_reference_sql(sample_dir, "clean_trips").to_pandas()


@pytest.fixture(scope="module")
def training(cleaned):
    return cleaned[cleaned["started_at"].dt.day % 5 != 0]


def test_rider_class_model_meets_auc_and_calibration_thresholds(
    spark, sample_dir, cleaned, training
):
    scored = rider_class.rider_class_model(spark, sample_dir).toPandas()
    held_out = cleaned.drop(training.index)
    assert len(scored) == held_out["member_casual"].isin(["member", "casual"]).sum()
    is_casual = scored["member_casual"] == "casual"
    probability = scored["casual_probability"]
    roc_auc = (probability.rank()[is_casual].mean() - (is_casual.sum() + 1) / 2) / sum(
        ~is_casual
    )
    assert roc_auc > 0.85
    assert probability.mean() == pytest.approx(is_casual.mean(), abs=0.02)


def test_probabilities_are_independent_of_held_out_labels_and_row_order(
    spark, odd_dir, tmp_path
):
    is_held_out_member = (F.dayofmonth("started_at") % 5 == 0) & (
        F.col("member_casual") == "member"
    )
    new_label = F.when(is_held_out_member, "casual").otherwise(F.col("member_casual"))
    relabelled_df = load(spark, odd_dir, "trips").withColumn("member_casual", new_label)
    relabelled_df.repartition(3).write.parquet(table_path(tmp_path, "trips"))
    before, after = (
        values(
            rider_class.rider_class_model(spark, folder),
            "ride_id",
            "casual_probability",
        )
        for folder in (odd_dir, str(tmp_path))
    )
    assert before == after
    assert all(0 < probability < 1 for _, probability in before)


def test_casual_commuters_rank_as_most_likely_to_convert(spark):
    commute = ride(start="2023-01-03 08:00", start_station_name="Office")
    leisure_ride = ride(
        start="2023-01-07 14:00", start_station_name="Beach", member_casual="casual"
    )
    rides = (
        [commute] * 40
        + [commute | {"member_casual": "casual"}] * 8
        + [leisure_ride] * 30
    )
    cleaned = clean(make_trips_df(spark, *rides))
    ranked = rider_class.rank_likely_converts(
        cleaned, rider_class.RiderClassModel.train(cleaned)
    )
    columns = ("target_rank", ORIGIN, "start_hour", "casual_rides", "member_like_rides")
    assert values(ranked, *columns) == [(1, "Office", 8, 8, 8), (2, "Beach", 14, 30, 0)]


def test_training_ride_is_scored_without_target_leakage(spark, odd_dir):
    single_ride_df = clean(make_trips_df(spark, ride(start_station_name="Lonely")))
    model = rider_class.RiderClassModel.train(
        load_cleaned(spark, odd_dir).union(single_ride_df)
    )
    unseen_df = single_ride_df.withColumn(ORIGIN, F.lit("Unseen"))
    scored = (
        model.predict(single_ride_df, trained_on=True),
        model.predict(unseen_df),
        model.predict(single_ride_df),
    )
    leave_one_out_score, unseen_score, leaked_score = (
        values(rides, "casual_probability") for rides in scored
    )
    assert leave_one_out_score == unseen_score != leaked_score


def test_duration_model_beats_median_baseline(spark, sample_dir, cleaned, training):
    predictions = duration.ride_duration_model(spark, sample_dir).toPandas()
    assert len(predictions) == len(cleaned) - len(training)
    actual = predictions[MINUTES].astype(float)
    baseline_error = (actual - training[MINUTES].astype(float).median()).abs().median()
    assert (
        actual - predictions["predicted_minutes"]
    ).abs().median() < 0.4 * baseline_error


def test_durations_are_predicted_for_edge_case_rides_without_end_time(spark, odd_dir):
    cleaned = load_cleaned(spark, odd_dir)
    in_progress_df = cleaned.drop("ended_at", "end_hour", MINUTES)
    predictions = duration.predict_durations(
        in_progress_df, duration.train_duration_model(cleaned)
    )
    assert all(
        0 < minutes < 1440 for minutes in values(predictions, "predicted_minutes")
    )


def test_destination_model_beats_top_three_popularity_baseline(
    spark, sample_dir, cleaned, training
):
    predictions = destinations.predict_end_station(spark, sample_dir).toPandas()
    assert len(predictions) == len(cleaned) - len(training)
    top_three = predictions[["guess_1", "guess_2", "guess_3"]]
    assert (top_three.nunique(axis=1) == 3).all()
    assert set(top_three.stack()) <= set(training[DESTINATION])
    baseline_accuracy = (
        predictions[DESTINATION]
        .isin(training[DESTINATION].value_counts().index[:3])
        .mean()
    )
    assert (
        top_three.eq(predictions[DESTINATION], axis=0).any(axis=1).mean()
        > 1.7 * baseline_accuracy
    )


def test_unseen_origin_falls_back_to_known_destinations(spark):
    train_df = clean(make_trips_df(spark, ride(), ride(), ride(end_station_name="Ash")))
    unseen_df = clean(
        make_trips_df(spark, ride(start_station_name="New", start_lat=None))
    )
    predictions = destinations.DestinationModel.train(train_df).predict(unseen_df)
    assert values(predictions, "guess_1", "guess_2", "guess_3") == [
        ("Elm St", "Ash", None)
    ]


def test_station_segments_have_low_inertia_and_are_deterministic(
    spark, sample_dir, cleaned
):
    result = segments.station_segments(spark, sample_dir)
    actual = result.toPandas().set_index(ORIGIN)
    ride_counts = cleaned.groupby(ORIGIN).size()
    assert actual["rides"].to_dict() == ride_counts[ride_counts >= 20].to_dict()
    features = pd.get_dummies(cleaned["start_hour"] // 4).assign(
        weekend=cleaned["started_at"].dt.weekday >= 5,
        casual=cleaned["member_casual"] == "casual",
    )
    profiles = features.groupby(cleaned[ORIGIN]).mean().loc[actual.index]
    centroids = profiles.groupby(actual["segment"]).mean()
    assert list(centroids.sort_values("casual").index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(actual["distance"]) == pytest.approx(list(distances.min(axis=1)))
    assert (actual["distance"] ** 2).sum() < 0.35 * profiles.var(ddof=0).sum() * len(
        actual
    )

    shuffled = segments.profile_stations(load_cleaned(spark, sample_dir)).repartition(5)
    assert values(segments.segment_stations(shuffled)) == values(result)


@pytest.mark.parametrize("hours", [(1,), (1, 1, 5), (1, 5, 9, 13, 13, 13)])
def test_segment_count_is_limited_by_distinct_profiles(spark, hours):
    rides = (
        ride(start=f"2023-01-03 {hour:02}:00", start_station_name=f"Dock {dock_number}")
        for dock_number, hour in enumerate(hours)
    )
    profiles = segments.profile_stations(
        clean(make_trips_df(spark, *rides)), min_rides=1
    )
    actual = set(values(segments.segment_stations(profiles), "segment", "distance"))
    assert actual == {(segment, 0.0) for segment in range(len(set(hours)))}


def test_four_barely_distinct_profiles_give_four_segments(spark):
    def make_profile(dock_number, casual_share, night_share=0.0):
        return (
            f"Dock {dock_number}",
            20,
            night_share,
            0.0,
            1 - night_share,
            0.0,
            0.0,
            0.0,
            night_share,
            casual_share,
        )

    rows = [make_profile(n, 0.0) for n in range(50)]
    rows += [
        make_profile(50, 0.001),
        make_profile(51, 0.05),
        make_profile(52, 1.0, night_share=1.0),
    ]
    ddl = f"{ORIGIN} string, rides long, " + ", ".join(
        f"{x} double" for x in segments.PROFILE_COLUMNS
    )
    actual = values(segments.segment_stations(make_df(spark, ddl, rows)), "segment")
    assert actual == [0] * 50 + [1, 2, 3]


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(spark, data_root):
    cutoff = date(2023, 7, 18)
    cleaned = load_cleaned(spark, str(data_root / "sf0.1"))
    daily_counts_df = cleaned.groupBy(ORIGIN, F.col("started_at").cast("date")).count()
    counts = {(station, day): rides for station, day, rides in values(daily_counts_df)}
    forecast_rows = values(demand.forecast_departures(cleaned, cutoff))
    model_error = naive_error = 0
    for station, day, actual, forecast in forecast_rows:
        assert actual == counts.get((station, day), 0) and forecast >= 0
        baseline_day = cutoff + timedelta(days=(day - cutoff).days % 7 - 7)
        model_error += abs(forecast - actual)
        naive_error += abs(counts.get((station, baseline_day), 0) - actual)
    assert model_error < naive_error
    assert len(forecast_rows) == 14 * len({row[0] for row in forecast_rows})
    assert sum(row[3] for row in forecast_rows) == pytest.approx(
        sum(row[2] for row in forecast_rows), rel=0.2
    )

    history_only_forecast = demand.forecast_departures(
        cleaned.where(F.col("started_at") < cutoff), cutoff
    )
    assert [row[3] for row in values(history_only_forecast)] == [
        row[3] for row in forecast_rows
    ]


def test_forecast_adapts_to_recent_demand_increase(spark):
    cutoff = date(2023, 5, 1)
    counts_by_days_ago = {
        days_ago: 20 if days_ago <= 12 else 10 for days_ago in range(1, 85)
    }
    rides = (
        ride(start=f"{cutoff - timedelta(days=days_ago)} 10:00")
        for days_ago, count in counts_by_days_ago.items()
        for _ in range(count)
    )
    forecast = demand.forecast_departures(clean(make_trips_df(spark, *rides)), cutoff)
    assert np.mean(values(forecast, "forecast_rides")) == pytest.approx(20, rel=0.1)


def test_injected_anomalies_are_flagged_with_expected_reason(spark, sample_dir):
    valid_coords = {
        "start_lat": 43.33,
        "start_lng": -34.42,
        "end_lat": 43.34,
        "end_lng": -34.43,
    }
    cases = {
        None: {},
        "duration": {"minutes": 90 * 24 * 60 + 10, "end_station_name": "Oak St"},
        "speed": {"minutes": 1.1, "end_lat": 43.45},
        "start_position": {"start_lat": 0.0, "start_lng": 0.0},
        "bike_and_rider": {"rideable_type": "tandem"},
        "service_name": {"end_station_name": "Elm - test*"},
    }
    rides = make_trips_df(
        spark,
        *(
            ride(reason, **valid_coords | overrides)
            for reason, overrides in cases.items()
        ),
    )
    norms = anomalies.Norms.learn(load_cleaned(spark, sample_dir))
    reasons = values(
        anomalies.score_anomalies(clean(rides), norms), "ride_id", "reason"
    )
    assert dict(reasons) == {reason: reason for reason in cases}


@pytest.mark.parametrize("share", [0.001, 0.01, 0.05])
def test_anomaly_detection_is_robust_to_training_contamination(
    spark, sample_dir, share
):
    # Synthetic faults, all injected into the same dataset. Each affects `share` of the rides.
    faults = {
        "no fix": {"start_lat": F.lit(0.0), "start_lng": F.lit(0.0)},
        "wrong sign": {"start_lng": -F.col("start_lng"), "end_lng": -F.col("end_lng")},
        "left out for hours": {"ended_at": F.expr("started_at + INTERVAL 15 HOURS")},
        "backwards": {"ended_at": F.expr("ended_at - INTERVAL 2 DAYS")},
        "on a van": {"end_lat": F.col("start_lat") + 0.5, DESTINATION: F.lit("Far")},
        "unknown bike": {"rideable_type": F.lit("tandem")},
        "test site": {"end_station_name": F.lit("Elm - test*")},
    }
    rides = load_cleaned(spark, sample_dir)
    rides = rides.withColumn(
        "lot", F.floor(F.pmod(F.xxhash64("ride_id"), 10**6) / 10**6 / share)
    )
    for bucket, (fault, overrides) in enumerate(faults.items()):
        overrides, in_bucket = {**overrides, "ride_id": F.lit(fault)}, F.col(
            "lot"
        ) == bucket
        corrupted_columns = {
            name: F.when(in_bucket, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
        rides = rides.withColumns(corrupted_columns)
    rides = materialize(rides)
    scored = anomalies.score_anomalies(rides, anomalies.Norms.learn(rides)).toPandas()
    is_injected = scored["ride_id"].isin(faults)
    recall_by_fault = scored[is_injected].groupby("ride_id")["is_anomaly"].mean()
    assert len(recall_by_fault) == len(faults) and recall_by_fault.min() >= 0.9
    assert 0 < scored[~is_injected]["is_anomaly"].mean() < 0.02
