"""Tests that models beat naive baselines on held-out data, avoid data leakage, and handle empty input."""

from __future__ import annotations

import numpy as np
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    BREAK_IN,
    PING,
    alarm,
    assert_same_rows,
    at,
    make_event,
    rows,
    run_sql,
    write_source,
)
from watchdesk.models import queries
from watchdesk.models.features import FEATURES, alarm_traits
from watchdesk.models.predictions import TRAINING_END, DispatchModel
from watchdesk.plans.star import build_archive_star
from watchdesk.sqlfiles import load_statement


@pytest.fixture(scope="module")
def training_alarms(sample_dir):
    alarms = run_sql(load_statement("raw_alarms"), sample_dir).to_pandas()
    return alarms[alarms.created < TRAINING_END]


def test_dispatch_scores_meet_auc_threshold_and_match_saved_model(
    spark, sample_dir, tmp_path
):
    star = build_archive_star(spark, sample_dir)
    model_dir = str(tmp_path / "model")
    result_df = DispatchModel().fit_and_score(star, model_dir)
    predictions = result_df.toPandas()
    positive_scores, negative_scores = (
        predictions.dispatch_score[predictions.was_dispatched == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75
    assert predictions.dispatch_score.between(0, 1).all()
    assert rows(DispatchModel().score(star, model_dir, TRAINING_END)) == rows(result_df)


def test_outcome_model_beats_majority_class_baseline(
    spark, sample_dir, training_alarms
):
    predictions = queries.predict_alarm_outcome(spark, sample_dir).toPandas()
    labeled = predictions.dropna()
    majority_class = training_alarms.result_code.mode()[0]
    assert (labeled.predicted_code == labeled.result_code).mean() >= (
        labeled.result_code == majority_class
    ).mean() + 0.1
    assert predictions.predicted_code.isin(training_alarms.result_code.dropna()).all()


def test_handling_time_model_beats_median_baseline(spark, sample_dir, training_alarms):
    elapsed = (training_alarms.closed_at - training_alarms.created).dt.total_seconds()
    predictions = queries.predict_handling_time(spark, sample_dir).toPandas()

    def mean_absolute_log_error(predicted):
        return (
            (np.log1p(predicted) - np.log1p(predictions.handling_seconds)).abs().mean()
        )

    assert mean_absolute_log_error(
        predictions.predicted_seconds
    ) <= 0.9 * mean_absolute_log_error(elapsed[elapsed >= 0].median())
    assert (predictions.predicted_seconds >= 0).all()


def test_alarm_features_have_no_target_leakage(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["alarm"] = [
        (*row[:4], row[4] and at("2025-01-01"), None, None, 99)
        for row in tables["alarm"]
    ]
    original_df, modified_df = (
        alarm_traits(build_archive_star(spark, source_dir))
        for source_dir in (awkward_dir, write_source(tmp_path, **tables))
    )
    assert rows(original_df, "alarm_id", *FEATURES) == rows(
        modified_df, "alarm_id", *FEATURES
    )
    assert (
        original_df.count() == build_archive_star(spark, awkward_dir).alarms().count()
    )


def test_signal_features_distinguish_small_and_large_counts(spark, tmp_path):
    links = [(event_id, count) for count in (5, 150) for event_id in range(count)]
    events = [
        make_event(event_id, "2019-01-01", code=BREAK_IN if event_id % 5 else PING)
        for event_id in range(150)
    ]
    alarms = [alarm(count, "2019-01-01") for count in (0, 5, 150)]
    features_df = alarm_traits(
        build_archive_star(
            spark,
            write_source(tmp_path, alarm=alarms, event_data=events, alarm_event=links),
        )
    )
    assert np.allclose(
        np.expm1(rows(features_df, "log_signals", "log_alarm_signals")),
        [(0, 0), (5, 4), (150, 120)],
    )


@pytest.mark.parametrize(
    "query, untrained, one_sided",
    [
        (queries.predict_dispatch, 0.0, 1.0),
        (queries.predict_alarm_outcome, None, -3),
        (queries.predict_handling_time, 0.0, pytest.approx(60)),
    ],
    ids=["dispatch", "outcome", "handling"],
)
def test_empty_or_single_label_training_data_gives_constant_predictions(
    spark, tmp_path, query, untrained, one_sided
):
    holdout_alarms = [
        alarm(8, "2019-01-01", (None, None), seconds=-5, result=None),
        alarm(9, "2019-06-01 12:00"),
    ]
    train_alarms = [
        alarm(i, f"2018-01-01 {i:02}:00", sent=at("2018-01-02"), result=-3)
        for i in (1, 12)
    ]
    for name, alarms, expected in (
        ("none", holdout_alarms, untrained),
        ("alike", train_alarms + holdout_alarms, one_sided),
    ):
        predictions_df = query(spark, write_source(tmp_path / name, alarm=alarms))
        assert rows(predictions_df, "alarm_id", predictions_df.columns[-1]) == [
            (8, expected),
            (9, expected),
        ]


@pytest.mark.parametrize("objects", [0, 3])
def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path, objects):
    events = [
        make_event(i, "2019-01-01", (1, i // 20)) for i in range(20 * objects + 19)
    ]
    clustered_df = queries.cluster_objects(
        spark, write_source(tmp_path, event_data=events)
    )
    assert (
        rows(clustered_df, "events", "cluster_no", "distance")
        == [(20, 0, 0.0)] * objects
    )


def test_forecast_has_no_lookahead_leakage(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["event_data"] += [
        make_event(5000 + i, f"2019-12-{4 + i % 28:02}") for i in range(500)
    ]
    original_df = queries.forecast_daily_events(spark, awkward_dir)
    modified_df = queries.forecast_daily_events(spark, write_source(tmp_path, **tables))
    assert_same_rows(rows(modified_df.drop("events")), rows(original_df.drop("events")))
