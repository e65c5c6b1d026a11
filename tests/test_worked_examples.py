"""Tests on small inputs whose expected values can be computed by hand."""

import math

import pytest
from pyspark.sql.functions import desc
from pytest import approx

from hoopcast.functions.matchups import matchup_id
from hoopcast.operators import curves, metrics, teams, training_logs
from hoopcast.operators.examples import MarginScaler
from hoopcast.operators.matchups import all_matchups
from hoopcast.operators.profile import score_distributions
from hoopcast.operators.season_split import SeasonSplit, team_id_bound
from hoopcast.session import create_local_dataframe


@pytest.fixture(scope="module")
def six_games(spark):
    rows = [
        (1, 2022, 1101, 1102, 70, 60),
        (2, 2022, 1103, 1104, 80, 78),
        (3, 2023, 1101, 1103, 65, 61),
        (4, 2023, 1104, 1102, 90, 70),
        (5, 2024, 1102, 1101, 72, 71),
        (6, 2024, 1101, 1105, 88, 58),
    ]
    return create_local_dataframe(
        spark,
        rows,
        "game_id long, season long, w_team_id long, l_team_id long, w_score long, l_score long",
    )


@pytest.fixture(scope="module")
def ten_rows(spark):
    pairs = [
        (1, 0.9),
        (1, 0.85),
        (1, 0.75),
        (1, 0.65),
        (0, 0.65),
        (1, 0.5),
        (0, 0.35),
        (1, 0.25),
        (0, 0.1),
        (0, 0.0),
    ]
    return create_local_dataframe(
        spark,
        [("m", *pair) for pair in pairs],
        "model_name string, outcome int, pred double",
    )


def test_top_teams_are_ranked_by_games_played_then_id(six_games):
    actual = (
        teams.top_teams(six_games, k=3)
        .select("place", "team_id", "record_label")
        .collect()
    )
    assert sorted(actual) == [(1, 1101, "3-1"), (2, 1102, "1-2"), (3, 1103, "1-1")]


def test_margin_histogram(six_games):
    bins = (
        score_distributions(six_games)
        .filter("measure_name = 'margin' AND n_games > 0")
        .collect()
    )
    assert sorted(row.bin_no for row in bins) == [0, 1, 3, 9, 19, 29]
    assert bins[0].mean_value == approx(67 / 6)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("scaled", [margin / math.sqrt(130) for margin in (10, 2, 4, 20, 1, 30)]),
        ("truncated", [0, 0, 0, 1, 0, 2]),
        ("none", [0] * 6),
    ],
)
def test_margin_scaler_is_fit_on_training_seasons_only(six_games, mode, expected):
    rows = (
        SeasonSplit.fit(six_games)
        .examples(six_games, mode)
        .orderBy(desc("outcome"), "game_id")
        .collect()
    )
    assert [row.score_diff for row in rows] == approx(
        expected + [-value for value in expected]
    )


def test_unknown_margin_mode_raises(spark):
    with pytest.raises(ValueError, match="margin mode"):
        MarginScaler().score_diff("rounded")


def test_team_id_bound_excludes_validation_only_team(six_games):
    assert team_id_bound(six_games).collect() == [(1105, 4, 1)]


def test_matchup_ids_order_teams_numerically(spark):
    matchups = all_matchups(
        create_local_dataframe(spark, [(10,), (9,), (100,)], "team_id long")
    )
    assert sorted(row[0] for row in matchups.select(matchup_id(2025)).collect()) == [
        "2025_10_100",
        "2025_9_10",
        "2025_9_100",
    ]


def test_threshold_is_inclusive_for_accuracy_and_exclusive_for_confusion_matrix(
    ten_rows,
):
    assert metrics.final_metrics(ten_rows).first()[1:] == approx(
        (10, 0.1585, 0.8, 0.465175), abs=1e-6
    )
    confusion = metrics.classification_metrics(
        metrics.confusion_matrix(ten_rows)
    ).first()
    assert confusion[1:] == approx((3, 1, 2, 4, 0.7, 0.8, 2 / 3, 8 / 11))
    assert metrics.confusion_matrix(ten_rows, inclusive=True).first()[1:] == (
        3,
        1,
        1,
        5,
    )


def test_roc_curve_and_summary_metrics(ten_rows):
    threshold_counts = curves.count_by_threshold(ten_rows)
    points = (
        curves.roc_curve(threshold_counts)
        .orderBy("point_no")
        .select("fp", "tp")
        .collect()
    )
    assert points == [(0, 0), (0, 1), (0, 3), (1, 4), (1, 5), (2, 5), (2, 6), (4, 6)]
    summary = (
        curves.curve_summary(threshold_counts)
        .select("roc_auc", "mean_precision", "average_precision")
        .first()
    )
    assert tuple(summary) == approx((0.854167, 0.836429, 0.897222), abs=1e-6)


def test_calibration_bins_are_closed_on_the_right(ten_rows):
    counts = dict(
        metrics.calibration_curve(ten_rows).select("bin_no", "n_rows").collect()
    )
    assert counts == {0: 2, 2: 1, 3: 1, 4: 1, 6: 2, 7: 1, 8: 2}


def test_prediction_density(ten_rows):
    first_point = metrics.prediction_density(ten_rows).filter("point_no = 0").first()
    assert (first_point.bandwidth, first_point.density) == approx(
        (0.197857, 0.522303), abs=1e-6
    )


def test_best_epochs_ignores_ties_and_epochs_after_early_stopping(spark):
    losses = [0.30, 0.25, 0.25, 0.26, 0.27, 0.28, 0.29, 0.30, 0.31, 0.20]
    history = create_local_dataframe(
        spark,
        [(1, *epoch) for epoch in enumerate(losses, 1)],
        "run_id long, epoch_no int, val_loss double",
    )
    epochs = training_logs.best_epochs(history).orderBy("epoch_no").collect()
    assert [epoch.epoch_no for epoch in epochs if epoch.is_best] == [1, 2]
    assert (epochs[-1].epoch_no, epochs[-1].is_stop) == (9, True)
