"""Tests for the training queries, evaluated on the held-out season against a team win-rate baseline."""

import math

import numpy as np
import pytest
from pytest import approx

from hoopcast.queries import saved_models, training
from tests import brute_force, sample_tables
from tests.brute_force import brier, to_sorted_tuples, win_share_brier
from tests.comparison import run_sql

EXAMPLE_COLUMNS = ["game_id", "team1", "team2", "outcome"]


@pytest.fixture(scope="module")
def examples(league_dir):
    return brute_force.examples(league_dir)


@pytest.fixture(scope="module")
def validation(examples):
    return examples[examples.split_name == "val"]


@pytest.fixture(scope="module")
def baseline(examples):
    return win_share_brier(examples, examples.season.max())


@pytest.mark.parametrize(
    "query",
    [
        training.train_neural_net,
        training.train_logistic,
        training.train_binary_classifier,
    ],
)
def test_model_beats_the_baseline(spark, league_dir, validation, baseline, query):
    scored = query(spark, league_dir).toPandas()
    assert to_sorted_tuples(
        scored, [*EXAMPLE_COLUMNS, "score_diff"]
    ) == to_sorted_tuples(validation, [*EXAMPLE_COLUMNS, "score_diff"])
    assert scored.pred.between(0, 1).all() and brier(scored) <= baseline
    assert (scored.groupby(["team1", "team2", "score_diff"]).pred.nunique() == 1).all()
    assert all(
        scored.groupby([team_col, "score_diff"]).pred.nunique().max() > 1
        for team_col in ("team1", "team2")
    )


def test_models_learn_from_team_ids_only(spark, league_dir, validation, baseline):
    by_model = dict(
        list(
            training.train_without_margin(spark, league_dir)
            .toPandas()
            .groupby("model_name")
        )
    )
    assert set(by_model) == {"neural_network", "log_reg"}
    for scored in by_model.values():
        assert to_sorted_tuples(scored, EXAMPLE_COLUMNS) == to_sorted_tuples(
            validation, EXAMPLE_COLUMNS
        )
        assert (scored.groupby(["team1", "team2"]).pred.nunique() == 1).all() and brier(
            scored
        ) <= baseline


@pytest.mark.parametrize("tables", ["league_dir", "data_dir"])
def test_full_run_compares_three_different_models(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    comparison = training.full_run(spark, input_dir).toPandas()
    examples = brute_force.examples(input_dir)
    n_teams = len(
        run_sql(
            input_dir, "SELECT w_team_id FROM games UNION SELECT l_team_id FROM games"
        ).drop_null()
    )
    expected_counts = (
        *examples.split_name.value_counts()[["train", "val"]],
        math.comb(n_teams, 2),
    )
    assert (
        to_sorted_tuples(comparison, ["n_train", "n_val", "n_matchups"])
        == [expected_counts] * 3
    )
    assert comparison.brier.nunique() == 3
    assert (comparison.brier <= win_share_brier(examples, examples.season.max())).all()


def test_history_records_every_epoch_and_train_loss_decreases(spark, league_dir):
    history = (
        training.training_history(spark, league_dir).toPandas().sort_values("epoch_no")
    )
    assert list(history.epoch_no) == list(range(1, len(history) + 1))
    assert (
        history.train_loss.iloc[-1] < history.train_loss.iloc[0]
        and history.learning_rate.iloc[0] == 0.001
    )
    assert (
        history.is_best
        == (history.val_loss < history.val_loss.cummin().shift(fill_value=np.inf))
    ).all()
    assert len(history) == 30 or not history.is_best.iloc[-7:].any()


def test_resumed_training_losses_match_uninterrupted_run(
    spark, league_dir, examples, validation
):
    epochs = (
        training.resume_training(spark, league_dir).toPandas().sort_values("epoch_no")
    )
    assert list(epochs.after_restart) == [False, False, True, True]
    assert set(epochs.n_examples) == {len(examples) - len(validation)}
    assert list(epochs.resumed_loss) == list(epochs.straight_loss)
    assert epochs.resumed_loss.nunique() == 4 and epochs.resumed_loss.min() < 0.25


def test_tuning_selects_config_with_lowest_brier_score(spark, league_dir, baseline):
    configs = training.tune_neural_net(spark, league_dir).toPandas()
    assert (
        sorted(configs.config_no) == [1, 2, 3, 4]
        and configs.best_epoch.between(1, 20).all()
    )
    assert (
        list(configs.brier[configs.chosen]) == [configs.brier.min()]
        and configs.brier.min() <= baseline
    )


def test_backtest_predicts_last_three_seasons(spark, league_dir, examples):
    by_season = dict(
        list(
            training.walk_forward_validation(spark, league_dir)
            .toPandas()
            .groupby("season")
        )
    )
    assert sorted(by_season) == sorted(examples.season.unique())[-3:]
    for season, scored in by_season.items():
        assert to_sorted_tuples(scored, EXAMPLE_COLUMNS) == to_sorted_tuples(
            examples[examples.season == season], EXAMPLE_COLUMNS
        )
        assert brier(scored) <= win_share_brier(examples, season) + 0.02


def test_warm_start_improves_on_the_saved_model(
    spark, league_dir, validation, baseline
):
    scored = training.warm_start_model(spark, league_dir).toPandas()
    leak_report = (
        run_sql(league_dir, saved_models.MARGIN_LEAK_REPORT_SQL)
        .to_pandas()
        .set_index(["model_name", "margin_mode"])
    )
    assert to_sorted_tuples(scored, EXAMPLE_COLUMNS) == to_sorted_tuples(
        validation, EXAMPLE_COLUMNS
    )
    assert brier(scored, "start_pred") == approx(
        leak_report.brier["log_reg", "truncated"]
    )
    assert brier(scored) <= min(brier(scored, "start_pred"), baseline)


def test_exported_embeddings_cover_the_training_teams(spark, odd_dir):
    exported = training.export_trained_embeddings(spark, odd_dir).toPandas()
    assert exported.model_name.nunique() == 3 and set(exported.team_name) == {
        " Nine ",
        None,
    }
    for _, teams in exported.groupby("model_name"):
        assert sorted(teams.team_id) == sorted(sample_tables.TEAMS)
        assert teams[["pc1", "pc2"]].to_numpy() == approx(
            brute_force.principal_components(np.stack(teams.embedding))[0]
        )


def test_single_season_fails_training_and_returns_empty_backtest(
    spark, odd_games, tmp_path
):
    odd_games.where("season = 2020").write.parquet(str(tmp_path / "games.parquet"))
    for query in (training.train_logistic, training.train_without_margin):
        with pytest.raises(
            ValueError, match="at least two seasons, but found only 2020"
        ):
            query(spark, str(tmp_path))
    assert training.walk_forward_validation(spark, str(tmp_path)).isEmpty()
