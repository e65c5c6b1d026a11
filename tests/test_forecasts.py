"""Tests that compare the box score model, refitted submission and tournament odds against brute-force references."""

import json
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from hoopcast.cli import main
from hoopcast.models.tournament import seed_teams, tournament_odds
from hoopcast.queries import forecasts
from hoopcast.queries.sql_parts import PAIRS_CTE, PLAYING_TEAMS_CTE, predictions
from hoopcast.sources.saved_models import read_models
from tests import brute_force
from tests.comparison import run_sql


def test_box_score_model_converges_to_reference_solution(spark, any_dir):
    form = (
        run_sql(any_dir, forecasts.PREGAME_FORM_SQL)
        .to_pandas()
        .set_index(["season", "day_num", "team_id"])
    )
    games = run_sql(
        any_dir,
        "SELECT game_id, season, day_num, w_team_id, l_team_id, w_score, l_score FROM games",
    )
    games = games.drop_null().to_pandas()
    winners, losers = (
        form.drop(columns="n_games")
        .loc[list(zip(games.season, games.day_num, games[team_col]))]
        .to_numpy()
        for team_col in ("w_team_id", "l_team_id")
    )
    feature_diffs = np.nan_to_num(winners - losers)
    is_train = (games.season < games.season.max()).to_numpy()
    scales = np.sqrt((feature_diffs[is_train] ** 2).mean(axis=0))
    feature_diffs /= np.where(scales > 1e-12, scales, 1)
    weights = brute_force.fit_ridge_logistic(
        feature_diffs[is_train], np.ones(is_train.sum()), np.zeros(11)
    )
    expected = sorted(
        zip(
            games.game_id[~is_train],
            1 / (1 + np.exp(-feature_diffs[~is_train] @ weights)),
        )
    )
    actual = sorted(
        forecasts.fit_box_score_model(spark, any_dir)
        .select("game_id", "pred")
        .collect()
    )
    assert np.array(actual) == approx(np.array(expected), abs=1e-8)


def test_box_score_model_predicts_one_half_without_training_data(
    spark, odd_games, tmp_path
):
    odd_games.where("season = 2020").write.parquet(str(tmp_path / "games.parquet"))
    assert {
        row.pred
        for row in forecasts.fit_box_score_model(spark, str(tmp_path)).collect()
    } == {0.5}


def test_refit_includes_latest_season_and_writes_one_sorted_file(
    spark, league_dir, tmp_path
):
    main(
        [
            "refit",
            f"{league_dir}/games.parquet",
            str(tmp_path),
            "--epochs",
            "6",
            "--batch-size",
            "50",
        ]
    )
    (submission_path,), (metadata_path,) = tmp_path.rglob("*.csv"), tmp_path.rglob(
        "training.json"
    )
    lines = [line.split(",") for line in submission_path.read_text().splitlines()[1:]]
    preds = {
        tuple(map(int, matchup_id.split("_")[1:])): float(pred)
        for matchup_id, pred in lines
    }
    assert list(preds) == sorted(preds)
    metadata = json.loads(metadata_path.read_text())
    assert 1 <= metadata["n_epochs"] <= 6 and metadata["batch_size"] == 50

    examples = brute_force.examples(league_dir)
    embeddings = spark.read.parquet(str(Path(metadata_path).parent / "embeddings"))
    assert {row.team_id for row in embeddings.collect()} == set(examples.team1)
    win_rate = examples.groupby("team1").outcome.mean()
    latest = examples[
        (examples.split_name == "val") & (examples.team1 < examples.team2)
    ]
    baseline = latest.assign(
        pred=(1 + latest.team1.map(win_rate) - latest.team2.map(win_rate)) / 2
    )
    refitted = latest.assign(
        pred=[preds[pair] for pair in zip(latest.team1, latest.team2)]
    )
    assert brute_force.brier(refitted) <= brute_force.brier(baseline) + 0.02


def test_tournament_odds_match_round_by_round_reference(spark, odd_dir, odd_games):
    scored = run_sql(
        odd_dir,
        f"WITH {PLAYING_TEAMS_CTE}, {PAIRS_CTE}, {predictions('pairs')} FROM predictions",
    ).to_pylist()
    win_probs = {
        (row["model_name"], row["team1"], row["team2"]): row["pred"] for row in scored
    }
    win_probs |= {
        (model, team2, team1): 1 - pred
        for (model, team1, team2), pred in win_probs.items()
    }
    ranking_sql = f"""WITH {PLAYING_TEAMS_CTE} SELECT team_id FROM appearances WHERE season = 2024
                  GROUP BY team_id ORDER BY avg(won::INT) DESC, team_id"""
    teams = dict(enumerate(run_sql(odd_dir, ranking_sql)["team_id"].to_pylist(), 1))
    bracket = [1]
    while len(bracket) < len(teams):
        bracket = [
            seed
            for top_seed in bracket
            for seed in (top_seed, 2 * len(bracket) + 1 - top_seed)
        ]

    def advance_round(model, slot, opponents):
        round_probs = {
            seed: sum(
                win_probs[model, teams[seed], teams[opp]] * opponents[opp]
                for opp in opponents
            )
            for seed in slot
        }
        return {
            seed: reach_prob * (round_probs[seed] if opponents else 1)
            for seed, reach_prob in slot.items()
        }

    models, expected = read_models(spark, odd_dir), {}
    for name in (model.name for model in models):
        slots = [{seed: 1.0} if seed in teams else {} for seed in bracket]
        for round_no in range(1, len(bracket).bit_length()):
            slots = [
                advance_round(name, a, b) | advance_round(name, b, a)
                for a, b in zip(slots[::2], slots[1::2])
            ]
            expected |= {
                (name, teams[seed], round_no, seed): slot[seed]
                for slot in slots
                for seed in slot
            }
    actual = tournament_odds(
        seed_teams(odd_games.where("season <= 2024")), models, teams_per_block=3
    ).collect()
    assert len(actual) == 3 * 9 * 4 and {
        row[:4]: row.chance for row in actual
    } == approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "query", [forecasts.fit_box_score_model, forecasts.tournament_odds]
)
def test_empty_input_returns_no_forecasts(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
