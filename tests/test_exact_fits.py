"""Tests that compare fits with a unique solution against dense linear algebra references."""

import numpy as np
import pytest
from pytest import approx

from hoopcast.functions.probabilities import brier_score, is_evaluable
from hoopcast.models.recalibration import BINS_PER_UNIT, fit_recalibration, recalibrate
from hoopcast.models.strengths import fit_team_strengths
from hoopcast.operators.correlation import pairwise_correlations
from hoopcast.operators.embeddings import project_embeddings
from hoopcast.queries import metrics, saved_models, training
from hoopcast.session import create_local_dataframe
from hoopcast.sources.tables import read_table
from tests import brute_force


def assert_strengths_minimize_loss(games):
    matchups = (
        games.where("w_team_id <> l_team_id")
        .select("w_team_id", "l_team_id")
        .toPandas()
    )
    actual = fit_team_strengths(games).toPandas().sort_values("team_id")
    teams = np.unique(matchups)
    won, lost = (
        matchups[column].to_numpy()[:, None] == teams for column in matchups.columns
    )
    strengths = brute_force.fit_ridge_logistic(
        won * 1.0 - lost, np.ones(len(matchups)), np.zeros(len(teams))
    )
    assert brute_force.to_sorted_tuples(actual, ["team_id", "n_games", "wins"]) == list(
        zip(teams, (won | lost).sum(0), won.sum(0))
    )
    assert actual.rating.to_numpy() == approx(np.exp(strengths), rel=2e-7)


def test_team_strengths(spark, any_dir):
    assert_strengths_minimize_loss(read_table(spark, any_dir, "games"))


def test_team_strengths_above_broadcast_threshold(odd_games, monkeypatch):
    monkeypatch.setattr("hoopcast.models.strengths.MAX_BROADCAST_TEAMS", 3)
    assert_strengths_minimize_loss(odd_games)


def test_team_strengths_with_unbeaten_team_win_chain_and_disconnected_leagues(spark):
    results = (
        [(1, 2)] * 900
        + [(k, k + 1) for k in range(2, 12) for _ in range(20)]
        + [(50, 51)] * 70
        + [(51, 50)] * 30
    )
    assert_strengths_minimize_loss(
        create_local_dataframe(spark, results, "w_team_id long, l_team_id long")
    )


@pytest.mark.parametrize(
    "cells_per_unit", [BINS_PER_UNIT, 0.01], ids=["close start", "poor start"]
)
def test_recalibration(spark, any_dir, cells_per_unit):
    scored = read_table(spark, any_dir, "scored_rows")
    fits = fit_recalibration(scored, cells_per_unit=cells_per_unit)
    losses = (
        recalibrate(scored, fits)
        .where(is_evaluable())
        .groupBy("model_name")
        .agg(brier_score("calibrated_pred"))
    )
    actual = {row.model_name: row[1:] for row in fits.collect()}
    losses = dict(losses.collect())
    by_model = brute_force.load_gradable_rows(any_dir).groupby("model_name")
    assert len(actual) == by_model.ngroups
    for name, rows in by_model:
        clipped = rows.pred.clip(2.0**-23, 1 - 2.0**-23)
        design_matrix = np.column_stack(
            [np.log(clipped / (1 - clipped)), np.ones(len(rows))]
        )
        coefs = brute_force.fit_ridge_logistic(
            design_matrix, rows.outcome.to_numpy(), np.array([1, 0])
        )
        calibrated_brier = brute_force.brier(
            rows.assign(pred=1 / (1 + np.exp(-design_matrix @ coefs)))
        )
        assert actual[name] == approx(
            (len(rows), *coefs, brute_force.brier(rows), calibrated_brier),
            rel=1e-7,
            abs=1e-9,
        )
        assert losses[name] == approx(calibrated_brier)


def test_embedding_projection(spark, any_dir):
    embeddings = read_table(spark, any_dir, "team_embeddings").toPandas()
    names = dict(read_table(spark, any_dir, "teams").collect())
    actual = (
        saved_models.embedding_pca(spark, any_dir)
        .toPandas()
        .merge(embeddings, validate="one_to_one")
    )
    assert len(actual) == len(embeddings) and list(actual.team_name) == [
        names.get(team) for team in actual.team_id
    ]
    for _, teams in actual.groupby("model_name"):
        coordinates, explained_variance = brute_force.principal_components(
            np.stack(teams.embedding)
        )
        np.testing.assert_allclose(teams[["pc1", "pc2"]], coordinates, atol=1e-9)
        np.testing.assert_allclose(teams.explained_variance, explained_variance)


def test_single_team_projection_has_null_explained_variance(spark):
    df = create_local_dataframe(
        spark,
        [("m", 1, [1.0, 2.0, 3.0])],
        "model_name string, team_id long, embedding array<float>",
    )
    assert project_embeddings(df).select(
        "pc1", "pc2", "explained_variance"
    ).collect() == [(0, 0, None)]


def test_correlations_merge_across_partitions_with_large_offsets(spark):
    df = spark.range(0, 900, 1, 7).selectExpr(
        "1e9 + id AS a",
        "if(id % 4 = 0, NULL, -1e9 + id + 300 * sin(id)) AS b",
        "if(b IS NULL, id, 0.1D) AS c",
    )
    actual = (
        pairwise_correlations(df, df.columns)
        .toPandas()
        .set_index(["feature_a", "feature_b"])
        .correlation
    )
    assert actual["a", "b"] == approx(
        (df.toPandas() - [1e9, -1e9, 0]).corr().a.b, rel=1e-8
    )
    assert np.isnan(actual["b", "c"]) and not np.isnan(actual["a", "c"])


@pytest.mark.parametrize(
    "query",
    [
        training.fit_team_strengths,
        metrics.recalibrate_predictions,
        saved_models.embedding_pca,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
