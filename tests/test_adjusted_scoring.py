"""Test opponent-adjusted scoring against a dense ridge regression reference."""

import numpy as np

from hoopcast.models.adjusted_scoring import adjusted_team_scoring
from hoopcast.session import create_local_dataframe
from hoopcast.sources.tables import read_table

SCHEMA = "season long, w_team_id long, l_team_id long, w_score long, l_score long, w_loc string"


def dense_fit(rows):
    valid_rows = [row for row in rows if None not in row[:5] and row[1] != row[2]]
    for season in sorted({row[0] for row in valid_rows}):
        games = [row[1:] for row in valid_rows if row[0] == season]
        teams = sorted({team for game in games for team in game[:2]})
        design = np.zeros((2 * len(games), 2 * len(teams) + 1))
        scores = np.ravel([game[2:4] for game in games])
        for i, (winner, loser, _, _, location) in enumerate(games):
            for row, team, opponent, sign in (
                (2 * i, winner, loser, 1),
                (2 * i + 1, loser, winner, -1),
            ):
                columns = [teams.index(team), len(teams) + teams.index(opponent), -1]
                design[row, columns] = 1, 1, sign * {"H": 1, "A": -1}.get(location, 0)
        coefs = np.linalg.solve(
            design.T @ design + np.eye(design.shape[1]),
            design.T @ (scores - scores.mean()),
        )
        for i, team in enumerate(teams):
            yield season, team, design[:, i].sum(), *(
                scores.mean() + coefs[[i, len(teams) + i]]
            ), coefs[-1]


def assert_matches_dense_fit(games_df):
    expected = list(
        dense_fit(
            games_df.select([field.split()[0] for field in SCHEMA.split(",")]).collect()
        )
    )
    np.testing.assert_allclose(
        sorted(adjusted_team_scoring(games_df).collect()), expected, rtol=0, atol=1e-7
    )


def test_ratings_match_ridge_solution(spark, any_dir):
    assert_matches_dense_fit(read_table(spark, any_dir, "games"))


def test_ratings_match_ridge_solution_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("hoopcast.models.linear_systems.MAX_BROADCAST_UNKNOWNS", 0)
    rows = [
        (2020, 1, 2, 80, 60, "H"),
        (2020, 2, 1, 71, 70, "H"),
        (2020, 1, 2, 66, 65, "A"),
        (2021, 3, 1, 2, 0, "h"),
    ]
    assert_matches_dense_fit(create_local_dataframe(spark, rows, SCHEMA))


def test_each_rating_is_collected_once_per_iteration_regardless_of_task_count(
    spark, monkeypatch, fetched_rows
):
    monkeypatch.setattr("hoopcast.models.linear_systems.COUPLINGS_PER_TASK", (50, 50))
    rows = [
        (2020, w, k, 70 + w * k % 13, 50 + w + k, "HAN"[w * k % 3])
        for w in range(12)
        for k in range(w)
    ]
    assert_matches_dense_fit(create_local_dataframe(spark, rows, SCHEMA))
    assert len(fetched_rows) > 2 and set(fetched_rows) == {2 * 12 + 1}


def test_returns_no_ratings_without_valid_games(spark):
    assert (
        adjusted_team_scoring(
            create_local_dataframe(spark, [(2020, 1, 1, 5, 4, None)], SCHEMA)
        ).collect()
        == []
    )
