"""Query tests with hand-computed results on small inputs that include ties, nulls and duplicates."""

import math

import pytest
from pytest import approx

from hoopcast.models.model import MODEL_NAMES
from hoopcast.queries import (
    examples,
    forecasts,
    games,
    metrics,
    saved_models,
    submissions,
    training,
)
from hoopcast.sources.tables import STREAM_SCHEMAS
from tests import sample_tables
from tests.sample_tables import timestamp_at_hour, make_arrow_table

NAN = math.nan


def make_game(game_id, season, day_num, winner, loser, w_score, l_score, **box_score):
    columns = (
        "game_id",
        "season",
        "day_num",
        "w_team_id",
        "l_team_id",
        "w_score",
        "l_score",
    )
    return (
        dict(zip(columns, (game_id, season, day_num, winner, loser, w_score, l_score)))
        | box_score
    )


def like(template, rows):
    return template.from_pylist(
        [dict(zip(template.column_names, row)) for row in rows], template.schema
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Provide a function that runs a query on the tables below and returns sorted rows, wrapping floats in `approx`."""
    templates = sample_tables.edge_case_tables()
    game_rows = [
        make_game(
            1,
            2020,
            1,
            9,
            10,
            70,
            60,
            w_fgm=1,
            w_fga=2,
            l_fgm=3,
            l_fga=0,
            w_ast=1,
            w_to=3,
        ),
        make_game(
            1,
            2020,
            1,
            9,
            10,
            70,
            60,
            w_fgm=1,
            w_fga=2,
            l_fgm=3,
            l_fga=0,
            w_ast=1,
            w_to=3,
        ),
        make_game(
            2,
            2020,
            2,
            10,
            9,
            50,
            54,
            w_fgm=3,
            w_fga=2,
            l_fgm=1,
            l_fga=8,
            w_ast=0,
            w_to=9,
        ),
        make_game(3, 2021, 1, 9, 11, 61, 60),
        make_game(4, 2021, 1, 11, 11, 5, 5),
        make_game(5, 2021, 2, 10, None, 40, None),
    ]
    scored = [
        (1, "a", 1, 0.2, 0),
        (1, "a", 1, 0.8, 1),
        (2, "a", 0, 0.6, 0),
        (3, "a", 0, 0.4, 0),
        (4, "a", 1, NAN, 0),
    ]
    scored += [
        (1, "A", 1, 0.4, 0),
        (1, "A", 1, 0.5, 0),
        (2, "A", 0, 0.1, 0),
        (2, "A", -1, 0.9, 1),
    ]
    batches = [(1, 1, "val", 0, [1, 0, 1], [0.5, 0.5, 1.0])] * 2 + [
        (1, 1, "val", 1, [1, None], [0.0, 0.5])
    ]
    batches += [(1, 1, "val", 2, [1], [NAN]), (1, 2, "val", 0, [0], [1.5])]
    losses = [
        (1, 1, 0.1, 0.3),
        (1, 3, 0.125, 0.25),
        (1, 3, 0.125, 0.25),
        (2, 1, 0.2, 0.25),
        (2, 2, 0.2, NAN),
    ]
    losses += [(3, epoch, 0.5, 0.5) for epoch in range(1, 9)] + [
        (3, 9, 0.1, 0.1),
        (4, 1, 0.6, 0.6),
        (5, 1, 0.1, None),
    ]
    entries = [
        (1, "2020_9_10", 0.9, 0),
        (1, "2020_9_10", 0.5, 1),
        (1, "2020_9_11", NAN, 0),
        (1, "2020_10_9", 2.0, 0),
    ]
    entries += [
        (2, "2020_9_10", 0.5, 0),
        (3, "2020_9_10", 0.0, 0),
        (3, "2020_9_10", 1.0, 0),
        (4, "2025_9_10", 0.5, 0),
    ]
    # These linear models depend only on the first team: the win probability is 0.75 for team 9 and 0.5 otherwise.
    weights = (
        [],
        [],
        [math.sqrt(1.00001)] * 33,
        [0] * 33,
        [0] * 33,
        [1] * 33,
        [math.log(3)] + [0] * 32,
        0,
    )
    tables = {
        "games": make_arrow_table(STREAM_SCHEMAS["games"], game_rows),
        "teams": like(templates["teams"], [(11, " Eleven ")]),
        "scored_rows": like(
            templates["scored_rows"],
            [(*row, timestamp_at_hour(hour)) for *row, hour in scored],
        ),
        "batch_scores": like(templates["batch_scores"], batches),
        "loss_history": like(
            templates["loss_history"],
            [(run_id, "m", 0.01, *epoch) for run_id, *epoch in losses],
        ),
        "submission_rows": like(
            templates["submission_rows"],
            [(*row, timestamp_at_hour(hour)) for *row, hour in entries],
        ),
        "saved_models": like(
            templates["saved_models"], [(name, None, *weights) for name in MODEL_NAMES]
        ),
        "team_embeddings": like(
            templates["team_embeddings"],
            [(9, name, [1] + [0] * 15) for name in MODEL_NAMES],
        ),
    }
    data_dir = sample_tables.write(tables, tmp_path_factory.mktemp("worked"))

    def run_query(query, *columns, where="true"):
        rows = query(spark, data_dir).filter(where).select(*columns or "*").collect()
        return [
            tuple(
                approx(cell, abs=1e-6) if type(cell) is float else cell for cell in row
            )
            for row in sorted(rows)
        ]

    return run_query


def test_game_features(run):
    assert run(games.game_features, "game_id", "margin", "w_fg_pct", "l_fg_pct") == [
        *[(1, 10, 0.5, None)] * 2,
        (2, -4, 1.5, 0.125),
        (3, 1, None, None),
        (4, 0, None, None),
        (5, None, None, None),
    ]


def test_team_season_profiles(run):
    assert [row[:7] for row in run(games.team_season_profiles)] == [
        (2020, 9, 3, 2, 194 / 3, 170 / 3, 0.375),
        (2020, 10, 3, 1, 170 / 3, 194 / 3, 1.5),
        (2021, 9, 1, 1, 61, 60, None),
        (2021, 10, 1, 1, 40, None, None),
        (2021, 11, 3, 1, 70 / 3, 71 / 3, None),
    ]


def test_head_to_head_records(run):
    assert run(games.head_to_head_records) == [
        (9, 10, 3, 2, 8, 2020, 2020),
        (9, 11, 1, 1, 1, 2021, 2021),
    ]


def test_margin_correlations(run):
    assert run(
        games.margin_correlations,
        "place",
        "feature",
        "n_games",
        "correlation",
        where="place <= 4",
    )[::3] == [
        (1, "w_ast", 3, 1),
        (4, "l_ast", 0, None),
    ]
    assert run(games.margin_correlations, "feature", where="correlation < -0.999") == [
        ("w_fg_pct",),
        ("w_to",),
    ]


def test_unseen_teams(run):
    assert run(examples.unseen_teams) == [(11, " Eleven ", 2, True)]


def test_pregame_form(run):
    assert [row[1:7] for row in run(forecasts.pregame_form, where="season = 2020")] == [
        (9, 1, 0, None, None, None),
        (9, 2, 2, 1, 10, 0.5),
        (10, 1, 0, None, None, None),
        (10, 2, 2, 0, -10, None),
    ]


def test_win_share_baseline(run):
    # The 2021 predictions are 7/12 for team 9 (two wins in three) against unseen team 11, and 0.5 for 11 against itself.
    assert run(training.win_share_baseline) == [
        (2020, 6, 0.25, 0.5),
        (2021, 4, (25 / 144 + 0.25) / 2, 0.75),
    ]


def test_best_threshold(run):
    # For model "a", the thresholds 0.8 and 0.2 tie.
    assert run(metrics.best_threshold) == [
        ("A", 0.4, 2, 0, 0, 1),
        ("a", 0.8, 1, 0, 1, 2 / 3),
    ]


def test_compare_models_paired(run):
    # The squared errors are 0.25 and 0.01 for model "A", and 0.04 and 0.36 for model "a".
    assert run(metrics.compare_models_paired) == [("A", "a", 2, 0.13, 0.2, 0.28, 1)]


def test_epoch_loss(run):
    assert run(metrics.epoch_loss) == [(1, 1, "val", 2, 4, 7 / 12, 0.375)]


def test_loss_summary(run):
    assert run(metrics.loss_summary, where="run_id <= 3") == [
        (1, "m", 2, 3, 0.125, 0.25, 0.125, True),
        (2, "m", 2, 2, 0.2, None, None, False),
        (3, "m", 9, 9, 0.1, 0.1, 0, False),
    ]


def test_best_runs(run):
    # Runs 1 and 2 tie, and early stopping excludes the lower loss in epoch 9 of run 3.
    assert [row[2:] for row in run(metrics.best_runs)] == [
        (0.01, 1, 3, 0.25),
        (0.01, 2, 1, 0.25),
        (0.01, 3, 1, 0.5),
    ]


def test_validate_submissions(run):
    assert run(submissions.validate_submissions) == [
        (1, 4, 1, 2, 1, 1, False),
        (2, 1, 0, 0, 0, 0, True),
        (3, 2, 0, 0, 1, 0, False),
        (4, 1, 0, 0, 0, 0, True),
    ]


def test_grade_submissions(run):
    expected = [
        (1, 1, 3, 0.25, 1),
        (2, 1, 3, 0.25, 1),
        (3, 1, 3, 1 / 3, 3),
        (4, 1, 0, None, None),
    ]
    assert run(submissions.grade_submissions) == expected


def test_matchup_symmetry(run):
    assert run(saved_models.matchup_symmetry, where="model_name = 'log_reg'") == [
        ("log_reg", 3, 1 / 6, 0.25, 0)
    ]


def test_team_power_ranking(run):
    ranking = run(
        saved_models.team_power_ranking,
        "team_id",
        "mean_chance",
        "place",
        where="model_name = 'log_reg'",
    )
    assert ranking == [(9, 0.75, 1), (10, 0.375, 2), (11, 0.375, 3)]


def test_team_prediction_errors(run):
    assert [
        row[1:]
        for row in run(
            saved_models.team_prediction_errors, where="model_name = 'log_reg'"
        )
    ] == [
        (2020, 9, 3, 2, 2.25, 0.6875 / 3),
        (2020, 10, 3, 1, 1.5, 0.25),
        (2021, 9, 1, 1, 0.75, 0.0625),
        (2021, 11, 3, 1, 1.5, 0.25),
    ]
