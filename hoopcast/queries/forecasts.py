"""Forecasting queries: pregame team form, the box score model, the final submission and tournament odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.models import tournament
from hoopcast.operators import form
from hoopcast.plans import forecast
from hoopcast.queries.sql_parts import APPEARANCES_CTE
from hoopcast.session import scratch_folder
from hoopcast.sources.saved_models import read_models
from hoopcast.sources.tables import read_table
from hoopcast.sources.versions import replace_table


def pregame_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each team's season-to-date statistics per game day, using only games from earlier days."""
    return replace_table(
        form.pregame_form(read_table(spark, data_dir, "games")),
        scratch_folder(spark, "form"),
    )


_MEANS = ", ".join(
    [
        *(
            f"avg(if(won, w_{made} / nullif(w_{attempted}, 0), l_{made} / nullif(l_{attempted}, 0))) OVER earlier AS {name}"
            for name, made, attempted in [
                ("mean_fg_pct", "fgm", "fga"),
                ("mean_fg3_pct", "fgm3", "fga3"),
                ("mean_ft_pct", "ftm", "fta"),
            ]
        ),
        *(
            f"avg(if(won, w_{stat}, l_{stat})) OVER earlier AS mean_{stat}"
            for stat in "or dr ast to stl blk".split()
        ),
    ]
)

PREGAME_FORM_SQL = f"""
WITH {APPEARANCES_CTE}
SELECT season, team_id, day_num, count(*) OVER earlier AS n_games, avg(won::INT) OVER earlier AS win_pct,
       avg(if(won, 1, -1) * (w_score - l_score)) OVER earlier AS mean_margin, {_MEANS}
FROM appearances
WHERE season IS NOT NULL AND day_num IS NOT NULL AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL
  AND w_score IS NOT NULL AND l_score IS NOT NULL
WINDOW earlier AS (PARTITION BY season, team_id ORDER BY day_num RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY season, team_id, day_num) = 1"""


def fit_box_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the winner's win probability for each latest-season game from both teams' prior results and box scores."""
    games = read_table(spark, data_dir, "games")
    return forecast.predict_from_box_scores(
        games, scratch_folder(spark, "box-score-model")
    ).predictions


def refit_and_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the neural network on all seasons for its best number of epochs, and write one submission file."""
    return forecast.refit_and_submit(
        spark, read_table(spark, data_dir, "games"), scratch_folder(spark, "refit")
    )


def tournament_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current team's probability of advancing past each round of a seeded bracket, per saved model."""
    seeds = tournament.seed_teams(read_table(spark, data_dir, "games"))
    return tournament.tournament_odds(seeds, read_models(spark, data_dir))
