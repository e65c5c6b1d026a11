"""Additional forecasting jobs: predict from pregame team form, or from a model refitted on all seasons."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hoopcast.functions.games import RESULT_COLUMNS
from hoopcast.functions.matchups import FORECAST_SEASON
from hoopcast.models.box_score import fit_box_score_model
from hoopcast.models.model import NEURAL_NETWORK
from hoopcast.operators.form import dated_games, pregame_form
from hoopcast.operators.matchups import TeamRanges
from hoopcast.operators.metrics import final_metrics
from hoopcast.operators.teams import distinct_teams
from hoopcast.plans.experiments import BacktestResult
from hoopcast.plans.predict import write_all_matchups
from hoopcast.plans.train import fit_on_seasons, build_default_estimator
from hoopcast.session import (
    materialize,
    run_concurrently,
    with_own_scratch,
    write_table,
)
from hoopcast.sources import files
from hoopcast.sources.games import GamesSource, load_games
from hoopcast.sources.saved_models import model_location, write_model
from hoopcast.sources.versions import replacing


@with_own_scratch
def predict_from_box_scores(games: DataFrame, location: str) -> BacktestResult:
    """Fit the box score model on earlier seasons and predict the latest season using only pregame features.

    Writes `model.json`, `predictions` and `metrics`.
    """
    team_form = materialize(pregame_form(games))
    games_with_dates = dated_games(games)
    latest_season = lit(team_form.agg(F.max("season")).first()[0])
    model = fit_box_score_model(
        *(
            df.filter(col("season") < latest_season)
            for df in (games_with_dates, team_form)
        )
    )
    scored = model.score(
        *(
            df.filter(col("season") == latest_season)
            for df in (games_with_dates, team_form)
        )
    )
    with replacing(games.sparkSession, location) as output_dir:
        files.write_json(
            games.sparkSession, f"{output_dir}/model.json", model._asdict()
        )
        saved_predictions = write_table(
            scored.select("game_id", "w_team_id", "l_team_id", "pred"),
            f"{output_dir}/predictions",
        )
        metrics = final_metrics(saved_predictions.withColumn("outcome", lit(1)), [])
        return BacktestResult(
            saved_predictions, write_table(metrics, f"{output_dir}/metrics")
        )


@with_own_scratch
def refit_and_submit(
    spark: SparkSession,
    source: GamesSource,
    location: str,
    season: int = FORECAST_SEASON,
    **params: Any,
) -> DataFrame:
    """Select the network's epoch count by validating on the latest season, then refit from scratch on all seasons.

    Refitting lets the model learn from the most recent results and teams. `params` are estimator params, such as
    `maxIter`, `stepSize`, `batchSize` and `dropout`. Writes the model to `models` and a single file to `submissions`,
    and returns the submission rows.
    """
    games = load_games(spark, source, RESULT_COLUMNS)
    ((validated_model,), split, _), team_ranges = run_concurrently(
        spark,
        lambda: fit_on_seasons(
            games, [build_default_estimator(NEURAL_NETWORK, **params)]
        ),
        lambda: TeamRanges.of(distinct_teams(games)),
    )
    refit_estimator = build_default_estimator(
        NEURAL_NETWORK, **(params | {"maxIter": validated_model.training.n_epochs})
    )
    model = refit_estimator.fit(split.examples(games))
    with replacing(spark, location) as output_dir:
        write_model(model, model_location(f"{output_dir}/models", model.name))
        return write_all_matchups(
            team_ranges, [model], f"{output_dir}/submissions", season, single_file=True
        ).drop("model_name")
