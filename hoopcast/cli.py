"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.games import RESULT_COLUMNS, TEAM_COLUMNS
from hoopcast.functions.matchups import FORECAST_SEASON
from hoopcast.models.estimator import WinProbabilityClassifier
from hoopcast.models.model import MODEL_NAMES, WinProbabilityModel
from hoopcast.operators.examples import MARGIN_MODES
from hoopcast.operators.teams import distinct_teams
from hoopcast.plans.evaluate import evaluate_models, summary_metrics
from hoopcast.plans.forecast import refit_and_submit
from hoopcast.plans.full_run import full_run
from hoopcast.plans.ingest import ingest_result_files
from hoopcast.plans.predict import predict_all_matchups
from hoopcast.plans.profile import profile_games
from hoopcast.plans.train import (
    DEFAULT_TRAINING_PARAMS,
    build_default_estimator,
    train_models,
)
from hoopcast.queries.catalog import all_queries
from hoopcast.session import local_session
from hoopcast.sources import versions
from hoopcast.sources.games import load_games
from hoopcast.sources.saved_models import load_model

_PATH_ARG_HELP = {
    "games": "Parquet or CSV games: a file or a folder",
    "csv_folder": "folder of result files",
    "models": "output location of `run` or `train`, or a folder of saved models",
    "output": "location whose content the job replaces",
    "data_dir": "folder with one Parquet table per name",
}
_STREAM_PREFIX = "stream_"


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hoopcast").setLevel(logging.INFO)
    spark = (
        local_session(args.local)
        if args.local
        else SparkSession.builder.appName("hoopcast").getOrCreate()
    )
    args.job(spark, args)
    if args.output:
        print(f"Written to {versions.require_current_version(spark, args.output)}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """profile the games, fit and evaluate the models, and write their submissions"""
    settings = _build_estimators(args), args.margin_mode, args.season, args.single_file
    _show(full_run(spark, args.games, args.output, *settings))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """read result files into one typed table, setting bad lines and files aside"""
    _show(ingest_result_files(spark, args.csv_folder, args.output).rejected_files)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the data set report"""
    profile_games(spark, args.games, args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """fit, save and evaluate models"""
    _show(
        train_models(
            spark, args.games, _build_estimators(args), args.output, args.margin_mode
        ).report["metrics"]
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """evaluate saved models on the latest season"""
    games = load_games(spark, args.games, RESULT_COLUMNS)
    _show(
        summary_metrics(
            evaluate_models(
                games, _load_saved_models(spark, args), args.output, args.margin_mode
            )
        )
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """write each saved model's submission for every pair of teams"""
    teams = distinct_teams(load_games(spark, args.games, TEAM_COLUMNS))
    predict_all_matchups(
        teams,
        _load_saved_models(spark, args),
        args.output,
        args.season,
        args.single_file,
    )


def _refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """refit the neural network on all seasons and write one submission file"""
    refit_and_submit(
        spark, args.games, args.output, args.season, **_training_params(args)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a named query over a folder of tables"""
    result = all_queries()[args.name](spark, args.data_dir)
    _show(versions.replace_table(result, args.output) if args.output else result)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """feed a folder of tables through a streaming job, going on from where it last stopped"""
    _show(
        all_queries()[f"{_STREAM_PREFIX}{args.name}"](
            spark, args.data_dir, args.location
        )
    )


def _show(table: DataFrame) -> None:
    table.show(truncate=60)


def _build_estimators(args: argparse.Namespace) -> list[WinProbabilityClassifier]:
    return [
        build_default_estimator(name, **_training_params(args)) for name in args.model
    ]


def _training_params(args: argparse.Namespace) -> dict[str, float]:
    params = {
        "maxIter": args.epochs,
        "stepSize": args.learning_rate,
        "batchSize": args.batch_size,
    }
    return params if args.dropout is None else params | {"dropout": args.dropout}


def _load_saved_models(
    spark: SparkSession, args: argparse.Namespace
) -> list[WinProbabilityModel]:
    job_output = versions.find_current_version(spark, args.models)
    return [
        load_model(spark, f"{job_output}/models" if job_output else args.models, name)
        for name in args.model
    ]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hoopcast", description="Game analytics and win-probability forecasting."
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine instead of in the configured session",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(job: Callable, *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(path, help=_PATH_ARG_HELP[path])
        return command

    run = add(_run, "games", "output")
    train = add(_train, "games", "output")
    evaluate = add(_evaluate, "games", "models", "output")
    predict = add(_predict, "games", "models", "output")
    refit = add(_refit, "games", "output")
    add(_ingest, "csv_folder", "output")
    add(_profile, "games", "output")
    for command in (run, train, evaluate, predict):
        command.add_argument(
            "--model", nargs="+", choices=MODEL_NAMES, default=MODEL_NAMES
        )
    for command in (run, train, evaluate):
        command.add_argument("--margin-mode", choices=MARGIN_MODES, default="truncated")
    for command in (run, train, refit):
        command.add_argument(
            "--epochs", type=int, default=DEFAULT_TRAINING_PARAMS["maxIter"]
        )
        command.add_argument(
            "--learning-rate", type=float, default=DEFAULT_TRAINING_PARAMS["stepSize"]
        )
        command.add_argument(
            "--batch-size",
            type=int,
            default=0,
            help="by default it grows from 64 with the data",
        )
        command.add_argument(
            "--dropout",
            type=float,
            help="by default 0.7 for the network and 0.5 otherwise",
        )
    for command in (run, predict, refit):
        command.add_argument(
            "--season",
            type=int,
            default=FORECAST_SEASON,
            help="season in the matchup IDs",
        )
    for command in (run, predict):
        command.add_argument(
            "--single-file",
            action="store_true",
            help="write each submission as one file",
        )

    query = add(_query)
    query.add_argument("name", choices=all_queries(), metavar="name", help="see `list`")
    query.add_argument("data_dir", help=_PATH_ARG_HELP["data_dir"])
    query.add_argument("--output", help="location at which to store the whole result")
    stream = add(_stream)
    streams = [
        name.removeprefix(_STREAM_PREFIX)
        for name in all_queries()
        if name.startswith(_STREAM_PREFIX)
    ]
    stream.add_argument("name", choices=streams)
    stream.add_argument("data_dir", help=_PATH_ARG_HELP["data_dir"])
    stream.add_argument(
        "location", help="where the job keeps its checkpoint and outputs"
    )
    stream.set_defaults(output=None)
    commands.add_parser("list", help="list the named queries")
    return parser
