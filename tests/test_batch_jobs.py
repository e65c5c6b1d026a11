"""Test the output written by batch jobs, including jobs run through the CLI."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from hoopcast.cli import main
from hoopcast.functions.games import DETAILED_COLUMNS
from hoopcast.models.model import LINEAR_MODELS
from hoopcast.operators.teams import distinct_teams
from hoopcast.plans import evaluate, full_run, ingest, predict, prepare, profile
from hoopcast.queries.saved_models import evaluate_saved_models
from hoopcast.queries.sql_parts import EXAMPLES_CTE, predictions
from hoopcast.sources import versions
from hoopcast.sources.games import CSV_HEADERS
from hoopcast.sources.saved_models import read_models
from hoopcast.sources.submissions import read_submission
from hoopcast.sources.tables import MissingColumnsError, read_table
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.sample_tables import BAD_IDS, LATE_TEAMS, TEAMS

N_PAIRS = math.comb(len(TEAMS + LATE_TEAMS), 2)


def list_visible_names(directory):
    return {path.name for path in Path(directory).iterdir() if path.name[0] not in "._"}


@pytest.mark.parametrize(
    "job",
    [
        full_run.full_run,
        profile.profile_games,
        prepare.prepare_season_split,
        prepare.prepare_random_split,
        lambda _, games_df, output_path: ingest.validate_games(games_df, output_path),
    ],
)
def test_missing_column_is_reported_before_writing_output(
    spark, odd_games, tmp_path, job
):
    with pytest.raises(MissingColumnsError, match="l_score"):
        job(spark, odd_games.drop("l_score"), str(tmp_path))
    assert not list_visible_names(tmp_path)


def test_validation_routes_every_row_to_clean_or_quarantine(odd_games, tmp_path):
    clean_df, quarantine_df, _ = ingest.validate_games(odd_games, str(tmp_path))
    assert_same_rows(
        clean_df.unionByName(quarantine_df.drop("broken_rules")).toArrow(),
        odd_games.toArrow(),
    )
    assert quarantine_df.where(
        "w_team_id = 9 AND l_team_id = 9"
    ).first().broken_rules == ["self_game"]


def test_season_split_outputs_teams_and_season_metadata(spark, odd_games, tmp_path):
    teams_df = prepare.prepare_season_split(spark, odd_games, str(tmp_path)).teams
    report = json.loads(
        Path(
            versions.require_current_version(spark, str(tmp_path)), "split.json"
        ).read_text()
    )
    assert sorted(row.team_id for row in teams_df.collect()) == sorted(
        TEAMS + LATE_TEAMS
    )
    assert (
        report["first_train_season"],
        report["last_train_season"],
        report["val_season"],
    ) == (2019, 2022, 2024)


def test_saved_model_summary_metrics_match_brute_force(spark, any_dir):
    sql = f"WITH {EXAMPLES_CTE}, held_out AS (FROM examples WHERE NOT trains), {predictions('held_out')} FROM predictions"
    scored = run_sql(any_dir, sql).to_pandas().round({"pred": 6})
    embeddings = read_table(spark, any_dir, "team_embeddings").toPandas()
    actual = evaluate_saved_models(spark, any_dir).collect()
    assert len(actual) == 3
    for name, *metrics in actual:
        rows = scored[scored.model_name == name]
        confusion_counts = [
            ((rows.outcome == outcome) & ((rows.pred > 0.5) == pred_label)).sum()
            for outcome in (0, 1)
            for pred_label in (0, 1)
        ]
        precisions = [
            1,
            *(
                rows.outcome[rows.pred >= threshold].mean()
                for threshold in rows.pred.unique()
            ),
        ]
        _, explained_variance = brute_force.principal_components(
            np.stack(embeddings.embedding[embeddings.model_name == name])
        )
        scores = [
            brute_force.brier(rows),
            brute_force.roc_auc(rows),
            np.mean(precisions),
            explained_variance,
        ]
        assert metrics == approx([len(rows), *confusion_counts, *scores], rel=1e-9)


def test_evaluation_skips_results_with_no_input_data(
    spark, odd_dir, odd_games, empty_dir, tmp_path
):
    models = [
        *read_models(spark, odd_dir, ["log_reg"]),
        *read_models(spark, empty_dir, ["neural_network"]),
    ]
    report = evaluate.evaluate_models(odd_games, models, str(tmp_path))
    assert {row.model_name for row in report["projection"].collect()} == {"log_reg"}
    assert evaluate.summary_metrics(report).count() == 2
    assert (
        list_visible_names(versions.require_current_version(spark, str(tmp_path)))
        == set(report)
        and len(report) == 10
    )
    assert evaluate_saved_models(spark, empty_dir).isEmpty()


def test_fill_template_quarantines_invalid_ids_and_rerun_replaces_output(
    spark, odd_dir, tmp_path
):
    requests_df = read_table(spark, odd_dir, "matchup_requests")
    models = read_models(spark, odd_dir, ["log_reg"])
    predict.fill_template(requests_df, models, str(tmp_path))
    quarantine_df = spark.read.parquet(
        f"{versions.require_current_version(spark, str(tmp_path))}/quarantine"
    )
    assert {row.matchup_id for row in quarantine_df.collect()} == set(BAD_IDS)
    predict.fill_template(requests_df.where("request_id = 0"), models, str(tmp_path))
    assert (
        read_submission(
            spark,
            f"{versions.require_current_version(spark, str(tmp_path))}/submissions/log_reg",
        ).count()
        == 1
    )


def test_submissions_record_model_metadata_with_defaults_for_missing_fields(
    spark, odd_dir, odd_games, tmp_path
):
    predict.predict_all_matchups(
        distinct_teams(odd_games),
        read_models(spark, odd_dir, LINEAR_MODELS),
        str(tmp_path),
    )
    assert json.loads(
        Path(
            versions.require_current_version(spark, str(tmp_path)), "models.json"
        ).read_text()
    ) == {
        "log_reg": {"num_teams": 3, "embedding_dim": 16, "model_type": None},
        "binary_classification": {
            "num_teams": max(LATE_TEAMS) + 1,
            "embedding_dim": 16,
            "model_type": None,
        },
    }


def test_blend_submission_matches_returned_predictions(
    spark, odd_dir, odd_games, tmp_path
):
    blend_df = predict.blend_models(
        distinct_teams(odd_games), read_models(spark, odd_dir), str(tmp_path)
    )
    written_df = read_submission(
        spark, f"{versions.require_current_version(spark, str(tmp_path))}/submission"
    )
    assert sorted(written_df.collect()) == sorted(
        blend_df.select("matchup_id", "pred").collect()
    )


def test_cli_runs_full_pipeline_from_csv_and_reproduces_predictions(
    spark, odd_games, tmp_path, capsys
):
    results_path, run_dir, forecast_dir = (
        str(tmp_path / name) for name in ("results.csv", "run", "forecast")
    )
    odd_games.select(*DETAILED_COLUMNS).withColumnsRenamed(CSV_HEADERS).write.csv(
        results_path, header=True
    )
    main(["run", results_path, run_dir, "--epochs", "2"])
    main(
        [
            "predict",
            results_path,
            run_dir,
            forecast_dir,
            "--model",
            "log_reg",
            "--single-file",
        ]
    )

    version_dir = versions.require_current_version(spark, run_dir)
    assert f"Written to {version_dir}" in capsys.readouterr().out
    assert list_visible_names(version_dir) == {
        "profile",
        "models",
        "loss_history",
        "loss_summary",
        "evaluation",
        "submissions",
        "comparison",
        "margin_leak",
    }
    assert (
        len(list_visible_names(f"{version_dir}/profile")) == 6
        and len(list_visible_names(f"{version_dir}/submissions")) == 3
    )
    assert spark.read.parquet(f"{version_dir}/loss_history").count() == 6
    run_rows = read_submission(spark, f"{version_dir}/submissions/log_reg").collect()
    forecast_rows = read_submission(
        spark, f"{versions.require_current_version(spark, forecast_dir)}/log_reg"
    ).collect()
    assert sorted(run_rows) == sorted(forecast_rows) and len(run_rows) == N_PAIRS


def test_cli_lists_and_runs_named_queries(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    main(["query", "all_matchups", odd_dir, "--output", str(tmp_path)])
    assert "top_teams" in capsys.readouterr().out
    assert versions.read_current_table(spark, str(tmp_path)).count() == N_PAIRS
