"""Tests for query plans and execution properties that determine scalability on a cluster."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from hoopcast.operators.examples import with_neutral_margin
from hoopcast.operators.season_split import SeasonSplit
from hoopcast.queries import games as game_queries
from hoopcast.queries import metrics, saved_models, submissions
from hoopcast.session import (
    ScratchScope,
    map_concurrently,
    materialize,
    release,
    scratch_folder,
    session_settings,
)
from hoopcast.sources import files
from hoopcast.sources.saved_models import read_models
from tests.comparison import assert_same_rows, run_sql


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_team_records_use_one_column_pruned_scan_and_one_shuffle(spark, data_dir):
    plan = get_query_plan(game_queries.team_records(spark, data_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<w_team_id:bigint,l_team_id:bigint>"
    ]
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_validation_season_filter_is_pushed_down(games):
    split = SeasonSplit.fit(games)
    assert f"EqualTo(season,{split.val_season})" in get_query_plan(
        split.validation_examples(games)
    )


@pytest.mark.parametrize(
    "query",
    [
        submissions.all_matchups,
        saved_models.matchup_symmetry,
        saved_models.similar_teams,
    ],
)
def test_team_pairs_use_equi_joins(spark, data_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_query_plan(query(spark, data_dir))
    )


def test_linear_scoring_stays_in_the_jvm(spark, data_dir):
    assert not re.search(
        "Python|Arrow", get_query_plan(saved_models.score_linear(spark, data_dir))
    )


def test_best_runs_applies_partial_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"\[model_name#.*learning_rate#.* 3, Partial",
        get_query_plan(metrics.best_runs(spark, data_dir)),
    )


def test_scoring_uses_skew_join_when_embeddings_are_too_large_to_broadcast(
    spark, data_dir
):
    (model,) = read_models(spark, data_dir, ["log_reg"])
    matchups = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id) AS team1", "id AS team2"
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
    }
    with session_settings(spark, large_table_conf):
        scored = model.score(with_neutral_margin(matchups))
        assert len(scored.toArrow()) == 90_000
    assert "skew=true" in get_query_plan(scored)


def test_network_lookup_is_broadcast_only_below_size_threshold(
    spark, odd_dir, monkeypatch
):
    assert "BroadcastHashJoin" in get_query_plan(
        saved_models.score_neural_net(spark, odd_dir)
    )
    monkeypatch.setattr("hoopcast.models.model.MAX_BROADCAST_BYTES", 1000)
    scored = saved_models.score_neural_net(spark, odd_dir)
    assert_same_rows(
        scored.toArrow(), run_sql(odd_dir, saved_models.SCORE_NEURAL_NET_SQL)
    )
    assert "Broadcast" not in get_query_plan(scored)


@pytest.mark.parametrize(
    "query", [saved_models.score_neural_net, saved_models.matchup_symmetry]
)
def test_scoring_codegen_stays_below_jit_method_size_limit(spark, odd_dir, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(query(spark, odd_dir), "codegen")
        )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_scratch_folder_uses_session_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert scratch_folder(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "rows"
    ).startswith("hdfs:///shared/hoopcast/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session({}), "rows")


def test_scratch_scope_removes_only_its_own_tables(spark, odd_games):
    with ScratchScope(spark) as scope:
        (temp_df,) = map_concurrently(spark, materialize, [odd_games])
        retained_df = scope.keep(temp_df)
        temp_file = temp_df.inputFiles()[0]
        release(odd_games)
    assert (
        not files.exists(spark, temp_file) and retained_df.count() == odd_games.count()
    )
    release(retained_df)
    assert not files.exists(spark, retained_df.inputFiles()[0])


def test_settings_are_restored_and_concurrent_jobs_inherit_local_properties(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "99"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions

    spark.sparkContext.setLocalProperty("owner", "caller")
    assert (
        map_concurrently(spark, spark.sparkContext.getLocalProperty, ["owner"] * 3)
        == ["caller"] * 3
    )
