"""Tests for distributed training guarantees: data handling, seed determinism and restarts."""

import contextlib
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.sql.functions import col, desc, expr, spark_partition_id
from pytest import approx

from hoopcast.functions.probabilities import brier_score
from hoopcast.models.estimator import WinProbabilityClassifier, fit_estimators
from hoopcast.models.fitting import dealing, run, task
from hoopcast.models.network import Network
from hoopcast.models.schedule import best_epoch
from hoopcast.operators.examples import FEATURE_COLUMNS
from hoopcast.operators.season_split import SeasonSplit
from hoopcast.plans.train import build_default_estimator
from hoopcast.session import materialize, session_settings
from hoopcast.sources.saved_models import load_model, read_models, save_models
from tests.brute_force import win_share_brier
from tests.sample_tables import TEAMS
from tests.test_execution import get_query_plan


@pytest.fixture(scope="module")
def examples(odd_games):
    return (
        SeasonSplit.fit(odd_games)
        .examples(odd_games)
        .withColumn("validates", expr("split_name = 'val'"))
    )


@pytest.fixture(params=["broadcast", "joined"])
def any_table_size(request, monkeypatch):
    """Run a test with broadcast embeddings, and again simulating a table too large to broadcast."""
    if request.param == "joined":
        monkeypatch.setattr("hoopcast.models.estimator.MAX_EMBEDDING_VALUES", 8 * 16)


def estimator(model_type="neural_network", **params):
    return WinProbabilityClassifier(
        model_type,
        **{"maxIter": 3, "stepSize": 0.01, "validationIndicatorCol": "validates"}
        | params,
    )


def make_sparse_league(spark, n_teams):
    """Build mirrored examples from five training games and one validation game per team. Higher IDs are stronger."""
    games = spark.range(6 * n_teams).selectExpr(
        f"pmod(xxhash64(id, 1), {n_teams}) AS home",
        f"pmod(xxhash64(id, 2), {n_teams}) AS away",
        f"int(home - away > (pmod(xxhash64(id, 3), 1001) - 500) / 1000 * {n_teams}) AS won",
        "id % 6 = 0 AS validates",
    )
    mirror_expr = (
        "stack(2, home, away, won, away, home, 1 - won) AS (team1, team2, outcome)"
    )
    return games.selectExpr(mirror_expr, "0 AS score_diff", "validates")


def collect_weights(model):
    return [tensor.tolist() for tensor in model.head], sorted(
        model.embeddings.collect()
    )


def validation_brier(model, examples):
    return model.transform(examples.where("validates")).agg(brier_score()).first()[0]


def test_model_depends_on_seed_but_not_row_order_or_partitioning(
    spark, examples, any_table_size
):
    baseline, other_seed = fit_estimators(
        [estimator(numReplicas=3), estimator(numReplicas=3, seed=5)], examples
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        reordered = estimator(numReplicas=3).fit(
            examples.orderBy(desc("margin")).repartition(5)
        )
    assert (
        collect_weights(reordered)
        == collect_weights(baseline)
        != collect_weights(other_seed)
    )


@pytest.mark.parametrize("model_type", ["neural_network", "log_reg"])
def test_restores_best_epoch_and_spark_score_matches_validation_loss(
    examples, model_type, any_table_size
):
    # Validation labels contradict training labels, so validation loss must rise and the last epoch cannot be the best.
    examples = examples.withColumn("outcome", expr("int(validates)"))
    high_lr_params = {"maxIter": 6, "stepSize": 0.3}
    best, last = fit_estimators(
        [
            estimator(model_type, **high_lr_params),
            estimator(model_type, restoreBest=False, **high_lr_params),
        ],
        examples,
    )
    assert best_epoch(best.history) != best.history[-1]
    assert validation_brier(best, examples) == approx(
        min(epoch.val_loss for epoch in best.history), rel=1e-12
    )
    assert validation_brier(last, examples) == approx(
        last.history[-1].val_loss, rel=1e-12
    )
    assert {epoch.n_examples for epoch in best.history} == {
        examples.where("NOT validates").count()
    }


def test_model_is_unchanged_when_lost_partitions_are_recomputed(examples, monkeypatch):
    with_cache = estimator(numReplicas=3).fit(examples)
    monkeypatch.setattr(run, "cached", contextlib.nullcontext)
    assert collect_weights(estimator(numReplicas=3).fit(examples)) == collect_weights(
        with_cache
    )


def test_recovers_synthetic_strengths_with_joined_embeddings(spark, monkeypatch):
    monkeypatch.setattr("hoopcast.models.estimator.MAX_EMBEDDING_VALUES", 8 * 16)
    league = spark.range(12_000).selectExpr(
        "pmod(xxhash64(id, 1), 40) AS team1",
        "pmod(xxhash64(id, 2), 40) AS team2",
        "0 AS score_diff",
        "int(team1 - team2 > pmod(xxhash64(id, 3), 20) - 10) AS outcome",
        "id % 10 = 0 AS validates",
    )
    assert (
        validation_brier(
            estimator("log_reg", maxIter=4, stepSize=0.03, numReplicas=4).fit(league),
            league,
        )
        < 0.1
    )


def test_validation_only_teams_have_no_embedding(
    spark, examples, tmp_path, any_table_size
):
    (model,) = Pipeline(stages=[estimator(maxIter=1)]).fit(examples).stages
    assert sorted(row.team_id for row in model.embeddings.collect()) == sorted(TEAMS)
    save_models([model], str(tmp_path))
    assert (
        load_model(spark, str(tmp_path), model.name).metadata.num_teams
        == max(TEAMS) + 1
    )
    with pytest.raises(PySparkException, match="No embedding for team"):
        model.score(examples, strict=True).collect()


def test_skewed_examples_are_balanced_across_replicas_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(dealing, "EXAMPLES_PER_BLOCK", 20_000)
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 1, id % 97) AS team1",
        "if(id % 3 = 0, 2, id % 89) AS team2",
        "0F AS score_diff",
        "1 AS outcome",
        "false AS validates",
    )
    with run.replicate(skewed_df, max_fetched_teams=1_000, n_replicas=4) as replicas:
        shards = replicas.dealt.shares.withColumn(
            "task", spark_partition_id()
        ).collect()
    rows = np.concatenate(
        [np.frombuffer(shard.rows, task.ROW_DTYPE) for shard in shards]
    )
    block_sizes = np.bincount(rows["block_no"], rows["copies"])
    assert (
        sum(block_sizes) == 300_000
        and max(block_sizes) < 1.2 * min(block_sizes)
        and len(block_sizes) == 16
    )
    assert [shard.task for shard in shards] == [0, 1, 2, 3] and len(rows) < 20_000


def test_duplicate_examples_are_shuffled_and_get_distinct_dropout_masks(monkeypatch):
    steps = []
    monkeypatch.setattr(
        Network,
        "backpropagate",
        lambda _, __, batch, masks, ___: steps.append((batch, masks)) or 0.0,
    )
    network = Network(16, 32, dropout=0.5)
    example_counts = {
        "team1": [1, 2],
        "team2": [2, 1],
        "score_diff": [0, 0],
        "outcome": [1, 0],
        "copies": [300, 200],
    }
    shard = task.pack_share(
        pa.table(example_counts | {"block_no": [0, 0], "replica": [0, 0]})
    )
    head = np.zeros((3, len(network.initial_head(0))), np.float32)
    task_spec = task.TaskSpec(
        task.SolverConfig(network, 50, 0.0, 1.0, seed=0), head, 0, 1, 0.01
    )
    task.run_replica(
        task_spec, shard, pa.table({"team_id": [1, 2], "state": [[0.0] * 48] * 2})
    )
    assert [len(batch) for batch, _ in steps] == [50] * 10 and all(
        0 < b["outcome"].sum() < 50 for b, _ in steps
    )
    assert len({mask.tobytes() for _, masks in steps for mask in masks.T}) == 500


def test_broadcast_and_joined_embeddings_produce_identical_models(spark, monkeypatch):
    league = make_sparse_league(spark, 700)
    broadcast = estimator(maxIter=2).fit(league)
    monkeypatch.setattr("hoopcast.models.estimator.MAX_EMBEDDING_VALUES", 8 * 16)
    joined = estimator(maxIter=2).fit(league)
    assert broadcast.training == joined.training and joined.training.n_replicas > 1
    assert (
        collect_weights(joined) == collect_weights(broadcast)
        and joined.history == broadcast.history
    )


@pytest.mark.parametrize("max_teams_per_task", [100, 1_000])
def test_joined_training_is_independent_of_embedding_row_order(
    spark, monkeypatch, max_teams_per_task
):
    league = make_sparse_league(spark, 300)
    broadcast = estimator(maxIter=2, numReplicas=11).fit(league)
    monkeypatch.setattr("hoopcast.models.estimator.MAX_EMBEDDING_VALUES", 8 * 16)
    monkeypatch.setattr(
        "hoopcast.models.fitting.joined.replicas_per_task", lambda *_: 4
    )
    monkeypatch.setattr(
        "hoopcast.models.fitting.joined.MAX_TEAMS_PER_TASK", max_teams_per_task
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_table_conf):
        joined = estimator(maxIter=2, numReplicas=11).fit(league)
    assert (
        collect_weights(joined) == collect_weights(broadcast)
        and joined.history == broadcast.history
    )


def test_joined_training_collects_one_row_per_epoch_without_broadcast(
    spark, monkeypatch, fetched_rows
):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df, "simple"))
        return materialize(df)

    monkeypatch.setattr("hoopcast.models.estimator.MAX_EMBEDDING_VALUES", 8 * 16)
    monkeypatch.setattr("hoopcast.models.fitting.joined.materialize", materialize_spy)
    estimator(maxIter=2, numReplicas=11).fit(make_sparse_league(spark, 300))
    *rows_per_epoch, _ = fetched_rows
    assert rows_per_epoch == [1, 1] and not any("Broadcast" in plan for plan in plans)


def test_epoch_collects_each_team_once_regardless_of_replica_count(spark, fetched_rows):
    model = estimator(maxIter=1, numReplicas=24).fit(make_sparse_league(spark, 2_000))
    assert (
        model.training.n_replicas == 24
        and max(fetched_rows) == model.embeddings.count() + 1
    )


def test_model_is_independent_of_replica_aggregation_strategy(spark, monkeypatch):
    def fit_model(replicas_per_task, max_unmerged_bytes):
        monkeypatch.setattr(
            "hoopcast.models.fitting.broadcast.replicas_per_task",
            lambda *_: replicas_per_task,
        )
        monkeypatch.setattr(
            "hoopcast.models.fitting.broadcast.MAX_UNMERGED_BYTES", max_unmerged_bytes
        )
        model = estimator(maxIter=2, numReplicas=11).fit(make_sparse_league(spark, 300))
        return collect_weights(model), model.history

    monkeypatch.setattr("hoopcast.models.fitting.broadcast.BYTES_PER_GROUP", 200_000)
    assert fit_model(1, 2**30) == fit_model(4, 0) == fit_model(16, 2**30)


@pytest.mark.parametrize("model_type", ["neural_network", "log_reg"])
def test_default_estimator_learns_from_five_wins_per_team(spark, model_type):
    league = make_sparse_league(spark, 4_000)
    model = build_default_estimator(model_type, validationIndicatorCol="validates").fit(
        league
    )
    baseline = win_share_brier(
        league.withColumn("season", expr("int(validates)")).toPandas(), 1
    )
    assert best_epoch(model.history).val_loss <= baseline + 0.02


def test_automatic_and_explicit_batch_sizes_are_used_and_saved(spark, tmp_path):
    league = make_sparse_league(spark, 4_000)
    automatic, explicit = fit_estimators(
        [estimator(maxIter=1), estimator("log_reg", maxIter=1, batchSize=32)], league
    )
    save_models([automatic, explicit], str(tmp_path))
    assert load_model(spark, str(tmp_path), "neural_network").training == (
        1,
        40_000 // (48 * 8),
        8,
        0,
    )
    assert load_model(spark, str(tmp_path), "log_reg").training == (1, 32, 8, 0)


def test_scratch_tables_do_not_accumulate_across_epochs(
    spark, examples, tmp_path, monkeypatch
):
    monkeypatch.setattr("hoopcast.models.estimator.MAX_EMBEDDING_VALUES", 8 * 16)
    monkeypatch.setattr(
        "hoopcast.session.scratch_folder",
        lambda *_: f"{tmp_path}/scratch/{uuid.uuid4()}",
    )
    table_counts = []
    monkeypatch.setattr(
        run.logger,
        "info",
        lambda *_: table_counts.append(len(list(tmp_path.glob("*/*")))),
    )
    model = estimator(maxIter=6).fit(examples)
    assert len(table_counts) == 6 and max(table_counts) <= 4
    assert len(list(tmp_path.glob("*/*"))) == 1 and model.embeddings.count() == len(
        TEAMS
    )


def test_embedding_join_does_not_reshuffle_cached_examples(examples, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df, "simple"))
        return materialize(df)

    monkeypatch.setattr("hoopcast.models.estimator.MAX_EMBEDDING_VALUES", 8 * 16)
    monkeypatch.setattr("hoopcast.models.fitting.joined.materialize", materialize_spy)
    estimator(maxIter=1, numReplicas=3).fit(examples)
    downstream_plan, *upstream_plans = plans[-1].split("InMemoryTableScan")
    assert (
        upstream_plans
        and "FlatMapCoGroupsInArrow" in downstream_plan
        and "Exchange" not in downstream_plan
    )


def test_resume_rejects_different_data_or_initial_model(
    spark, odd_dir, examples, tmp_path
):
    checkpoint_params = {"maxIter": 1, "stateDir": str(tmp_path)}
    estimator("log_reg", **checkpoint_params).fit(examples)
    with pytest.raises(ValueError, match="differs in data"):
        estimator("log_reg", **checkpoint_params).fit(
            examples.withColumn("outcome", 1 - col("outcome"))
        )
    with pytest.raises(ValueError, match="differs in start"):
        estimator(
            "log_reg",
            initial_model=read_models(spark, odd_dir, ["log_reg"])[0],
            **checkpoint_params,
        ).fit(examples)


def test_resume_ignores_partial_checkpoint_and_matches_uninterrupted_run(
    examples, tmp_path, any_table_size
):
    uninterrupted, _ = fit_estimators(
        [estimator(maxIter=4), estimator(maxIter=2, stateDir=str(tmp_path))], examples
    )
    (tmp_path / "v000003").mkdir()
    (tmp_path / "v000003" / "last.npz").write_bytes(
        b"PK"
    )  # Simulate an interrupted checkpoint write.

    resumed = estimator(maxIter=4, stateDir=str(tmp_path)).fit(examples)
    assert (collect_weights(resumed), resumed.history) == (
        collect_weights(uninterrupted),
        uninterrupted.history,
    )
    assert len(list(tmp_path.glob("*/_COMPLETE"))) == 4
    assert (uninterrupted.training.resumed_after, resumed.training.resumed_after) == (
        0,
        2,
    )
    with pytest.raises(ValueError, match="differs in dropout"):
        estimator(dropout=0.1, stateDir=str(tmp_path)).fit(examples)


def test_warm_start_keeps_initial_model_if_no_epoch_improves(
    spark, odd_dir, examples, any_table_size
):
    (initial,) = read_models(spark, odd_dir, ["log_reg"])
    conflicting_df = examples.withColumn("outcome", expr("int(validates)"))
    updated = estimator("log_reg", initial_model=initial, stepSize=0.5).fit(
        conflicting_df
    )
    assert best_epoch(updated.history).epoch_no == 0
    assert validation_brier(updated, conflicting_df) == approx(
        validation_brier(initial, conflicting_df), rel=1e-12
    )
    assert {row.team_id for row in updated.embeddings.collect()} == {*TEAMS, 55, 77}


def test_runs_all_epochs_without_validation_data(examples):
    model = WinProbabilityClassifier("log_reg", maxIter=9, batchSize=64).fit(
        examples.select(*FEATURE_COLUMNS)
    )
    assert [(epoch.epoch_no, epoch.val_loss) for epoch in model.history] == [
        (k, None) for k in range(1, 10)
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("score_diff"), "lacks the column.* score_diff"),
        (lambda df: df.where("validates"), "no examples to train on"),
        (
            lambda df: df.withColumn(
                "score_diff", expr("if(game_id = 3, double('nan'), 0)")
            ),
            "finite score_diff",
        ),
    ],
)
def test_rejects_invalid_training_data(examples, change, complaint):
    with pytest.raises((ValueError, PySparkException), match=complaint):
        estimator().fit(change(examples))


def test_rejects_invalid_params(examples):
    with pytest.raises(ValueError, match="dropout"):
        estimator(dropout=1.0).fit(examples)
    with pytest.raises(ValueError, match="model type"):
        estimator("forest")
