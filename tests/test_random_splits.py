import math

import numpy as np
import pytest
from pyspark.sql.functions import desc

from hoopcast.operators import random_split
from hoopcast.operators.examples import mirror_games
from hoopcast.plans import prepare
from hoopcast.queries.examples import prepare_random_split, split_by_game
from tests import brute_force
from tests.brute_force import to_sorted_tuples

EXAMPLE_COLUMNS = ["game_id", "team1", "team2", "margin", "outcome"]


def test_random_split_is_complete_stratified_and_scaled_on_train_set(spark, any_dir):
    split = prepare_random_split(spark, any_dir).toPandas()
    assert to_sorted_tuples(split, EXAMPLE_COLUMNS) == to_sorted_tuples(
        brute_force.examples(any_dir), EXAMPLE_COLUMNS
    )
    test, train = (split[split.split_name == name] for name in ("test", "train"))
    assert (len(test), len(test) + len(train)) == (
        math.ceil(len(split) / 5),
        len(split),
    )
    assert abs(2 * test.outcome.sum() - len(test)) <= 1
    assert (
        split.score_diff
        == np.trunc((split.margin - train.margin.mean()) / train.margin.std(ddof=0))
    ).all()


def test_split_size_is_exact_for_corrections_with_same_margin(spark, tmp_path):
    games = spark.range(50).selectExpr(
        "1 AS game_id",
        "2020 AS season",
        "1 AS w_team_id",
        "2 AS l_team_id",
        "id + 5 AS w_score",
        "id AS l_score",
    )
    examples = prepare.prepare_random_split(spark, games, str(tmp_path)).examples
    assert examples.where("split_name = 'test'").count() == 20


def test_split_by_game_assigns_each_game_to_one_split(spark, any_dir):
    split = split_by_game(spark, any_dir).toPandas()
    assert to_sorted_tuples(split, EXAMPLE_COLUMNS) == to_sorted_tuples(
        brute_force.examples(any_dir), EXAMPLE_COLUMNS
    )
    assert (split.groupby("game_id").split_name.nunique() == 1).all()
    assert split.game_id[split.split_name == "test"].nunique() == math.ceil(
        split.game_id.nunique() / 5
    )


@pytest.mark.parametrize("query", [prepare_random_split, split_by_game])
def test_empty_input_returns_no_examples(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "split", [random_split.split_stratified, random_split.split_by_game]
)
def test_split_assignment_depends_on_seed_not_row_order(odd_games, split):
    baseline = sorted(split(mirror_games(odd_games)).collect())
    assert (
        sorted(
            split(
                mirror_games(odd_games.orderBy(desc("w_ast")).repartition(5))
            ).collect()
        )
        == baseline
    )
    assert sorted(split(mirror_games(odd_games), seed=7).collect()) != baseline


def test_duplicate_examples_are_sampled_independently(spark):
    examples = spark.range(3000).selectExpr(
        "if(id < 1000, 0, id) AS game_id", "int(id % 2) AS outcome"
    )
    test_df = random_split.split_stratified(examples).where(
        "game_id = 0 AND split_name = 'test'"
    )
    assert 160 < test_df.count() < 240


def test_imbalanced_classes_stay_stratified_when_cutoff_search_narrows(
    spark, monkeypatch
):
    monkeypatch.setattr(random_split, "_MAX_LOTS_LISTED", 1)
    examples = spark.range(60_001).selectExpr(
        "id AS game_id", "int(id % 4 = 0) AS outcome"
    )
    test_df = random_split.split_stratified(examples, test_share=0.1).where(
        "split_name = 'test'"
    )
    assert dict(test_df.groupBy("outcome").count().collect()) == {0: 4501, 1: 1500}


@pytest.mark.parametrize("test_share", [0, 1])
def test_stratified_split_handles_test_share_of_zero_or_one(spark, test_share):
    examples = spark.range(50).selectExpr(
        "id AS game_id", "int(id % 2) AS outcome", "0 AS copy_no"
    )
    assert (
        random_split.split_stratified(examples, test_share)
        .where("split_name = 'test'")
        .count()
        == 50 * test_share
    )


@pytest.mark.parametrize(
    "split", [random_split.split_stratified, random_split.split_by_game]
)
def test_split_assignment_is_independent_of_season_team_and_margin(spark, split):
    games = spark.range(30_000).selectExpr(
        "id AS game_id",
        "id DIV 3000 AS season",
        "id % 7 w_team_id",
        "id % 9 l_team_id",
        "id % 5 w_score",
        "0 l_score",
    )
    examples = split(mirror_games(games)).toPandas()
    for column in ("season", "team1", "margin"):
        test_shares = (examples.split_name == "test").groupby(examples[column]).mean()
        assert test_shares.between(0.17, 0.23).all()
