"""Force large-input code paths on small data: slicing, tiling, chunking and tree aggregation must not change results."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast.operators import curves, vectors
from hoopcast.operators.distributions import histogram
from hoopcast.operators.embeddings import nearest_teams
from hoopcast.operators.matchups import all_matchups
from hoopcast.operators.ordering import SLICE_COLUMN, with_row_index, with_slices
from hoopcast.operators.repeats import number_duplicates
from hoopcast.operators.teams import distinct_teams
from hoopcast.operators.training_logs import best_epochs
from hoopcast.queries import metrics
from hoopcast.queries.saved_models import SIMILAR_TEAMS_SQL
from hoopcast.session import create_local_dataframe
from hoopcast.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("rows_per_slice", [2, 100])
@pytest.mark.parametrize(
    ("curve", "sql"),
    [
        (curves.roc_curve, metrics.ROC_CURVE_SQL),
        (curves.precision_recall_curve, metrics.PRECISION_RECALL_CURVE_SQL),
        (curves.best_threshold, metrics.BEST_THRESHOLD_SQL),
    ],
    ids=["roc", "precision_recall", "best_threshold"],
)
def test_curves_over_many_slices(spark, odd_dir, curve, sql, rows_per_slice):
    counts_df = curves.count_by_threshold(
        read_table(spark, odd_dir, "scored_rows"), rows_per_slice=rows_per_slice
    )
    assert counts_df.select(SLICE_COLUMN).distinct().count() > 4
    assert_same_rows(curve(counts_df).toArrow(), run_sql(odd_dir, sql))


def test_early_stopping_over_many_slices(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "loss_history").select(
        "run_id", "epoch_no", "val_loss"
    )
    best_epochs_df = best_epochs(history_df, epochs_per_slice=3).drop("val_loss")
    assert_same_rows(
        best_epochs_df.toArrow(), run_sql(odd_dir, metrics.BEST_EPOCHS_SQL)
    )


def test_slices_are_balanced_for_skewed_values(spark):
    values_df = (
        spark.range(6000)
        .selectExpr("if(id % 3 = 0, id / 6000, 0.5D + id * 1e-15) AS value")
        .distinct()
    )
    sliced_df = with_slices(values_df, "value", rows_per_slice=300)
    assert sliced_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] < 600
    positions = (
        with_row_index(sliced_df, [], ["value"], "position")
        .orderBy("value")
        .toArrow()["position"]
        .to_pylist()
    )
    assert positions == list(range(values_df.count()))


@pytest.mark.parametrize("n_teams", [0, 1, 2, 61])
def test_tiling_generates_each_pair_exactly_once(spark, n_teams):
    pairs_df = all_matchups(spark.range(n_teams).toDF("team_id"), teams_per_block=5)
    assert sorted(pairs_df.collect()) == list(itertools.combinations(range(n_teams), 2))


@pytest.mark.parametrize("tile_side", [2, 9])
def test_nearest_teams_across_tiles(spark, any_dir, tile_side):
    teams_df = distinct_teams(read_table(spark, any_dir, "games"))
    embeddings_df = read_table(spark, any_dir, "team_embeddings").join(
        teams_df, "team_id"
    )
    assert_same_rows(
        nearest_teams(embeddings_df, tile_side=tile_side).toArrow(),
        run_sql(any_dir, SIMILAR_TEAMS_SQL),
    )


@pytest.mark.parametrize("n_copies", [1, 10, 11, 95])
def test_duplicates_are_numbered_across_chunks(spark, n_copies):
    df = create_local_dataframe(
        spark, [("hot",)] * n_copies + [("other",)] * 2, "key string"
    )
    expected = [("hot", k) for k in range(n_copies)] + [("other", 0), ("other", 1)]
    assert sorted(number_duplicates(df, copies_per_chunk=10).collect()) == expected


def test_vector_sum_with_tree_aggregation(spark, monkeypatch):
    def count_and_sum(batches):
        values = [value for batch in batches for value in batch["id"].to_pylist()]
        return np.array([len(values), sum(values)], float)

    monkeypatch.setattr(vectors, "MAX_BYTES_ADDED", 48)
    total = vectors.sum_over_partitions(
        spark.range(0, 100, 1, 11), count_and_sum, n_partitions=11, size=2
    )
    assert total.tolist() == [100, 4950]


def test_histogram_matches_numpy_at_and_near_bin_edges(spark):
    edges = np.linspace(0.1, 0.7, 51)
    values = np.concatenate(
        [edges, np.nextafter(edges[1:], 0), np.nextafter(edges[:-1], 1)]
    )
    df = create_local_dataframe(
        spark, [("a", value) for value in values], "label string, amount double"
    )
    bins = histogram(df, ["label"], "amount", 50).orderBy("bin_no").toArrow()
    assert bins["n_rows"].to_pylist() == np.histogram(values, 50)[0].tolist()


def test_histogram_counts_all_rows_with_duplicate_bin_edges(spark):
    df = create_local_dataframe(
        spark, [("a", 0.3), ("a", 0.1 + 0.2)], "label string, amount double"
    )
    bins = (
        histogram(df, ["label"], "amount", 50)
        .filter("n_rows > 0")
        .orderBy("bin_no")
        .collect()
    )
    assert [row.n_rows for row in bins] == [1, 1]
    assert bins[0].bin_low <= 0.3 < bins[0].bin_high and bins[1].bin_no == 49
