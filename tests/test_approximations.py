"""Test that approximate queries match brute-force results within their documented error bounds."""

import numpy as np
import pytest
from pytest import approx

from hoopcast.operators import bootstrap, curves, profile
from hoopcast.operators.metrics import equal_count_calibration
from hoopcast.queries import games, metrics
from hoopcast.sources.tables import read_table
from tests import brute_force
from tests.comparison import run_sql

APPROXIMATE_QUERIES = [
    games.approx_score_quantiles,
    games.approx_matchup_coverage,
    metrics.approx_roc_curve,
    metrics.approx_equal_count_calibration,
    metrics.bootstrap_brier_interval,
]


@pytest.fixture(params=[1024, 1], ids=["one merge", "two-step merge"])
def any_merge(request, monkeypatch):
    monkeypatch.setattr(
        "hoopcast.operators.distributions.PARTITIONS_PER_MERGE", request.param
    )


@pytest.fixture
def crowded_scores(spark):
    """Return tightly clustered predictions in partitions with different sizes and means."""
    ids_df = spark.range(0, 8000, 1, 2).union(spark.range(8000, 9000, 1, 3))
    pred_expr = "0.5D + 1e-10 * (sin(id) + outcome / 2 + id / 9000) AS pred"
    return ids_df.selectExpr(
        "'m' AS model_name", "int(id % 3 = 0) AS outcome", pred_expr
    )


def assert_is_percentile(candidate, values, pct):
    assert candidate in set(values)
    assert 100 * (values < candidate).sum() <= (pct + 1) * len(values)
    assert 100 * (values <= candidate).sum() >= (pct - 1) * len(values)


def assert_roc_within_bounds(actual, scored):
    two_class_groups = {
        name: rows
        for name, rows in scored.groupby("model_name")
        if rows.outcome.nunique() == 2
    }
    assert set(actual.model_name) == set(two_class_groups)
    for name, rows in two_class_groups.items():
        curve = actual[actual.model_name == name].sort_values("fpr_percent")
        thresholds = np.append(rows.pred.unique(), np.inf)
        tpr, fpr = (
            1 - np.searchsorted(np.sort(preds), thresholds) / len(preds)
            for preds in (rows.pred[rows.outcome == 1], rows.pred[rows.outcome == 0])
        )
        assert (
            list(curve.fpr_percent) == list(range(1, 100))
            and curve.tpr.is_monotonic_increasing
        )
        assert set(curve.n_rows) == {len(rows)} and curve.roc_auc.nunique() == 1
        assert curve.roc_auc.iloc[0] == approx(brute_force.roc_auc(rows), abs=0.002)
        for point in curve.itertuples():
            low, high = (
                tpr[fpr <= (point.fpr_percent + shift) / 100].max() for shift in (-1, 1)
            )
            assert low - 0.01 <= point.tpr <= high + 0.01


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_score_quantiles(spark, any_dir):
    scores = run_sql(
        any_dir,
        "SELECT season, w_score, l_score, w_score - l_score AS margin FROM games",
    ).to_pandas()
    groups = scores.melt("season").dropna().groupby(["season", "variable"]).value
    actual = games.approx_score_quantiles(spark, any_dir).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 5 * groups.ngroups
    for row in actual:
        values = groups.get_group((row.season, row.measure_name))
        assert row.n_games == len(values)
        assert_is_percentile(row.quantile_value, values, row.pct)


def test_matchup_coverage_is_exact_at_low_cardinality(spark, any_dir):
    expected = run_sql(
        any_dir,
        """WITH played AS (
               SELECT season, list_sort([w_team_id, l_team_id]) AS pairing FROM games
               WHERE season IS NOT NULL AND w_team_id <> l_team_id)
           SELECT season, count(*) AS n_games, count(DISTINCT pairing) AS n_pairs,
                  (SELECT count(DISTINCT pairing) FROM played WHERE season <= p.season) AS n_pairs_to_date
           FROM played p GROUP BY season""",
    )
    assert sorted(
        games.approx_matchup_coverage(spark, any_dir).collect()
    ) == brute_force.to_sorted_tuples(expected.to_pandas())


def test_matchup_coverage_at_high_cardinality_is_within_tolerance_and_ignores_duplicates(
    spark, any_merge
):
    games_df = spark.range(300_000).selectExpr(
        "id DIV 100000 AS season",
        "id % 250000 DIV 500 AS w_team_id",
        "1000 + id % 500 AS l_team_id",
    )
    baseline, with_duplicates = (
        profile.approx_matchup_coverage(df)
        .orderBy("season")
        .select("n_pairs", "n_pairs_to_date")
        .collect()
        for df in (games_df, games_df.union(games_df).repartition(3))
    )
    assert baseline == with_duplicates
    assert np.array(baseline) == approx(
        np.array([[100_000, 100_000], [100_000, 200_000], [100_000, 250_000]]), rel=0.03
    )


def test_roc_curve(spark, any_dir):
    assert_roc_within_bounds(
        metrics.approx_roc_curve(spark, any_dir).toPandas(),
        brute_force.load_gradable_rows(any_dir),
    )


def test_roc_curve_with_clustered_predictions(crowded_scores, any_merge):
    assert_roc_within_bounds(
        curves.approx_roc_curve(crowded_scores).toPandas(), crowded_scores.toPandas()
    )


def test_equal_count_calibration(spark, any_dir):
    actual_df = metrics.approx_equal_count_calibration(spark, any_dir)
    assert_bins_are_even_and_exact(
        actual_df.toPandas(), brute_force.load_gradable_rows(any_dir)
    )


def test_equal_count_calibration_with_clustered_predictions(crowded_scores, any_merge):
    assert_bins_are_even_and_exact(
        equal_count_calibration(crowded_scores).toPandas(), crowded_scores.toPandas()
    )


def assert_bins_are_even_and_exact(actual, scored):
    assert len(actual) == 10 * scored.model_name.nunique()
    for name, rows in scored.groupby("model_name"):
        bins = actual[actual.model_name == name].sort_values("bin_no")
        assert (
            bins.upper_edge.is_monotonic_increasing
            and bins.upper_edge.iloc[-1] == rows.pred.max()
        )
        bin_assignments = np.searchsorted(bins.upper_edge, rows.pred) + 1
        for bin_stats in bins.itertuples():
            assert_is_percentile(bin_stats.upper_edge, rows.pred, 10 * bin_stats.bin_no)
            bin_rows = rows[bin_assignments == bin_stats.bin_no]
            expected = (len(bin_rows), bin_rows.pred.mean(), bin_rows.outcome.mean())
            assert (
                bin_stats.n_rows,
                bin_stats.mean_pred,
                bin_stats.positive_rate,
            ) == approx(expected, nan_ok=True)


@pytest.mark.parametrize("errors_per_block", [40, bootstrap.ERRORS_PER_BLOCK])
def test_bootstrap_interval_matches_normal_approximation_and_is_deterministic(
    spark, any_dir, errors_per_block
):
    scored_df = read_table(spark, any_dir, "scored_rows")
    actual, after_repartition = (
        sorted(
            bootstrap.bootstrap_brier_interval(
                df, errors_per_block=errors_per_block
            ).collect()
        )
        for df in (scored_df, scored_df.repartition(5))
    )
    errors = brute_force.load_gradable_rows(any_dir).groupby("model_name").error
    assert actual == after_repartition and len(actual) == errors.ngroups
    for row in actual:
        model_errors = errors.get_group(row.model_name)
        assert (row.n_rows, row.brier) == approx(
            (len(model_errors), model_errors.mean())
        )
        assert 0 <= row.ci_low <= row.ci_high <= 1
        if row.n_rows >= 100:
            std_error = model_errors.std(ddof=0) / np.sqrt(len(model_errors))
            assert (row.ci_low, row.ci_high) == approx(
                (row.brier - 1.96 * std_error, row.brier + 1.96 * std_error),
                abs=std_error,
            )
