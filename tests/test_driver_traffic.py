"""Test that embedding data collected to the driver is bounded per training job, regardless of epoch or model count."""

import pytest

from hoopcast.models.model import DEFAULT_EMBEDDING_DIM
from hoopcast.operators.teams import distinct_teams
from hoopcast.plans.train import DEFAULT_TRAINING_PARAMS
from hoopcast.queries import forecasts, training
from hoopcast.sources.tables import read_table

JOBS = [
    training.full_run,
    training.walk_forward_validation,
    training.training_history,
    training.train_without_margin,
    training.train_logistic,
    training.train_binary_classifier,
    forecasts.refit_and_submit,
    training.train_neural_net,
    training.warm_start_model,
    training.resume_training,
]


@pytest.fixture
def fetched_teams(spark, monkeypatch):
    """Record how many per-team training states each ``toArrow`` call collects to the driver during a test."""
    dataframe_cls, counts = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        counts.append(
            sum(
                len(table[name].drop_null())
                for name in {"state", "sums"} & {*table.column_names}
            )
        )
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return counts


@pytest.mark.parametrize("job", JOBS)
def test_team_states_are_not_collected_when_total_across_epochs_exceeds_limit(
    spark, odd_dir, monkeypatch, fetched_teams, job
):
    n_teams = distinct_teams(read_table(spark, odd_dir, "games")).count()
    monkeypatch.setattr(
        "hoopcast.models.estimator.MAX_EMBEDDING_VALUES",
        n_teams * DEFAULT_EMBEDDING_DIM,
    )
    monkeypatch.setitem(DEFAULT_TRAINING_PARAMS, "maxIter", 2)
    assert job(spark, odd_dir).count() > 0
    assert fetched_teams and not any(fetched_teams)
