"""Tests for mini-batch training math, learning rate scheduling and early stopping, without Spark."""

import numpy as np
import pytest
from pytest import approx

from hoopcast.models.network import EXAMPLE_DTYPE, Network, adamw_step
from hoopcast.models.schedule import Epoch, Schedule, best_epoch, is_new_best

NETWORKS = [Network(3, hidden_units, dropout=0.4) for hidden_units in (0, 4)]


def random_weights(rng, network, n_teams=5):
    return rng.uniform(
        -1, 1, len(network.initial_head(0)) + n_teams * network.embedding_dim
    )


def random_batch(rng, n=12):
    batch = np.zeros(n, EXAMPLE_DTYPE)
    batch["teams"], batch["score_diff"] = rng.integers(0, 5, (n, 2)), rng.normal(size=n)
    batch["outcome"] = rng.integers(0, 2, n)
    return batch


def run_training_step(network, weights, batch, mask):
    """Return the loss, the gradient, and a copy of the weights with updated batch norm running statistics."""
    updated = weights.copy()
    gradient = np.zeros_like(weights)
    return (
        network.backpropagate(
            network.tensors(updated), batch, mask, network.tensors(gradient)
        ),
        gradient,
        updated,
    )


def run_schedule(schedule, losses):
    history = []
    while (learning_rate := schedule.next_rate(history)) is not None:
        loss = losses[len(history)]
        history.append(
            Epoch(
                len(history) + 1,
                1,
                0.0,
                loss,
                learning_rate,
                is_new_best(history, loss),
            )
        )
    return history


@pytest.mark.parametrize("network", NETWORKS)
def test_training_loss_and_running_statistics_match_reference_forward_pass(network):
    rng = np.random.default_rng(0)
    weights = random_weights(rng, network)
    batch = random_batch(rng)
    mask = network.dropout_gate(rng, len(batch))
    loss, _, updated = run_training_step(network, weights, batch, mask)

    layers = network.tensors(weights)
    features = np.column_stack(
        [*layers["embedding"][batch["teams"].T], batch["score_diff"]]
    )
    if network.hidden_units:
        features = features @ layers["hidden_weight"].T + layers["hidden_bias"]
    normed = (
        layers["bn_weight"]
        * (features - features.mean(0))
        / np.sqrt(features.var(0) + 1e-5)
        + layers["bn_bias"]
    )
    activations = (
        np.where(normed < 0, 0.1 * normed, normed) if network.hidden_units else normed
    )
    logit = activations * mask.T @ layers["out_weight"] + layers["out_bias"]
    assert loss == approx(np.mean((1 / (1 + np.exp(-logit)) - batch["outcome"]) ** 2))
    assert network.tensors(updated)["bn_mean"] == approx(
        0.9 * layers["bn_mean"] + 0.1 * features.mean(0)
    )
    assert network.tensors(updated)["bn_var"] == approx(
        0.9 * layers["bn_var"] + 0.1 * features.var(0, ddof=1)
    )


@pytest.mark.parametrize("network", NETWORKS)
def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    weights = random_weights(rng, network)
    batch = random_batch(rng)
    mask = network.dropout_gate(rng, len(batch))
    numerical_gradient = [
        (
            run_training_step(network, weights + delta, batch, mask)[0]
            - run_training_step(network, weights - delta, batch, mask)[0]
        )
        / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert run_training_step(network, weights, batch, mask)[1] == approx(
        numerical_gradient, abs=1e-8
    )


def test_dropout_mask_matches_drop_rate_and_preserves_mean():
    network = Network(16, 32, dropout=0.7)
    rng = np.random.default_rng(2)
    mask = network.dropout_gate(rng, 1000)
    assert ((mask == 0).mean(), mask.mean()) == approx((0.7, 1), abs=0.02)
    assert not np.array_equal(mask, network.dropout_gate(rng, 1000))


def test_first_adamw_step_applies_gradient_clipping_weight_decay_and_learning_rate():
    state = np.array([[1.0, -2.0], [0, 0], [0, 0]])
    adamw_step(
        state,
        np.array([30.0, -40.0]),
        step_no=1,
        rate=0.1,
        weight_decay=0.5,
        max_norm=1.0,
    )
    assert state == approx(np.array([[0.85, -1.8], [0.06, -0.08], [0.00036, 0.00064]]))


def test_plateau_halves_learning_rate_after_four_epochs_and_stops_after_seven():
    losses = [0.30, 0.25, 0.25, 0.26, 0.27, 0.28, 0.29, 0.30, 0.31, 0.20]
    history = run_schedule(Schedule(30, 0.01, 0, plateau_epochs=4, patience=7), losses)
    assert [epoch.learning_rate for epoch in history] == [0.01] * 6 + [0.005] * 3
    assert best_epoch(history).epoch_no == 2


def test_tiny_improvements_count_as_best_but_learning_rate_decays_to_minimum():
    history = run_schedule(
        Schedule(14, 0.01, 0.004, plateau_epochs=4, patience=7),
        [0.2 - 1e-7 * k for k in range(14)],
    )
    assert all(epoch.is_best for epoch in history)
    assert [epoch.learning_rate for epoch in history] == [0.01] * 5 + [0.005] * 4 + [
        0.004
    ] * 5


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_learning_rate_matches_actual_rate(seed):
    rng = np.random.default_rng(seed)
    schedule = Schedule(
        25, 0.01, 0.001, plateau_epochs=rng.integers(1, 5), patience=rng.integers(1, 9)
    )
    history = run_schedule(schedule, 0.3 + np.cumsum(rng.normal(-0.001, 0.003, 25)))
    for n_completed in range(len(history)):
        if (
            learning_rate := schedule.certain_rate_after_next(history[:n_completed])
        ) is not None:
            assert history[n_completed + 1].learning_rate == learning_rate
