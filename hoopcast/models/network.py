"""Mini-batch computations: forward pass, Brier loss gradient and AdamW step.

This is the only part of training that runs in NumPy, inside Spark tasks. All weights are stored in one flat
vector, so replicas can be broadcast and averaged regardless of the architecture. Activations are stored one row
per feature, so NumPy's inner loops run over the batch dimension.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

BN_EPSILON = 1e-5
BN_MOMENTUM = 0.1
LEAKY_SLOPE = 0.1
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# `teams` holds the two teams' row indices in the embedding matrix.
EXAMPLE_DTYPE = np.dtype([("teams", "i4", 2), ("score_diff", "f4"), ("outcome", "f4")])

Tensors = dict[str, np.ndarray]


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


@dataclass(frozen=True)
class Network:
    """Network over two team embeddings and the margin: optional hidden layer, batch norm, dropout, sigmoid output."""

    embedding_dim: int
    hidden_units: int
    dropout: float

    @property
    def n_inputs(self) -> int:
        return 2 * self.embedding_dim + 1

    @property
    def width(self) -> int:
        """Number of features that are normalised and fed to the output unit."""
        return self.hidden_units or self.n_inputs

    @property
    def head_shapes(self) -> dict[str, tuple[int, ...]]:
        """Shapes of the tensors at the start of the flat vector. Any number of team embeddings follow them."""
        return {
            "bn_mean": (self.width,),
            "bn_var": (self.width,),
            "bn_weight": (self.width,),
            "bn_bias": (self.width,),
            "hidden_weight": (self.hidden_units, self.n_inputs),
            "hidden_bias": (self.hidden_units,),
            "out_weight": (self.width,),
            "out_bias": (1,),
        }

    @property
    def trainable(self) -> slice:
        """Slice of the flat vector that excludes the batch norm running mean and variance."""
        return slice(2 * self.width, None)

    def tensors(self, vector: np.ndarray) -> Tensors:
        """Return named, writable views into a flat vector."""
        views, offset = {}, 0
        for name, shape in self.head_shapes.items():
            views[name] = vector[offset : offset + math.prod(shape)].reshape(shape)
            offset += math.prod(shape)
        return views | {"embedding": vector[offset:].reshape(-1, self.embedding_dim)}

    def flatten_head(self, tensors: Mapping[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([tensors[name].ravel() for name in self.head_shapes])

    def initial_head(self, seed: int) -> np.ndarray:
        """Initialise the head with He-normal weights, or with small uniform weights for a linear model."""
        rng = np.random.default_rng(seed)
        shapes = self.head_shapes
        head = {
            name: np.full(shape, float(name in ("bn_var", "bn_weight")))
            for name, shape in shapes.items()
        }
        if self.hidden_units:
            for name in ("hidden_weight", "out_weight"):
                head[name] = rng.normal(
                    0, math.sqrt(2 / shapes[name][-1]), shapes[name]
                )
        else:
            for name in ("out_weight", "out_bias"):
                head[name] = rng.uniform(-1, 1, shapes[name]) / math.sqrt(self.n_inputs)
        return self.flatten_head(head)

    def predict(self, weights: Tensors, batch: np.ndarray) -> np.ndarray:
        """Return win probabilities in inference mode, using the running statistics and no dropout."""
        matrix, bias = fold_layers(weights)
        units = matrix @ self._inputs(weights, batch)
        units += bias[:, None]
        if not self.hidden_units:
            return sigmoid(units[0])
        return sigmoid(
            weights["out_weight"] @ np.maximum(units, LEAKY_SLOPE * units)
            + weights["out_bias"]
        )

    def dropout_gate(self, rng: np.random.Generator, batch_size: int) -> np.ndarray:
        """Sample an inverted dropout mask per feature and example: 0 if dropped, 1 / (1 - rate) if kept."""
        return (
            rng.random((self.width, batch_size), np.float32) >= self.dropout
        ) * np.float32(1 / (1 - self.dropout))

    def backpropagate(
        self, weights: Tensors, batch: np.ndarray, mask: np.ndarray, gradient: Tensors
    ) -> float:
        """Return the batch's Brier loss under a dropout mask, fill `gradient` and update the running statistics.

        Passes over the batch dominate the cost, so per-feature constants are folded into the weights instead.
        """
        inputs = self._inputs(weights, batch)
        n, mean = len(batch), inputs.mean(axis=1)
        inputs -= mean[:, None]
        centred = inputs
        if self.hidden_units:
            centred = weights["hidden_weight"] @ inputs
            mean = weights["hidden_weight"] @ mean + weights["hidden_bias"]
        variance = np.vecdot(centred, centred) / n
        weights["bn_mean"] += BN_MOMENTUM * (mean - weights["bn_mean"])
        weights["bn_var"] += BN_MOMENTUM * (
            variance * n / max(n - 1, 1) - weights["bn_var"]
        )

        # Each activation is mask * (scale * centred + shift). The leaky ReLU slope is folded into the mask.
        inv_std = 1 / np.sqrt(variance + BN_EPSILON)
        scale = weights["bn_weight"] * inv_std
        shift = weights["bn_bias"]
        out_weight = weights["out_weight"]
        if self.hidden_units:
            slopes = (centred * scale[:, None] > -shift[:, None]).astype(centred.dtype)
            slopes *= 1 - LEAKY_SLOPE
            slopes += LEAKY_SLOPE
            mask = np.multiply(slopes, mask, out=slopes)
        masked = mask * centred
        pred = sigmoid(
            (out_weight * scale) @ masked
            + (out_weight * shift) @ mask
            + weights["out_bias"]
        )
        error = pred - batch["outcome"]

        d_logit = 2 / n * error * pred * (1 - pred)
        scale_term = masked @ d_logit
        shift_term = mask @ d_logit
        gradient["out_bias"][:] = d_logit.sum()
        gradient["out_weight"][:] = scale * scale_term + shift * shift_term
        gradient["bn_weight"][:] = out_weight * inv_std * scale_term
        gradient["bn_bias"][:] = out_weight * shift_term
        # The batch norm gradient has a direct term, a batch variance term and a batch mean term.
        delta = np.multiply(mask, d_logit, out=masked)
        delta -= np.multiply(
            centred, (inv_std * inv_std * scale_term / n)[:, None], out=centred
        )
        delta -= shift_term[:, None] / n
        factor = (out_weight * scale)[:, None]
        if self.hidden_units:
            gradient["hidden_weight"][:] = factor * (delta @ inputs.T)
            gradient["hidden_bias"][
                :
            ] = 0  # Subtracting the batch mean cancels this bias.
            delta = np.matmul((factor * weights["hidden_weight"]).T, delta, out=inputs)
        else:
            delta *= factor
        self._sum_by_team(delta, batch, gradient["embedding"])
        return float(error @ error) / n

    def _inputs(self, weights: Tensors, batch: np.ndarray) -> np.ndarray:
        inputs = np.empty((self.n_inputs, len(batch)), weights["embedding"].dtype)
        inputs[:-1] = (
            weights["embedding"].take(batch["teams"], axis=0).reshape(len(batch), -1).T
        )
        inputs[-1] = batch["score_diff"]
        return inputs

    def _sum_by_team(
        self, d_inputs: np.ndarray, batch: np.ndarray, out: np.ndarray
    ) -> None:
        """Sum the input gradients of both team positions by embedding row."""
        team_indices = batch["teams"].T.astype(np.intp).ravel()
        by_position = d_inputs[:-1].reshape(2, self.embedding_dim, -1)
        for k in range(self.embedding_dim):
            out[:, k] = np.bincount(
                team_indices, by_position[:, k].astype(np.float64).ravel(), len(out)
            )


def fold_layers(weights: Mapping[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fold the linear layers into one matrix and bias for scoring, yielding the hidden pre-activations or the logit."""
    scale = weights["bn_weight"] / np.sqrt(weights["bn_var"] + BN_EPSILON)
    shift = weights["bn_bias"] - scale * weights["bn_mean"]
    if weights["hidden_bias"].size:
        return (
            scale[:, None] * weights["hidden_weight"].reshape(len(scale), -1),
            scale * weights["hidden_bias"] + shift,
        )
    return (weights["out_weight"] * scale)[None, :], weights[
        "out_weight"
    ] @ shift + weights["out_bias"]


def adamw_step(
    state: np.ndarray,
    gradient: np.ndarray,
    step_no: int,
    rate: float,
    weight_decay: float,
    max_norm: float,
) -> None:
    """Clip the gradient norm and apply AdamW in place. `state` rows are the weights and first and second moments."""
    weights, exp_avg, exp_avg_sq = state
    beta1, beta2 = ADAM_BETAS
    norm = math.sqrt(gradient @ gradient)
    if norm > max_norm:
        gradient *= max_norm / norm
    exp_avg += (1 - beta1) * (gradient - exp_avg)
    exp_avg_sq += (1 - beta2) * (gradient * gradient - exp_avg_sq)
    weights *= 1 - rate * weight_decay
    weights -= (
        rate
        / (1 - beta1**step_no)
        * exp_avg
        / (np.sqrt(exp_avg_sq / (1 - beta2**step_no)) + ADAM_EPSILON)
    )
