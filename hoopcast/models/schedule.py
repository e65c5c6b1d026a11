"""Learning rate scheduling, best epoch selection and early stopping based on validation loss."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Relative decrease in validation loss required to reset the plateau counter.
MIN_IMPROVEMENT = 1e-4
LR_DECAY_FACTOR = 0.5


class Epoch(NamedTuple):
    """Metrics for a completed epoch. Epoch 0 represents the initial model of a warm start, before any training."""

    epoch_no: int
    n_examples: int
    train_loss: float | None
    val_loss: float | None
    learning_rate: float | None
    is_best: bool


EPOCH_SCHEMA = "epoch_no int, n_examples bigint, train_loss double, val_loss double, learning_rate double, is_best boolean"


def last_epoch_no(history: Sequence[Epoch]) -> int:
    return history[-1].epoch_no if history else 0


def best_epoch(history: Sequence[Epoch]) -> Epoch | None:
    return next((epoch for epoch in reversed(history) if epoch.is_best), None)


def is_new_best(history: Sequence[Epoch], val_loss: float | None) -> bool:
    """Return whether `val_loss` is strictly below all earlier losses. Without validation, the latest epoch is best."""
    best = best_epoch(history)
    return val_loss is None or val_loss < (best.val_loss if best else math.inf)


@dataclass(frozen=True)
class Schedule:
    """Reduce-on-plateau schedule with early stopping. It depends only on the history, so restarts are reproducible."""

    max_epochs: int
    start_rate: float
    min_rate: float
    plateau_epochs: int
    patience: int

    def next_rate(self, history: Sequence[Epoch]) -> float | None:
        """Return the learning rate for the next epoch, or `None` if training should stop."""
        best = best_epoch(history)
        n_completed = last_epoch_no(history)
        if (
            n_completed >= self.max_epochs
            or n_completed - (best.epoch_no if best else 0) >= self.patience
        ):
            return None
        rate = self.start_rate
        best_loss = math.inf
        n_bad_epochs = 0
        for loss in (epoch.val_loss for epoch in history if epoch.val_loss is not None):
            best_loss, n_bad_epochs = (
                (loss, 0)
                if loss < best_loss * (1 - MIN_IMPROVEMENT)
                else (best_loss, n_bad_epochs + 1)
            )
            if n_bad_epochs == self.plateau_epochs:
                rate = min(rate, max(rate * LR_DECAY_FACTOR, self.min_rate))
                n_bad_epochs = 0
        return rate

    def certain_rate_after_next(self, history: Sequence[Epoch]) -> float | None:
        """Return the rate two epochs ahead, or `None` if the next validation loss could change it or stop training."""
        worst_case = Epoch(
            last_epoch_no(history) + 1, 0, None, math.inf, None, is_best=False
        )
        rate = self.next_rate(history)
        return rate if self.next_rate([*history, worst_case]) == rate else None
