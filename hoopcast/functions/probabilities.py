"""Column expressions and metrics for a predicted probability `pred` and its label `outcome`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, exp, expr, greatest, least, lit, log, when

DECISION_THRESHOLD = 0.5

# Single-precision machine epsilon. Probabilities are clipped to [eps, 1 - eps] before taking a logarithm.
CLIP_EPSILON = 2.0**-23


def has_valid_probability() -> Column:
    """Check that `pred` is in [0, 1]. NaN fails the check because Spark orders it above every number."""
    return expr("pred >= 0 AND pred <= 1")


def is_evaluable() -> Column:
    """Check that a row has both a valid probability and a known outcome."""
    return has_valid_probability() & expr("outcome IN (0, 1)")


def squared_error(pred: Column | str = "pred") -> Column:
    """Return the per-row squared error used in the Brier score."""
    error = _to_column(pred) - col("outcome")
    return error * error


def predicted_class(
    pred: Column | str = "pred",
    threshold: float = DECISION_THRESHOLD,
    inclusive: bool = True,
) -> Column:
    """Return 1 for a predicted win, else 0. If `inclusive`, a probability equal to the threshold counts as a win."""
    return (
        _to_column(pred) >= threshold if inclusive else _to_column(pred) > threshold
    ).cast("int")


def clip_probability(pred: Column | str = "pred") -> Column:
    return least(greatest(pred, lit(CLIP_EPSILON)), lit(1 - CLIP_EPSILON))


def logit(pred: Column | str = "pred") -> Column:
    """Return the log odds, clipping the probability so the result is always finite."""
    probability = clip_probability(pred)
    return log(probability / (1 - probability))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def brier_score(pred: Column | str = "pred") -> Column:
    """Return an aggregate expression for the mean squared error of the predicted probability."""
    return avg(squared_error(pred))


def accuracy(pred: Column | str = "pred") -> Column:
    """Return an aggregate expression for the fraction of correct predictions. Exactly 0.5 predicts a win."""
    return avg((predicted_class(pred) == col("outcome")).cast("int"))


def log_loss(pred: Column | str = "pred") -> Column:
    """Return an aggregate expression for the mean cross-entropy.

    Probabilities are clipped because Spark returns null for ln(0), which would exclude the worst predictions.
    """
    probability = clip_probability(pred)
    return -avg(log(when(col("outcome") == 1, probability).otherwise(1 - probability)))


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
