"""Build labelled examples from games and scale the margin for use as a feature."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hoopcast.functions.games import is_complete

# How the margin is encoded as the `score_diff` feature. Its sign leaks the label and it is unknown before a game is
# played, so only "none" yields validation scores that reflect real forecast performance.
MarginMode = Literal["scaled", "truncated", "none"]
MARGIN_MODES: tuple[MarginMode, ...] = ("scaled", "truncated", "none")

# Columns that a model requires in each example.
FEATURE_COLUMNS = ("team1", "team2", "score_diff", "outcome")


def mirror_games(
    games: DataFrame, keep: Sequence[str] = ("game_id", "season")
) -> DataFrame:
    """Create two examples per complete game: the winner's (`outcome` 1) and the loser's (`outcome` 0, margin negated).

    Only the columns in `keep` are passed through, because box score columns would not be swapped with the teams.
    """
    return games.filter(is_complete()).selectExpr(
        *keep,
        """stack(2,
                 w_team_id, l_team_id, w_score - l_score, 1,
                 l_team_id, w_team_id, l_score - w_score, 0) AS (team1, team2, margin, outcome)""",
    )


def with_neutral_margin(matchups: DataFrame) -> DataFrame:
    """Set `score_diff` to 0 for unplayed matchups."""
    return matchups.withColumn("score_diff", lit(0))


@dataclass(frozen=True)
class MarginScaler:
    """Standardises margins in every split using the training mean and population standard deviation."""

    mean: float = 0.0
    deviation: float = 1.0

    @classmethod
    def from_sums(cls, n: int, total: int, sum_squares: int) -> MarginScaler:
        """Build a scaler from exact, order-independent sums. The deviation is 1 for zero variance or empty input."""
        if not n:
            return cls()
        return cls(
            total / n, math.sqrt((n * sum_squares - total * total) / (n * n)) or 1.0
        )

    @classmethod
    def fit(cls, training_examples: DataFrame) -> MarginScaler:
        counts = (
            training_examples.groupBy("margin")
            .count()
            .selectExpr("cast(margin AS decimal(19)) AS m", "count")
        )
        sums = counts.selectExpr(
            "sum(count)", "sum(m * count)", "sum(m * m * count)"
        ).first()
        return cls.from_sums(*(int(value or 0) for value in sums))

    def score_diff(self, mode: MarginMode = "truncated") -> Column:
        """Return the z-score of `margin`, the z-score truncated toward zero, or 0, depending on `mode`."""
        scaled = (col("margin") - self.mean) / self.deviation
        exprs_by_mode = {
            "scaled": scaled,
            "truncated": scaled.cast("bigint"),
            "none": lit(0).cast("bigint"),
        }
        if mode not in exprs_by_mode:
            raise ValueError(
                f"The margin mode must be one of {MARGIN_MODES}, not {mode!r}"
            )
        return exprs_by_mode[mode]
