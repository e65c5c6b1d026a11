"""Win-rate baseline that requires no training and that every fitted model should outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from hoopcast.operators.examples import mirror_games
from hoopcast.session import materialize


def win_share_predictions(games: DataFrame) -> DataFrame:
    """Return every example with `pred` = (1 + r1 - r2) / 2, where r is a team's win rate over all prior seasons.

    A team with no prior games defaults to 0.5. The win rates for all seasons are computed in one pass.
    """
    examples = mirror_games(games)
    prior_seasons = (
        Window.partitionBy("team1")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    win_rate = coalesce(
        F.sum("wins").over(prior_seasons) / F.sum("n").over(prior_seasons), lit(0.5)
    )
    season_totals = examples.groupBy("season", "team1").agg(
        F.sum("outcome").alias("wins"), count("*").alias("n")
    )
    win_rates = materialize(
        season_totals.select("season", "team1", win_rate.alias("share"))
    )
    joined = examples
    for side in "12":
        joined = joined.join(
            win_rates.toDF("season", f"team{side}", f"share{side}"),
            ["season", f"team{side}"],
            "left",
        )
    return joined.selectExpr(*examples.columns, "(1 + (share1 - share2)) / 2 AS pred")
