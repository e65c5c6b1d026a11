"""Point-in-time team form features, computed only from earlier game days to prevent target leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, try_divide, zeroifnull

from hoopcast.functions.games import SHOT_STATS, is_complete, shooting_percentages
from hoopcast.operators.teams import appearances

# Each feature is the mean of its SQL expression over a team's earlier appearances.
FORM_FEATURES = {
    "win_pct": "int(won)",
    "mean_margin": "if(won, w_score - l_score, l_score - w_score)",
    **{
        f"mean_{shot}_pct": f"if(won, w_{shot}_pct, l_{shot}_pct)"
        for shot in SHOT_STATS
    },
    **{
        f"mean_{stat}": f"if(won, w_{stat}, l_{stat})"
        for stat in ("or", "dr", "ast", "to", "stl", "blk")
    },
}


def dated_games(games: DataFrame) -> DataFrame:
    """Return complete games with a non-null `day_num`."""
    return games.filter(is_complete() & col("day_num").isNotNull())


def pregame_form(games: DataFrame) -> DataFrame:
    """Compute `n_games` and `FORM_FEATURES` per season, team and game day, over that season's strictly earlier days.

    Means ignore nulls and are null if there are no values. Games are pre-aggregated by day, so each window partition
    has just one row per day, however many games the team played.
    """
    keys = ["season", "team_id", "day_num"]
    team_games = appearances(dated_games(games).withColumns(shooting_percentages()))
    daily_totals = team_games.groupBy(*keys).agg(
        *(
            F.expr(f"sum(double({expr})) AS sum_{name}")
            for name, expr in FORM_FEATURES.items()
        ),
        *(F.expr(f"count({expr}) AS n_{name}") for name, expr in FORM_FEATURES.items()),
    )
    prior_window = (
        Window.partitionBy("season", "team_id")
        .orderBy("day_num")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_totals.select(
        *keys,
        zeroifnull(F.sum("n_win_pct").over(prior_window)).alias("n_games"),
        *(
            try_divide(
                F.sum(f"sum_{name}").over(prior_window),
                F.sum(f"n_{name}").over(prior_window),
            ).alias(name)
            for name in FORM_FEATURES
        ),
    )


def with_form_diff(games: DataFrame, form: DataFrame) -> DataFrame:
    """Add `edge`: the winner's `FORM_FEATURES` minus the loser's as of the game day, or 0 where either is null."""
    joined = games
    for side in "wl":
        team_form = form.select(
            "season",
            "day_num",
            col("team_id").alias(f"{side}_team_id"),
            struct("*").alias(side),
        )
        joined = joined.join(
            team_form, ["season", "day_num", f"{side}_team_id"], "left"
        )
    differences = (F.expr(f"zeroifnull(w.{name} - l.{name})") for name in FORM_FEATURES)
    return joined.select(*games.columns, array(*differences).alias("edge"))
