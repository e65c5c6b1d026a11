"""Column names and expressions for the games table. `w_` columns describe the winner and `l_` the loser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr

SIDES = ("w", "l")
TEAM_COLUMNS = ("w_team_id", "l_team_id")
SCORE_COLUMNS = ("w_score", "l_score")
RESULT_COLUMNS = ("season", *TEAM_COLUMNS, *SCORE_COLUMNS)

BOX_SCORE_STATS = (
    "fgm",
    "fga",
    "fgm3",
    "fga3",
    "ftm",
    "fta",
    "or",
    "dr",
    "ast",
    "to",
    "stl",
    "blk",
)
BOX_SCORE_COLUMNS = tuple(
    f"{side}_{stat}" for side in SIDES for stat in BOX_SCORE_STATS
)
DETAILED_COLUMNS = (*RESULT_COLUMNS, *BOX_SCORE_COLUMNS)

# Maps each shot type (field goal, three-pointer, free throw) to its (made, attempted) stats.
SHOT_STATS = {"fg": ("fgm", "fga"), "fg3": ("fgm3", "fga3"), "ft": ("ftm", "fta")}


def score_margin() -> Column:
    """Return the winner's score minus the loser's. Data entry errors can make it zero or negative."""
    return expr("w_score - l_score")


def shooting_percentages() -> dict[str, Column]:
    """Return made / attempted per shot type and side, keyed by name (e.g. `w_fg_pct`); null without attempts."""
    return {
        f"{side}_{shot}_pct": expr(f"try_divide({side}_{made}, {side}_{attempted})")
        for shot, (made, attempted) in SHOT_STATS.items()
        for side in SIDES
    }


def is_complete() -> Column:
    """Check that the columns required for training are non-null: the season, both teams and both scores."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in RESULT_COLUMNS))


def record_label(wins: Column | str, losses: Column | str) -> Column:
    """Format a win-loss record, such as `12-0`."""
    return concat_ws("-", wins, losses)
